import hashlib

import pytest

from hireloom.operators.clicks import ClickFilter
from hireloom.plans import clicks
from hireloom.sources.tables import LINK_HITS, TRACER_LINKS
from tests.support import NOON_SECONDS, make_df, make_click, job, link, values


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_clicks_are_stored_without_raw_visitor_identifiers(spark, store_of):
    visit = {
        "ip": " 203.0.113.42",
        "user_agent": " Macintosh Safari/1 ",
        "referrer": "https://mail.example/thread/7",
    }
    store = store_of(
        tracer_links=[
            link("a", "job"),
            link("off", "job", is_active=False),
            link("mail", "job", destination_url="mailto:x"),
        ],
        link_hits=[
            make_click("a", **visit),
            make_click("a"),
            make_click("A"),
            make_click("off"),
            make_click("mail"),
        ],
    )
    clicks.ingest_clicks(store, store.read(LINK_HITS))
    stored_df = store.read(clicks.CLICKS)
    network = "203.0.113.0/24"
    assert values(
        stored_df, "device_type ua_family os_family referrer_host ip_hash fingerprint"
    ) == [
        (
            "desktop",
            "safari",
            "macos",
            "mail.example",
            sha256_hex(network),
            sha256_hex(f"{network}|macintosh safari/1|2025-03-04"),
        ),
        ("unknown", "unknown", "unknown", None, None, None),
    ]
    assert not set(visit) & set(spark.read.parquet(*stored_df.inputFiles()).columns)


def test_click_report_applies_time_range_job_filter_and_limit(spark, tables):
    data_dir = tables(
        jobs=[job("x"), job("y")],
        tracer_links=[link("a", "x"), link("b", "x"), link("c", "y")],
        link_hits=[
            make_click("a", 9),
            make_click("a", 10),
            make_click("b", 20),
            make_click("b", 20, user_agent="curl/8"),
            make_click("b", 21),
            make_click("c", 15),
        ],
    )
    report_df = clicks.click_report(
        spark, data_dir, ClickFilter(10, 20, " x "), limit=1
    ).filter("include_bots")
    assert values(report_df, "section item rank click_count bot_clicks") == [
        ("day", "1970-01-01", None, 3, 1),
        ("job", "x", 1, 3, 1),
        ("link", "link-b", 1, 2, 1),
        ("total", "all", None, 3, 1),
    ]
    with pytest.raises(ValueError, match="limit"):
        clicks.click_report(spark, data_dir, limit=501)


def test_click_filter_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        ClickFilter(start=2, end=1)


def test_click_history_uses_point_in_time_link_state_and_survives_raw_hit_deletion(
    spark, store_of
):
    links = [
        link("on", "a"),
        link("off", "gone", is_active=False),
        link("just", "a", is_active=False, updated_at="2025-03-04T12:00:00.001Z"),
        link("never", "a", is_active=False, updated_at="?"),
    ]
    hits = [
        make_click(row["token"], NOON_SECONDS + offset, ip="192.0.2.1")
        for row in links
        for offset in (-1, 0, 1)
    ]
    store = store_of(
        jobs=[job("a")],
        tracer_links=links,
        link_hits=[*hits, make_click("on", user_agent="curl")],
    )
    columns = "link_id employer is_active click_count unique_opens bot_clicks"
    expected = [
        ("link-just", "Acme", False, 2, 1, 0),
        ("link-off", None, False, 1, 1, 0),
        ("link-on", "Acme", True, 4, 2, 1),
    ]
    assert values(clicks.click_history(spark, store.data_dir), columns) == expected

    for batch_filter in (
        "clicked_at % 2 = 0",
        "clicked_at % 2 = 1",
        "clicked_at % 2 = 0",
    ):
        clicks.ingest_clicks(
            store,
            store.read(LINK_HITS).filter(batch_filter),
            batch_filter,
            as_links_stood=True,
        )
    store.commit(replace={LINK_HITS: LINK_HITS.empty(spark)})
    assert values(clicks.click_history(spark, store.root), columns) == expected
    store.commit(
        upsert={
            TRACER_LINKS: make_df(
                spark, TRACER_LINKS, [link("on", "a", is_active=False)]
            )
        }
    )
    assert values(
        clicks.click_report(spark, store.root).filter("section = 'total'"),
        "click_count unique_opens",
    ) == [(6, 1), (7, 2)]
    filtered_df = clicks.click_history(
        spark,
        store.root,
        ClickFilter(NOON_SECONDS, NOON_SECONDS, "a"),
        include_bots=False,
    )
    assert values(filtered_df, "link_id click_count") == [
        ("link-just", 1),
        ("link-on", 1),
    ]
