import base64
import re
import textwrap
from html import unescape

from hireloom.learning.mail_routing import make_function_classifier
from hireloom.operators import mail
from hireloom.operators.mail_layout import render_html_bodies, render_html_as_text
from hireloom.plans import inbox
from hireloom.sources.tables import (
    APP_LOG,
    INBOX_MESSAGES,
    JOBS,
    MAIL_FETCHES,
    STAGE_EVENTS,
)
from tests.support import (
    NOON,
    NOON_SECONDS,
    make_mail_fetch,
    make_df,
    job,
    message,
    part,
    request,
    values,
)

# All mail in this file is synthetic test data.


def test_body_extraction_prefers_plain_text_and_deduplicates_parts(spark):
    html = part(
        "TEXT/HTML",
        "<style>p{}</style><p>Fish &amp;\n chips&nbsp;&#39;n&apos; é</p><script>if (a<b) x()</script>",
    )
    plain = part("text/plain", " Hello\r\nyou ")
    blank = part("text/plain", " \n")
    cases = [
        (
            part(
                "multipart/alternative", None, html, plain, part("text/plain", "second")
            ),
            "Hello\r\nyou",
            1,
        ),
        (part("multipart/alternative", None, blank, html), "Fish & chips 'n' é", 1),
        (
            part(
                "multipart/alternative", None, blank, None, part("text/calendar", "9am")
            ),
            "9am",
            1,
        ),
        (
            part(
                "multipart/alternative",
                None,
                part("text/html", "<br>"),
                part("text/calendar", "9am"),
            ),
            "",
            0,
        ),
        (
            part(
                "text/plain",
                "Top",
                part("multipart/mixed", None, plain),
                part("text/x", "HELLO you"),
            ),
            "Top\n\nHello\r\nyou",
            2,
        ),
        (part("image/png", "pixels"), "", 0),
        ({"mime_type": "text/plain", "data": "!!!"}, "", 0),
        ({"mime_type": "text/plain", "data": "_w=="}, "", 0),
        ({"mime_type": "text/plain", "data": "Pz8_Pg=="}, "???>", 1),
        (None, "", 0),
    ]
    fetches_df = make_df(
        spark,
        MAIL_FETCHES,
        [make_mail_fetch(seq, "m", payload=case[0]) for seq, case in enumerate(cases)],
    )
    assert [
        row[1:] for row in values(mail.with_body(fetches_df), "seq body chunks")
    ] == [case[1:] for case in cases]


def test_classifier_receives_truncated_text_and_active_candidates_and_errors_are_counted(
    store_of,
):
    def classify(text: str, candidates: list[dict]) -> dict:
        assert text.startswith(
            "From: Acme <jobs@acme.example>\nSubject: Your application\nDate: \nBody:\nlong"
        )
        assert (len(text), candidates) == (
            12000,
            [{"id": "sent", "employer": "Acme", "title": "Cook"}],
        )
        return {
            "job_id": candidates[0]["id"],
            "confidence": 99,
            "stage_target": "offer",
        }

    store = store_of(
        jobs=[
            job("sent", status="applied"),
            job("unsent"),
            job("other", status="applied", employer="Zenith"),
        ],
        mail_fetches=[
            make_mail_fetch(1, "a", payload=part("text/plain", "long" * 4000)),
            make_mail_fetch(2, "b", ("sent", 99.0, "onsite")),
        ],
    )
    inbox.sync_inbox(
        store, store.read(MAIL_FETCHES), classifier=make_function_classifier(classify)
    )
    assert values(
        store.read(INBOX_MESSAGES), "external_message_id processing_status"
    ) == [("a", "auto_linked")]
    assert values(store.read(STAGE_EVENTS), "application_id to_stage") == [
        ("sent", "offer")
    ]
    assert values(store.read(inbox.SYNC_RUNS), "discovered errored") == [(2, 1)]


def test_repeated_label_backfill_does_not_reopen_reviewed_messages(store_of):
    legacy_message = message(
        "old",
        review_status="pending_review",
        classification_label="Offer",
        matched_job_id="a",
    )
    store = store_of(jobs=[job("a", status="applied")], inbox_messages=[legacy_message])
    for _ in range(2):
        inbox.backfill_inbox_labels(store)
        inbox.approve_pending(store)
    assert values(inbox.backfill_inbox_labels(store), "processing_status") == [
        "manual_linked"
    ]
    assert values(store.read(STAGE_EVENTS), "to_stage") == ["offer"]


def test_date_header_parses_utc_offset_or_falls_back_to_fetch_time(spark):
    expected_minutes = {
        "Sun, 4 Mar 2025 10:15:00 +0130 (odd)": -195,
        "04 Mar 2025 12:01:00 GMT": 1,
        "30 Feb 2025 10:00:00 GMT": 0,
        "4 Foo 2025 10:00:00 GMT": 0,
        "4 Mar 2025 10:00:00 +9999": 0,
        "4 Mar 2025 10:00:00 EST": 0,
    }
    fetches_df = make_df(
        spark,
        MAIL_FETCHES,
        [
            make_mail_fetch(seq, "m", headers={"DATE": date})
            for seq, date in enumerate(expected_minutes)
        ],
    )
    minutes = [
        (ts / 1000 - NOON_SECONDS) / 60
        for _, ts in values(mail.with_headers(fetches_df), "seq received_at")
    ]
    assert minutes == list(expected_minutes.values())


def test_max_age_and_extra_senders_are_configurable(spark, tables):
    old_headers = {"Subject": "Interview", "Date": "1 Mar 2025 12:00:00 GMT"}
    data_dir = tables(
        mail_fetches=[
            make_mail_fetch(1, "a", headers=old_headers),
            make_mail_fetch(2, "b", headers={"From": "bot@Hire.example"}),
        ]
    )
    assert values(inbox.mail_relevance_filter(spark, data_dir), "seq") == [1]
    assert values(
        inbox.mail_relevance_filter(
            spark, data_dir, mail.RelevanceFilter(3, ["@HIRE.example"])
        ),
        "seq",
    ) == [2]


def test_html_rendering_preserves_structure_and_drops_non_text_elements():
    html = """<head><title>No</title></head><h1>Next steps</h1><p>Dear you,<br>please <a href="https://x.example">book a
    slot</a> soon.<img alt="dot"></p><ol><li>Bring a very long list<ul><li>pens</li></ul></li><li><p>Relax</p></li></ol>
    <blockquote>You wrote this</blockquote><table><tr><td>Day<td>Monday<tr><td>Room<td>4</table>
    <pre>a  b</pre><script>x()</script>"""
    expected = """\
        Next steps

        Dear you,
        please book a slot
        soon.

        1. Bring a very long
           list
           * pens

        2. Relax

        > You wrote this

        Day Monday
        Room 4

        a  b"""
    assert render_html_as_text(html, 20) == textwrap.dedent(expected)


def test_html_rendering_wraps_at_130_columns_and_preserves_all_words(spark):
    words = " ".join(f"word{i}" for i in range(500))
    nested_payload = part(
        "multipart/mixed",
        None,
        part("multipart/alternative", None, part("text/html", "<div>" * 2000 + words)),
    )
    fetches_df = make_df(
        spark,
        MAIL_FETCHES,
        [
            make_mail_fetch(1, "a", payload=nested_payload),
            make_mail_fetch(2, "b", payload=part("text/plain", "x")),
        ],
    )
    [text] = values(render_html_bodies(fetches_df), "text")
    assert text.split() == words.split()
    assert 122 < max(map(len, text.splitlines())) <= 130


def test_sync_classifies_once_logs_one_event_and_is_idempotent(store_of):
    store = store_of(
        jobs=[job("a", status="applied")],
        inbox_messages=[message("known", processing_status="ignored")],
        mail_fetches=[
            make_mail_fetch(1, "new"),
            make_mail_fetch(2, "new", ("a", 94.5, "rejected")),
            make_mail_fetch(3, "new", ("a", 10.0, "offer"), {"Subject": "Interview"}),
            make_mail_fetch(4, "known", ("a", 99.0, "offer")),
            make_mail_fetch(
                5, "spam", ("a", 99.0, "offer"), {"Subject": "Interview webinar"}
            ),
        ],
    )
    inbox.sync_inbox(store, store.read(MAIL_FETCHES).filter("seq <= 2"))
    inbox.sync_inbox(store, store.read(MAIL_FETCHES))
    assert values(
        store.read(INBOX_MESSAGES),
        "external_message_id sync_run_id subject processing_status match_confidence",
    ) == [
        ("known", "sync", "Your application", "ignored", None),
        ("new", "sync", "Interview", "auto_linked", 95),
    ]
    assert values(store.read(STAGE_EVENTS), "application_id to_stage occurred_at") == [
        ("a", "closed", NOON_SECONDS)
    ]
    assert values(store.read(JOBS), "status outcome closed_at") == [
        ("in_progress", "rejected", NOON_SECONDS)
    ]
    counters = values(
        store.read(inbox.SYNC_RUNS),
        "status discovered classified relevant matched errored",
    )
    assert counters == [("completed", 4, 3, 2, 2, 1)]


def test_first_review_decision_on_message_is_final(store_of):
    store = store_of(
        jobs=[job("a", status="applied")],
        inbox_messages=[
            message("1", message_type="interview"),
            message("2", matched_job_id="a"),
        ],
        app_log=[
            request(1, "inbox_approve", "1", {}),
            request(2, "inbox_approve", "1", {"jobId": "a"}),
            request(3, "inbox_deny", "1", {}),
            request(4, "inbox_deny", "2", {}),
        ],
    )
    inbox.review_inbox(store, store.read(APP_LOG).filter("seq < 4"))
    inbox.review_inbox(store, store.read(APP_LOG))
    verdicts = values(store.read(inbox.REVIEW_REQUESTS), "seq verdict")
    assert verdicts == [(1, "no_job"), (2, "approved"), (3, "conflict"), (4, "denied")]
    assert values(
        store.read(INBOX_MESSAGES), "id processing_status matched_job_id decided_at"
    ) == [
        ("1", "manual_linked", "a", (NOON_SECONDS + 2) * 1000),
        ("2", "ignored", None, (NOON_SECONDS + 4) * 1000),
    ]
    assert values(store.read(STAGE_EVENTS), "to_stage") == ["technical_interview"]
    assert values(store.read(inbox.SYNC_RUNS), "sync_run_id approved denied") == [
        ("earlier", 1, 1)
    ]


def test_bulk_approval_sets_job_state_from_latest_message(store_of):
    store = store_of(
        jobs=[job("a", status="applied")],
        inbox_messages=[
            message(
                "1",
                matched_job_id="a",
                classification_label="withdrawn",
                received_at=9999,
            ),
            message(
                "2",
                matched_job_id="a",
                classification_label="applied",
                received_at=1000,
            ),
            message("3", matched_job_id="gone"),
            message("4"),
        ],
    )
    inbox.approve_pending(store, NOON)
    assert values(store.read(JOBS), "status outcome closed_at") == [
        ("in_progress", "withdrawn", 9)
    ]
    assert values(store.read(STAGE_EVENTS), "from_stage to_stage") == [
        (None, "applied"),
        ("applied", "closed"),
    ]
    assert values(
        store.read(INBOX_MESSAGES).filter("processing_status = 'manual_linked'"), "id"
    ) == ["1", "2"]
    assert values(
        store.read(inbox.BULK_APPROVALS), "requested succeeded failed skipped"
    ) == [(4, 2, 1, 1)]


def reference_mime_texts(node: dict | None) -> list[str]:
    """Recursively extract the text parts of a MIME tree, as a pure-Python reference implementation."""

    def get_mime_type(part: dict) -> str:
        return (part["mime_type"] or "").lower()

    def decode_text(part: dict) -> str:
        data = (
            (part["data"] or "").rstrip("=")
            if get_mime_type(part).startswith("text/")
            else ""
        )
        try:
            content = base64.b64decode(
                data + "=" * (-len(data) % 4), "-_", validate=True
            ).decode()
        except ValueError:
            return ""
        if get_mime_type(part) == "text/html":
            content = re.sub(
                r"<[^>]*>", " ", re.sub(r"(?is)<(script|style)\b.*?</\1>", "", content)
            )
            content = " ".join(unescape(content).split())
        return content.strip()

    if node is None:
        return []
    children = [child for child in node.get("children") or [] if child]
    if get_mime_type(node) == "multipart/alternative":
        plain, html = (
            [
                decode_text(child)
                for child in children
                if get_mime_type(child) == f"text/{subtype}"
            ]
            for subtype in ("plain", "html")
        )
        if any(plain[:1]) or html:
            return plain[:1] if any(plain[:1]) else html[:1]
    return [
        decode_text(node),
        *(text for child in children for text in reference_mime_texts(child)),
    ]


def test_sample_mail_bodies_match_reference_implementation(spark, test_data):
    for row in (
        mail.with_body(MAIL_FETCHES.read(spark, str(test_data / "sf0.01")))
        .toArrow()
        .to_pylist()
    ):
        chunks = {}
        for text in filter(None, reference_mime_texts(row["payload"])):
            chunks.setdefault(" ".join(text.lower().split()), text)
        assert (row["body"], row["chunks"]) == (
            "\n\n".join(chunks.values()),
            len(chunks),
        )
