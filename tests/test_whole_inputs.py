"""Long, deeply nested or malformed input is read in full or rejected, never silently truncated. Data is synthetic."""

import json
import random
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from hireloom.functions import documents
from hireloom.learning.mail_match import learned_mail_job_match
from hireloom.learning.mail_stage import fit_stage_model, predict_stages
from hireloom.learning.suitability import fit_bag_of_words_lasso
from hireloom.operators import short_links
from hireloom.operators.mail_layout import render_html_as_text
from hireloom.plans import crawl, inbox, ingest, logs
from hireloom.sources import files
from hireloom.sources.tables import FEED_RECORDS, JOBS, MAIL_FETCHES
from tests.support import (
    make_mail_fetch,
    job,
    logged,
    message,
    page,
    part,
    record,
    values,
)


def test_listing_draft_parses_long_minified_page_without_truncation(spark, tables):
    fields = "<p>Company: Acme</p><p>Location: Leeds</p><dl><dt>Salary:<dd>£50,000</dl><div>Deadline: 1 May</div>"
    html = f"<main><p>{'word ' * 11_000}</p>{fields}</main>"
    drafts_df = crawl.listing_draft_from_text(
        spark, tables(crawl_pages=[page(1, "x", "detail", "url", html)])
    )
    assert values(drafts_df, "employer location salary deadline") == [
        ("Acme", "Leeds", "£50,000", "1 May")
    ]


def test_url_query_parameters_are_not_decoded_as_html_entities(spark, tables):
    href = "/j?id=1&region=seoul&section=it&copy=2&amp;a=&#49;"
    card_html = f'<li class="list-item"><a class="title" href="{href}">T</a><a class="name">E</a>'
    cards_df = crawl.result_page_cards(
        spark,
        tables(
            crawl_pages=[
                page(1, "jobkorea", "list", "https://board.example/", card_html)
            ]
        ),
    )
    assert values(cards_df, "job_url") == [
        "https://board.example/j?id=1&region=seoul&section=it&copy=2&a=1"
    ]


def test_graduate_url_with_entity_like_parameters_matches_detail_page_and_job(
    spark, tables
):
    url = "https://board.example/j?id=1&region=seoul"
    list_page = page(
        1,
        "gradcracker",
        "list",
        "https://board.example/",
        f'<article wire:key="1"><h2><a href="{url}">T</a></h2>',
    )
    detail_page = page(
        2, "gradcracker", "detail", url, '<div class="body-content">Text</div>'
    )
    data_dir = tables(
        crawl_pages=[list_page, detail_page], jobs=[job("a", job_url=url)]
    )
    assert values(
        crawl.graduate_board_crawl(spark, data_dir), "job_url job_description"
    ) == [(url, "Text")]
    assert values(crawl.crawl_frontier(spark, data_dir), "url_key is_known") == [
        (url, True)
    ]


def test_parses_mime_parts_nested_four_levels_deep(spark, tables):
    leaves = [part("text/plain", "Deep"), part("text/html", "<p>Down")]
    alternative_part = part(
        "multipart/alternative",
        "",
        *({"mime_type": leaf["mime_type"], "data": leaf["data"]} for leaf in leaves),
    )
    payload = part(
        "multipart/mixed", "", part("multipart/related", "", alternative_part)
    )
    data_dir = tables()
    pq.write_table(
        pa.Table.from_pylist([{"seq": 1, "payload": payload}]),
        MAIL_FETCHES.path(data_dir),
    )
    assert values(inbox.mail_body_text(spark, data_dir), "body chunks") == [("Deep", 1)]
    assert values(inbox.mail_html_layout(spark, data_dir), "text") == ["Down"]


def test_mail_body_entity_decoding_matches_html_unescape(spark, tables):
    html = "a&colon;&check;&lpar;&amp;lt;&#x1F600;&#0065;&#150;&#0;&#xD800;&#9999999;&nosuch;&&bsol;&dollar;{x};"
    data_dir = tables(
        mail_fetches=[make_mail_fetch(1, "m", payload=part("text/html", html))]
    )
    assert values(inbox.mail_body_text(spark, data_dir), "body") == [unescape(html)]
    assert values(inbox.mail_classifier_input(spark, data_dir), "classifier_input")[
        0
    ].endswith(unescape(html))


def test_blockquote_prefix_is_capped_at_half_the_line_width():
    assert render_html_as_text("<blockquote>" * 30 + "x", 130) == "> " * 30 + "x"
    assert render_html_as_text("<blockquote>" * 30 + "x", 20) == "> " * 5 + "x"


def test_duplicate_json_keys_keep_last_value(spark, tables):
    records = [
        record(
            1,
            "adzuna",
            '{"redirect_url": "x", "redirect_url": "a", "company": {"display_name": "x", "display_name": "A"}}',
        ),
        record(
            2,
            "hiringcafe",
            '{"n": 1, "n": 2, "results": [{"apply_url": "x", "apply_url": "b"}]}',
        ),
    ]
    isolated_session = spark.newSession()
    isolated_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    listings_df = ingest.listing_union(isolated_session, tables(feed_records=records))
    assert values(listings_df, "job_url employer") == [
        ("a", "A"),
        ("b", "Unknown Employer"),
    ]


def test_general_feed_import_preserves_role_and_company_details(spark, store_of):
    payload = {
        "site": "indeed",
        "job_url": "a",
        "job_level": " senior ",
        "company_rating": 4.5,
        "company_logo": "",
    }
    store = store_of(
        feed_records=[
            record(1, "general", payload),
            record(2, "general", {"site": "indeed", "job_url": "b"}),
        ]
    )
    ingest.import_listings(
        store, ingest.collect_listings(store.read(FEED_RECORDS)).listings
    )
    assert values(store.read(JOBS), "details") == [
        None,
        '{"job_level":"senior","company_rating":"4.5"}',
    ]


def test_handles_deeply_nested_json(spark, tables):
    nested_json = '{"a":[' * 12_000 + "%s" + "]}" * 12_000
    assert (
        documents.dump_json(documents.load(nested_json % "1.50"))
        == nested_json % "1.50"
    )
    redacted_df = logs.log_redaction(
        spark, tables(app_log=[logged(1, "error", "e", None, nested_json % 1)])
    )
    assert values(redacted_df, "redacted") == [
        '{"a":[{"a":[{"a":"[TRUNCATED_DEPTH]"}]}]}'
    ]

    resume = "[" * 1_200 + '{"url":{"href":"%s","label":"Mine"}}' + "]" * 1_200
    ((path, _, _),) = short_links.links_in(resume % "https://site.example")
    assert (
        short_links.with_short_links(resume % "https://site.example", [[path, "short"]])
        == resume % "short"
    )


def test_deep_json_parser_matches_default_parser_on_fuzzed_input():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(
            rng.choices(
                ["[", "]", "{", "}", ",", '"a":', '"]\\""', "0", " ", "null", '"'],
                k=rng.randint(1, 7),
            )
        )
        try:
            actual = documents.dump_json(documents._parse_deep(text))
        except ValueError:
            actual = '"invalid"'
        assert actual == documents.dump_json(
            documents.load(text, default="invalid")
        ), text


def test_read_json_dataset_raises_on_corrupt_part_file(spark, tmp_path):
    files.write_json_dataset(spark.range(3), str(tmp_path / "export"))
    (tmp_path / "export" / "part-damaged.json").write_text('{"id": ')
    with pytest.raises(Py4JJavaError, match="part-damaged"):
        files.read_json_dataset(spark, str(tmp_path / "export"), "id BIGINT").collect()


def test_reads_graduate_listings_from_crawler_output_directory(spark, tables, tmp_path):
    (tmp_path / "1.json").write_text(
        json.dumps({"url": "a", "title": "Cook"}, indent=2)
    )
    assert values(
        ingest.feed_gradcracker_listings(spark, tables(), str(tmp_path)),
        "job_url title",
    ) == [("a", "Cook")]


def test_mail_job_match_distinguishes_titles_differing_only_in_eighth_word(
    spark, tables
):
    titles = {
        team: f"Senior Staff Software Engineer For The Team {team}"
        for team in ("Payments", "Search")
    }
    data_dir = tables(
        jobs=[
            job(team, title=title, status="applied") for team, title in titles.items()
        ],
        inbox_messages=[
            message(team, subject=f"{title} at Acme") for team, title in titles.items()
        ],
    )
    assert values(
        learned_mail_job_match(spark, data_dir), "message_id predicted_job_id"
    ) == [(team, team) for team in titles]


def test_rare_token_affects_predictions_with_large_vocabulary(spark, tmp_path):
    common_tokens = [f"w{i}" for i in range(5_000)]
    rows = [([*common_tokens, "rare"], 90.0)] * 2 + [(common_tokens, 50.0)] * 8
    training_df = (
        spark.createDataFrame(rows, "tokens ARRAY<STRING>, label DOUBLE")
        .coalesce(1)
        .selectExpr("*", "1D AS weight")
    )
    assert (
        values(
            fit_bag_of_words_lasso(training_df, 10, 58).transform(training_df),
            "prediction",
        )[-1]
        > 75
    )

    snippet = "array_join(tokens, ' ') AS snippet"
    mail_df = training_df.selectExpr(
        "'' AS subject", snippet, "if(label = 90, 'offer', 'rejected') AS label"
    ).distinct()
    inference_df = spark.sql("SELECT 1 AS id, '' AS subject, 'rare' AS snippet")
    assert values(
        predict_stages(
            inference_df, fit_stage_model(mail_df, str(tmp_path / "model")), "id"
        ),
        "predicted",
    ) == ["offer"]
