from hireloom.llm import (
    chat_format,
    collocations,
    decontamination,
    html_extraction,
    language_id,
    packing,
    periodic_runs,
    quality,
    simhash,
    substrings,
    token_shards,
    url_filter,
    web_archives,
)
from hireloom.llm.tokens import tokenizer_path


def test_operators_tolerate_invalid_utf8(spark, tmp_path):
    invalid_expr = (
        "concat('caf', string(X'E9'), ' noir')"  # Deliberately invalid UTF-8.
    )
    id_columns = "1L AS doc_id, 1L AS item_id, 1L AS conv_id, 0L AS turn, 1L AS page_id"
    df = spark.sql(
        f"SELECT {id_columns}, 'fr' AS lang, {invalid_expr} AS text, {invalid_expr} AS html, {invalid_expr} AS role"
    )
    assert quality.with_signals(df).first().n_words == 2
    assert (
        html_extraction.extract_main_text(df, html_extraction.fit_weights(df))
        .first()
        .text
        == "caf� noir"
    )
    assert decontamination.detect_contamination(df, df).first().n_tokens == 2
    assert packing.pack(df, tokenizer_path(), 1).first().doc_id == 1
    assert (
        "caf� noir"
        in chat_format.format_conversations(df, chat_format.build_chatml_template())
        .first()
        .text
    )
    assert (
        language_id.with_language(df, language_id.fit_language_model(df))
        .first()
        .lang_pred
        == "fr"
    )
    assert simhash.find_near_duplicate_groups(df).first().component_id == 1
    assert substrings.remove_repeated_spans(df, min_words=1).first().n_words == 2
    assert periodic_runs.collapse_runs(df).first().runs == []
    assert collocations.count_phrases(df, min_count=1, max_words=2).count() == 4

    token_shards.write_shards(df, f"{tmp_path}/shards", tokenizer_path(), 1)
    assert token_shards.read_documents(spark, f"{tmp_path}/shards").first().doc_id == 1
    pages_df = df.selectExpr("page_id", "html", "'https://a.example/' || text AS url")
    rules_df = spark.sql(
        "SELECT 'a.example' AS host, '/caf' AS path, 'block' AS verdict"
    )
    assert url_filter.apply_url_rules(pages_df, rules_df).first().verdict == "block"
    web_archives.normalise_archives(
        web_archives.write_archives(pages_df, f"{tmp_path}/streams"),
        f"{tmp_path}/seekable",
    )
    assert (
        web_archives.audit_archives(spark, f"{tmp_path}/seekable").first().payload_bytes
        == 9
    )
