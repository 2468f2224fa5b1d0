"""Named queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import with_columns, select_columns
from hireloom.llm import (
    collocations,
    decontamination,
    html_extraction,
    language_id,
    packing,
    quality,
    simhash,
    substrings,
    token_shards,
    web_archives,
)
from hireloom.llm.rows import SPACE_JOINED_WORDS
from hireloom.llm.tokens import tokenizer_path
from hireloom.session import new_scratch_path, ensure_parallelism

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
PACKING_END_ID = 1
SHARD_END_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups_df = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, with cutoffs calibrated per language on the labels."""
    docs = _read_documents(spark, data_dir)
    verdicts_df = quality.with_verdict(
        docs, quality.calibrate(docs, read(spark, data_dir, "labels"))
    )
    signal_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words"
    return select_columns(
        verdicts_df, "doc_id", signal_columns, "base_failed kept failed_rule"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 13 or more words and return each document's word counts and a hash of the remaining text."""
    deduplicated_df = substrings.remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=13
    )
    return select_columns(
        deduplicated_df,
        "doc_id n_words n_removed",
        kept_sha256=f"sha2({SPACE_JOINED_WORDS}, 256)",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using weights trained on pages whose markup identifies it."""
    pages = read(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.pseudo_label_pages(pages))
    return html_extraction.extract_main_text(ensure_parallelism(pages), weights).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each document's longest overlap."""
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = packing.pack(
        _read_documents(spark, data_dir),
        tokenizer_path(),
        PACKING_END_ID,
        capacity=2048,
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_shard_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids as wavelet shards, then read them back and return each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "token-shards")
    token_shards.write_shards(
        read(spark, data_dir, "documents"), output_dir, tokenizer_path(), SHARD_END_ID
    )
    return select_columns(
        token_shards.read_documents(spark, output_dir),
        "doc_id start n_tokens",
        ids_crc32="crc32(ids)",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from training to measure accuracy."""
    docs = with_columns(
        read(spark, data_dir, "documents"), held_out="crc32(string(doc_id)) % 5 = 0"
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.with_language(ensure_parallelism(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words that occur at least 100 times."""
    collocations_df = collocations.top_collocations(
        _read_documents(spark, data_dir), min_count=100, max_words=5, limit=2000
    )
    return select_columns(
        collocations_df,
        "lang rank phrase",
        a="count",
        l="left_count",
        r="right_count",
        n="n_words",
        score="score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as whole-file gzip streams, convert them to seekable archives, and list the records read back."""
    output_dir = output_dir or new_scratch_path(spark, "web-archives")
    pages = ensure_parallelism(read(spark, data_dir, "pages"))
    streams = web_archives.write_archives(
        pages, f"{output_dir}/streams", revisit_from=1000
    )
    web_archives.normalise_archives(streams, f"{output_dir}/seekable")
    return web_archives.audit_archives(spark, f"{output_dir}/seekable")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read(spark, data_dir, "documents"))
