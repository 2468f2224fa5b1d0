"""Pipeline from raw documents to packed training sequences.

The stages are quality filtering, near-duplicate removal, substring deduplication, decontamination and packing.
Each stage consumes the previous stage's output, and all but the last preserve their input columns.
Null, empty and very long texts, null and duplicate ids, extra columns and empty tables are all accepted; the
operators in ``hireloom.llm`` document how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import with_columns
from hireloom.llm import decontamination, packing, quality, simhash, substrings
from hireloom.llm.queries import PACKING_END_ID, read
from hireloom.llm.tokens import tokenizer_path
from hireloom.session import materialize, ensure_parallelism

# Every benchmark item is searched, but matching a very short one, such as "yes", should not drop a document.
MIN_CONTAMINATION_TOKENS = 4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language thresholds calibrated on ``labels``.

    Null and empty texts fail the base rules. Duplicate rows and rows with a null id get no special handling.
    """
    docs = ensure_parallelism(docs)
    return quality.drop_low_quality(
        docs, quality.calibrate(docs, read(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash (Hamming distance <= 3) and keep the row with the smallest id in each.

    Null texts and texts without words form one cluster, duplicate rows are kept at most once, and null ids sort last.
    """
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, drop documents left empty, and recompute ``n_chars``.

    Null and empty input texts are kept. Rows sharing an id are not deduplicated against each other; null ids sort last.
    """
    deduplicated_df = substrings.deduplicate_substrings(
        ensure_parallelism(docs), min_words=13
    )
    return (
        with_columns(deduplicated_df, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 13-token span (two tokens may be swapped) or an entire short item with ``benchmark``.

    Null and empty texts are kept. Duplicate rows and rows with a null id are checked by text like any other row.
    """
    benchmark_df = read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        ensure_parallelism(docs), benchmark_df, min_tokens=MIN_CONTAMINATION_TOKENS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, returning one row per chunk with its token ids and their checksum.

    A null or empty text yields only the end token, and duplicate rows are each packed.
    """
    return with_columns(
        packing.pack(
            ensure_parallelism(docs), tokenizer_path(), PACKING_END_ID, capacity=2048
        ),
        ids_crc32="crc32(ids)",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
