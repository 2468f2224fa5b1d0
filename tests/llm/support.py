"""Small synthetic corpora and helpers for tests."""

import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "text_key",
    "owner",
    "fingerprint",
    "component_id",
    "root",
    "others",
    "stratum",
    "n_words",
    "kept",
    "cut",
    "spans",
    "start",
    "item_id",
    "length",
    "ids",
    "host",
    "path",
    "rule",
    "key",
    "probe",
    "place",
    "stack",
    "score",
    "lang_pred",
    "hash",
    "number",
    "total",
    "part",
    "odd.name",
    "phrase",
    "count",
    "weight",
    "fragment",
    "word_1",
    "found",
    "runs",
    "payload",
    "content",
    "original",
    "name",
]


def prose(seed: int, n_words: int) -> str:
    """Generate text from random words so that different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (904, "Ünï \U0001f600\u00a0no-break\u3000wide\x1fspace"),
    (905, prose(905, 70_000)),
    (906, prose(906, 40)),
    (906, prose(906, 40)),
    (907, prose(907, 40)),
    (907, prose(908, 40)),
    (None, prose(909, 40)),
    (None, prose(906, 40)),
    (None, None),
]


def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def to_multiset(df, *columns) -> Counter:
    """Collect rows, optionally projected to ``columns``, into a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def stated(sql: str, data_dir, table: str) -> Counter:
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return the rows as a multiset."""
    return Counter(
        duckdb.read_parquet(f"{data_dir}/{table}.parquet").query(table, sql).fetchall()
    )
