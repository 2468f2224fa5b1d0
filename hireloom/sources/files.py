"""JSON and CSV readers and writers for exchanging listings with crawlers and spreadsheets.

Writers fail if the output path already exists; nothing is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.functions.sql import literal, select_columns
from hireloom.operators.grouping import with_row_number

# RFC 4180 quoting. These options preserve backslashes, surrounding whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Crawlers write a dataset summary file alongside the record files.
_IS_NOT_SUMMARY_FILE = "_metadata.file_name != 'jobs.json'"


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV files with headers and every field quoted."""
    df.write.partitionBy(*partition_by).options(quoteAll=True, **_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files written by ``write_csv``. Empty fields are read as null."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(paths)
    )


def write_json_dataset(df: DataFrame, path: str) -> None:
    """Write a JSON Lines dataset."""
    df.write.json(path)


def read_json_dataset(
    spark: SparkSession, path: str, schema: StructType | str, skip_damaged: bool = False
) -> DataFrame:
    """Read JSON Lines, excluding the summary file. Corrupt files and records raise unless ``skip_damaged`` is set."""
    mode = "DROPMALFORMED" if skip_damaged else "FAILFAST"
    reader = spark.read.schema(schema).options(
        mode=mode, ignoreCorruptFiles=skip_damaged
    )
    return reader.json(path).filter(_IS_NOT_SUMMARY_FILE)


def read_record_files(
    spark: SparkSession, path: str, feed: str, run_id: str
) -> DataFrame:
    """Read crawler output (one JSON file per record) as feed records, assigning ``seq`` in file name order."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json").filter(
        _IS_NOT_SUMMARY_FILE
    )
    records = select_columns(
        files,
        file="_metadata.file_path",
        run_id=literal(run_id),
        feed=literal(feed),
        search_term="string(NULL)",
        fetched_at="_metadata.file_modification_time",
        payload="value",
    )
    return with_row_number(records, [], ["file"], "seq").drop("file")
