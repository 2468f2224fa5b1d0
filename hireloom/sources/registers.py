"""Parse downloaded CSV registers of licensed visa sponsors into five trimmed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    literal,
    select_columns,
)
from hireloom.functions.text import regex_replace, trim_whitespace
from hireloom.operators.grouping import with_row_number

REGISTER_FIELDS = ("organisation_name", "town_city", "county", "type_rating", "route")

# Provider files contain mid-field and unclosed quotes, which Spark's CSV reader treats as literals.
# In these patterns, a quote at any position toggles quoting, and an unclosed quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_PART_PATTERN = r'"((?:[^"]++|"")*+)"?'


def read_download(
    spark: SparkSession, path: str, provider_id: str, country_key: str
) -> DataFrame:
    """Read a downloaded register file into the ``sponsor_lines`` schema."""
    lines = select_columns(
        spark.read.text(path),
        provider_id=literal(provider_id),
        country_key=literal(country_key),
        downloaded_at="_metadata.file_modification_time",
        line="value",
        block="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )
    return with_columns(
        with_row_number(lines, [], ["block", "place"], "line_id"),
        line_no="int(line_id)",
    ).drop("block", "place")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into five fields; ``is_entry`` is false for lines with fewer fields and null for headers."""
    tokenized = with_columns_no_pushdown(
        lines, _fields=f"regexp_extract_all(',' || line, {literal(_CSV_FIELD_PATTERN)})"
    )
    field_exprs = {
        name: trim_whitespace(
            f"""replace({regex_replace(f"get(_fields, {index})", _QUOTED_PART_PATTERN, "$1")}, '""', '"')"""
        )
        for index, name in enumerate(REGISTER_FIELDS)
    }
    is_entry = f"if(line_no = 1, NULL, size(_fields) >= {len(REGISTER_FIELDS)})"
    return with_columns(tokenized, is_entry=is_entry, **field_exprs).drop(
        "_fields", "line"
    )


def parse_register_entries(lines: DataFrame) -> DataFrame:
    """Return parsed sponsor entries, excluding headers and incomplete lines."""
    return parse_lines(lines).filter("is_entry").drop("is_entry")
