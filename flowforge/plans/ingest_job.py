"""Ingest jobs over raw capture files held as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowforge.operators import encoding
from flowforge.operators.encoding import bounded_encoding_plan, parse_profile
from flowforge.sources.capture_csv import header_names, ingest_lines
from flowforge.sources.tables import read_table


def ingest_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture file parsed into one typed flow table aligned by normalised column name."""
    return ingest_lines(read_table(spark, data_dir, "capture_lines")).table


def capture_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines with more fields than their file's header, kept aside with file and line number."""
    return ingest_lines(read_table(spark, data_dir, "capture_lines")).quarantined


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header name of the capture files, its normalised name, file count and collisions."""
    return header_names(read_table(spark, data_dir, "capture_lines"))


def _all_text(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The capture table with every field as text, and its columns other than the label."""
    table = ingest_lines(read_table(spark, data_dir, "capture_lines"), all_text=True).table
    return table, [c for c in table.columns if c not in ("file_name", "line_no", "LABEL")]


def coerce_numeric(spark: SparkSession, data_dir: str, threshold: float = 0.99) -> DataFrame:
    """Numbers of the capture columns that are almost wholly numeric, so that a few bad fields don't make them text."""
    table, columns = _all_text(spark, data_dir)
    return encoding.coerce_numeric(table, columns, ["file_name", "line_no"], threshold)


def one_hot_bounded(spark: SparkSession, data_dir: str, parse_threshold: float = 0.99,
                    max_unique: int = 50) -> DataFrame:
    """Per text column of the all-text capture table: convert to numbers, one-hot encode, or skip."""
    table, columns = _all_text(spark, data_dir)
    return bounded_encoding_plan(parse_profile(table, columns), parse_threshold, max_unique)


# Reference SQL (DuckDB): raw header names of the capture files and their normalised forms.
NORMALIZE_HEADERS_SQL = r"""
WITH h AS (SELECT file_name, arg_min(line, line_no) AS header FROM capture_lines GROUP BY file_name),
n AS (SELECT DISTINCT file_name, unnest(string_split(header, ',')) AS raw_name FROM h),
m AS (SELECT raw_name, upper(regexp_replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '[ /]', '_', 'g'))
             AS normalized_name, count(DISTINCT file_name) AS files FROM n GROUP BY raw_name)
SELECT raw_name, normalized_name, files, count(*) OVER (PARTITION BY normalized_name) > 1 AS collision FROM m
"""
