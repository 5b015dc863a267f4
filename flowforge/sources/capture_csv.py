"""Raw capture CSV files held as text lines (file_name, line_no, line) to one typed flow table.

Each file's lowest line is its header. Columns align by normalised header name across files, so files
with other column orders or missing identifier columns land in the same table; a column a file lacks is
null. Fields split on commas (no quoting). Lines with more fields than their header are quarantined with
file and line number; short lines are padded with nulls; lines repeating the header are dropped.
The per-file headers are one row per file; everything else is a projection over the lines.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.functions.text import normalize_name_col

# Column types of the flow exports, by normalised name; any other column is an integer counter.
TEXT_COLUMNS = ("FLOW_ID", "SOURCE_IP", "DESTINATION_IP", "PROTOCOL", "TIMESTAMP", "LABEL")
DOUBLE_COLUMNS = ("FLOW_BYTES_S", "FLOW_PACKETS_S", "FLOW_IAT_MEAN", "DOWN_UP_RATIO")


@dataclass
class Ingested:
    table: DataFrame          # file_name, line_no, one column per normalised name
    quarantined: DataFrame    # file_name, line_no, fields, header_fields, line
    headers: DataFrame        # file_name, header_line, raw_names, names


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: its header line number, raw header names and normalised names."""
    first = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"),
                                           F.min("line_no").alias("header_line"))
    raw = F.split(F.col("header"), ",", -1)
    return first.select("file_name", "header_line", raw.alias("raw_names"),
                        F.transform(raw, normalize_name_col).alias("names"))


def _cast(value, name: str, text_columns, double_columns):
    empty_to_null = F.when(value != F.lit(""), value)
    if name in text_columns:
        return empty_to_null
    if name in double_columns:
        num = empty_to_null.try_cast("double")
        return F.when(~F.isnan(num), num)
    return empty_to_null.try_cast("bigint")


def ingest_lines(lines: DataFrame, text_columns=TEXT_COLUMNS, double_columns=DOUBLE_COLUMNS,
                 all_text: bool = False) -> Ingested:
    """Parse every capture file into one table aligned by normalised column name; empty fields are null."""
    headers = file_headers(lines)
    header_rows = headers.collect()
    if not header_rows:
        raise ValueError("no capture files to ingest")
    order: list[str] = []
    for row in sorted(header_rows, key=lambda r: r["file_name"]):
        for name in row["names"]:
            if name not in order:
                order.append(name)
    if "LABEL" in order:
        order = [n for n in order if n != "LABEL"] + ["LABEL"]
    spark = lines.sparkSession
    hdr = spark.createDataFrame([(r["file_name"], r["header_line"], list(r["names"])) for r in header_rows],
                                "file_name string, header_line bigint, names array<string>")
    data = (lines.join(F.broadcast(hdr), "file_name")
            .filter(F.col("line_no") != F.col("header_line"))
            .withColumn("fields", F.split(F.col("line"), ",", -1)))
    data = data.filter(F.transform(F.col("fields"), normalize_name_col) != F.col("names"))
    too_long = F.size("fields") > F.size("names")
    quarantined = data.filter(too_long).select("file_name", "line_no", F.size("fields").alias("fields"),
                                               F.size("names").alias("header_fields"), "line")
    ok = data.filter(~too_long)
    cols = [F.col("file_name"), F.col("line_no")]
    for name in order:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        cols.append(_cast(value, name, order if all_text else text_columns, double_columns).alias(name))
    return Ingested(ok.select(*cols), quarantined, headers)


def header_names(lines: DataFrame) -> DataFrame:
    """(raw_name, normalized_name, files, collision) for every distinct raw header name."""
    headers = file_headers(lines)
    names = headers.select("file_name", F.explode(F.array_distinct("raw_names")).alias("raw_name"))
    per_name = names.groupBy("raw_name").agg(F.countDistinct("file_name").alias("files"))
    per_name = per_name.withColumn("normalized_name", normalize_name_col(F.col("raw_name")))
    clash = per_name.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("_variants"))
    return (per_name.join(clash, "normalized_name")
            .select("raw_name", "normalized_name", F.col("files").cast("bigint"),
                    (F.col("_variants") > 1).alias("collision")))


def write_ingested(result: Ingested, output_dir: str) -> None:
    """Write the parsed table and the quarantined lines as Parquet under output_dir (overwrite)."""
    result.table.write.mode("overwrite").parquet(os.path.join(output_dir, "flows"))
    result.quarantined.write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))

