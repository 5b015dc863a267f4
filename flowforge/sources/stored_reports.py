"""Reading CSV reports that experiments left in a results folder.

Files of one kind differ in their columns, so every file is read by its own header and columns are matched by name.
A report is known by its kind: a file belongs to it if its name ends with the kind, or the folder it lies in does.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = "array<struct<first: string, fields: map<string, string>>>"


def _parse(text):
    """The first column's name and the fields of every row of a CSV file; empty and missing fields are null."""
    rows = csv.reader(io.StringIO(text.removeprefix("﻿")))
    header = next(rows, [])
    if len(set(header)) < len(header):
        raise ValueError(f"a report has two columns of one name: {header}")
    return [(header[0], {name: value or None for name, value in zip(header, row + [""] * len(header))}) for row in rows if row]


def read_reports(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """source_file (the path below `folder`), first (name of the file's first column) and fields by name, of every row.

    Fails if no file below the folder is of this kind.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    plain = F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")
    start = len(root.replace("file:///", "file:/").rstrip("/")) + 2
    files = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
             .filter(F.col("_metadata.file_path").rlike(rf"{kind}(\.[a-z]+|/[^/]+)$"))
             .select(F.substring(plain, start, 100_000).alias("source_file"), "value"))
    if files.isEmpty():
        raise ValueError(f"no {kind} reports below {folder}")
    rows = files.select("source_file", F.explode(F.udf(_parse, ROWS)("value")).alias("_row"))
    return rows.select("source_file", "_row.first", "_row.fields")


def scan_reports(spark: SparkSession, folder: str, kind: str, columns: dict[str, str]) -> DataFrame:
    """All reports of a kind as one table: source_file, model_family and these columns (type by name).

    A file without a column has nulls in it. model_family is the first folder of the path, unless the file says it.
    """
    rows = read_reports(spark, folder, kind)
    family = F.coalesce(F.col("fields")["model_family"], F.split_part("source_file", F.lit("/"), F.lit(1)))
    return rows.select("source_file", family.alias("model_family"),
                       *[F.col("fields")[name].cast(kind_of).alias(name) for name, kind_of in columns.items()])


def scan_confusion_matrices(spark: SparkSession, folder: str, kind: str = "confusion_matrix") -> DataFrame:
    """Every cell of all wide confusion matrices below a folder: source_file, run_id, true_label, predicted_label, count.

    The first column of a file holds true labels, the header predicted ones; each file has only its own. run_id is the
    last number in the names of the file's folders. A cell that is not a whole number fails the job.
    """
    rows = read_reports(spark, folder, kind)
    cells = rows.select("source_file", F.col("fields")[F.col("first")].alias("true_label"),
                        F.explode(F.map_filter("fields", lambda name, _: name != F.col("first"))).alias("predicted_label", "_cell"))
    number = F.regexp_extract("_cell", r"^\s*(\d+)(\.0*)?\s*$", 1)
    message = F.concat(F.lit("not a number: '"), F.coalesce("_cell", F.lit("")), F.lit("' in "), F.col("source_file"))
    count = F.when(F.coalesce(number, F.lit("")) == "", F.raise_error(message).cast("bigint")).otherwise(number.cast("bigint"))
    run = F.regexp_extract(F.regexp_replace("source_file", "/[^/]*$", ""), r"(\d+)\D*$", 1)
    return cells.select("source_file", run.cast("bigint").alias("run_id"), "true_label", "predicted_label", count.alias("count"))
