"""Skew-safe ranks.

A plain Window.partitionBy(label) sends a whole class to one task; with a class holding most rows that
task becomes the job. The helpers here spread every group over many tasks and still return the exact
result of the plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Whole rows are ranked, and several buckets may share a task: wide rows make 100,000 of them tens of megabytes.
DEFAULT_ROWS_PER_BUCKET = 100_000


def bucket_count(largest_group: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Buckets needed so that the largest group puts about rows_per_bucket rows in each."""
    return max(1, math.ceil(max(largest_group, 1) / max(rows_per_bucket, 1)))


def rank_by_draw(df: DataFrame, group_cols: Sequence[str], draw_col: str, tie_col: str, buckets: int,
                 rank_col: str = "rank") -> DataFrame:
    """Add rank_col: the 1-based row number within each group ordered by (draw_col, tie_col).

    draw_col must be uniform on [0, 1) (see functions.draws). Rows go to bucket floor(draw * buckets);
    per-bucket counts are prefix-summed inside each group (a table of groups x buckets rows) and the row
    number is taken inside a (group, bucket) window, so a group of any size is ranked by many tasks.
    Group keys must not be null.
    """
    group_cols = list(group_cols)
    bucket = F.least(F.floor(F.col(draw_col) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    with_bucket = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(draw_col), F.col(tie_col))
    numbered = with_bucket.withColumn("_in_bucket", F.row_number().over(in_bucket))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
               .drop("_rows"))
    return (numbered.join(offsets, on=[*group_cols, "_bucket"])
            .withColumn(rank_col, (F.col("_offset") + F.col("_in_bucket")).cast("bigint"))
            .drop("_bucket", "_in_bucket", "_offset"))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, n: int, salt_col: str,
                    salts: int = 64, rank_col: str | None = None) -> DataFrame:
    """Exact first n rows of each group under order_cols, computed in two stages.

    Stage one keeps the first n rows of every (group, salt) slice, salt = pmod(xxhash64(salt_col), salts),
    so a huge group is cut down by many tasks; stage two ranks the at most salts * n survivors per group.
    order_cols must make the order total (end with a unique column) for the result to be deterministic.
    """
    group_cols = list(group_cols)
    order = list(order_cols)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r1", F.row_number().over(first)).filter(F.col("_r1") <= n)
    second = Window.partitionBy(*group_cols).orderBy(*order)
    out = survivors.withColumn("_r2", F.row_number().over(second)).filter(F.col("_r2") <= n)
    if rank_col:
        out = out.withColumn(rank_col, F.col("_r2"))
    return out.drop("_salt", "_r1", "_r2")


def in_ranges(df: DataFrame, order_cols: Sequence[str], range_col: str, partitions: int | None = None) -> DataFrame:
    """df with range_col: the number of the range of order_cols that a row falls in, in their order.

    Ranges hold about equally many rows whatever the values are; rows that are equal in order_cols share one. The
    table is checkpointed, so that every later pass sees the same ranges.
    """
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    return ranged.withColumn(range_col, F.spark_partition_id()).checkpoint(eager=True)


def dense_index(df: DataFrame, order_cols: Sequence[str], index_col: str = "index",
                partitions: int | None = None) -> DataFrame:
    """0-based position of every row under a total order on order_cols, without a single-task window.

    Rows are range-partitioned on order_cols and numbered inside their partition; partition sizes are
    prefix-summed on the driver (one number per partition).
    """
    order_cols = list(order_cols)
    ranged = in_ranges(df, order_cols, "_pid", partitions)
    local = Window.partitionBy("_pid").orderBy(*order_cols)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    return (ranged.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, (F.col("_offset") + F.col("_local") - 1).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
