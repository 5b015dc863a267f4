"""Exact stratified splits, folds and seeded shuffles.

Row choices come from the seeded draw in functions.draws and exact per-class quotas, so the same seed
and input give the same split however the table is partitioned. Per-class ranks use the bucketed rank
of functions.ranking, so the largest class is never ranked by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.functions.draws import uniform_draw
from flowforge.functions.ranking import DEFAULT_ROWS_PER_BUCKET, bucket_count, rank_by_draw


def class_sizes(df: DataFrame, label_col: str) -> list[tuple]:
    """(label, rows) of every class, sorted by label. One row per class comes back to the driver."""
    return sorted((r[0], r[1]) for r in df.groupBy(label_col).count().collect())


def _ranked(df, label_col, id_col, seed, purpose, sizes, rows_per_bucket):
    largest = max((n for _, n in sizes), default=1)
    draw = df.withColumn("_u", uniform_draw(seed, purpose, F.col(id_col)))
    return rank_by_draw(draw, [label_col], "_u", id_col, bucket_count(largest, rows_per_bucket), "_rank")


def _quota_table(spark, label_col, quotas: dict, label_type: str):
    return spark.createDataFrame([(k, int(v)) for k, v in quotas.items()], f"{label_col} {label_type}, _quota bigint")


def _label_type(df, label_col):
    return df.schema[label_col].dataType.simpleString()


def stratified_split(df: DataFrame, label_col: str = "LABEL", test_size: float = 0.2, seed: int = 42,
                     id_col: str = "row_id", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add partition 'train' / 'test': each class of n rows sends round-half-even(n * test_size) rows,
    clamped to [1, n - 1], to test."""
    if label_col not in df.columns:
        raise ValueError(f"label column {label_col!r} not found")
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie in (0, 1)")
    sizes = class_sizes(df, label_col)
    single = [k for k, n in sizes if n < 2]
    if single:
        raise ValueError(f"classes with a single row cannot be split: {single}")
    quotas = {k: min(max(round(n * test_size), 1), n - 1) for k, n in sizes}
    return _assign_by_quota(df, label_col, quotas, seed, "split", id_col, sizes, rows_per_bucket)


def _assign_by_quota(df, label_col, quotas, seed, purpose, id_col, sizes, rows_per_bucket):
    spark = df.sparkSession
    ranked = _ranked(df, label_col, id_col, seed, purpose, sizes, rows_per_bucket)
    quota = _quota_table(spark, label_col, quotas, _label_type(df, label_col))
    out = ranked.join(F.broadcast(quota), label_col)
    part = F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train")
    return out.withColumn("partition", part).drop("_u", "_rank", "_quota")


def proportional_quotas(sizes: list[tuple], test_size: float) -> dict:
    """Largest-remainder share of T = ceil(N * test_size) test rows; ties to the larger class, then lower label."""
    total = sum(n for _, n in sizes)
    t = math.ceil(total * test_size)
    base = {k: (n * t) // total for k, n in sizes}
    rest = t - sum(base.values())
    order = sorted(sizes, key=lambda kn: (-((kn[1] * t) % total), -kn[1], kn[0]))
    for k, _ in order[:rest]:
        base[k] += 1
    return base


def stratified_split_proportional(df: DataFrame, label_col: str = "LABEL", test_size: float = 0.2, seed: int = 42,
                                  id_col: str = "row_id",
                                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add partition: the total test size is fixed first and shared among classes by largest remainder."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie in (0, 1)")
    sizes = class_sizes(df, label_col)
    quotas = proportional_quotas(sizes, test_size)
    return _assign_by_quota(df, label_col, quotas, seed, "split", id_col, sizes, rows_per_bucket)


def stratified_kfold(df: DataFrame, label_col: str = "LABEL", k: int = 5, seed: int = 42, id_col: str = "row_id",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add fold 1..k: rows take consecutive positions class after class in a seeded order, and position
    p goes to fold (p mod k) + 1, so fold sizes differ by at most one per class and overall."""
    sizes = class_sizes(df, label_col)
    if not sizes or max(n for _, n in sizes) < k:
        raise ValueError(f"every class has fewer than {k} rows")
    offsets, running = {}, 0
    for key, n in sizes:
        offsets[key] = running
        running += n
    ranked = _ranked(df, label_col, id_col, seed, "fold", sizes, rows_per_bucket)
    off = _quota_table(df.sparkSession, label_col, offsets, _label_type(df, label_col))
    fold = (F.pmod(F.col("_quota") + F.col("_rank") - 1, F.lit(k)) + 1).cast("int")
    return ranked.join(F.broadcast(off), label_col).withColumn("fold", fold).drop("_u", "_rank", "_quota")


def shuffle_positions(df: DataFrame, seed: int = 42, id_col: str = "row_id",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add position: a seeded permutation of 0..N-1, independent of partitioning."""
    n = df.count()
    draw = df.withColumn("_u", uniform_draw(seed, "shuffle", F.col(id_col))).withColumn("_g", F.lit(0))
    ranked = rank_by_draw(draw, ["_g"], "_u", id_col, bucket_count(n, rows_per_bucket), "_rank")
    return ranked.withColumn("position", F.col("_rank") - 1).drop("_u", "_g", "_rank")


def split_distribution(df: DataFrame, label_col: str = "LABEL", n_columns: int | None = None) -> DataFrame:
    """Rows per (partition, class) for 'original', 'train' and 'test', plus a total row per partition.

    Class rows carry their share of the partition; total rows the partition's share of the original.
    One grouping-sets aggregate computes every count.
    """
    counts = df.groupBy("partition", label_col).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.persist()
    original = counts.groupBy(label_col).agg(F.sum("rows").alias("rows")).withColumn("partition", F.lit("original"))
    per_class = counts.unionByName(original)
    totals = per_class.groupBy("partition").agg(F.sum("rows").alias("_total"))
    classes = (per_class.join(totals, "partition")
               .withColumn("proportion", F.col("rows") / F.col("_total")).drop("_total"))
    everything = Window.partitionBy()
    orig_total = F.max(F.when(F.col("partition") == "original", F.col("_total"))).over(everything)
    tot_rows = (totals.withColumn("_orig", orig_total)
                .select("partition", F.lit(None).cast(df.schema[label_col].dataType).alias(label_col),
                        F.col("_total").alias("rows"), (F.col("_total") / F.col("_orig")).alias("proportion")))
    out = classes.unionByName(tot_rows).withColumn("rows", F.col("rows").cast("bigint"))
    cols = n_columns if n_columns is not None else len([c for c in df.columns if c not in ("row_id", "partition")])
    return out.withColumn("columns", F.lit(cols).cast("int")).select("partition", label_col, "rows", "columns",
                                                                        "proportion")
