"""Model selection over cross-validation results: merge writes, summarise folds, rank and pick winners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The 16 metrics every fold and hold-out evaluation records, in report order.
METRICS = (
    "accuracy",
    "precision_macro", "recall_macro", "f1_macro", "fpr_macro", "fnr_macro",
    "precision_weighted", "recall_weighted", "f1_weighted", "fpr_weighted", "fnr_weighted",
    "mcc", "roc_auc", "detection_latency_seconds", "fit_time", "score_time",
)

FOLD_KEY = ("run_id", "param_id", "n", "fold")
CONFIG_KEY = ("run_id", "param_id", "n")


def upsert_latest(writes: DataFrame, key: Sequence[str] = FOLD_KEY, time_col: str = "written_at") -> DataFrame:
    """Keep, per key, the row with the latest time_col; exact repeats collapse to one row.

    One hash aggregate with a map-side partial max_by, so repeated writes of a hot key are merged before
    the shuffle. Idempotent and independent of input order or batching.
    """
    key = list(key)
    others = [c for c in writes.columns if c not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(F.col(time_col), *[F.col(c) for c in others
                                                                                        if c != time_col]))
    merged = writes.groupBy(*key).agg(latest.alias("_row"))
    return merged.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*writes.columns)


def cv_summary(folds: DataFrame, group_cols: Sequence[str] = CONFIG_KEY, metrics: Sequence[str] = METRICS,
               prefix: str = "b_") -> DataFrame:
    """Per group: folds, params, and mean / sample deviation / sample variance of each metric.

    Nulls are skipped; deviation and variance are null with fewer than two values.
    """
    aggs = [F.count(F.lit(1)).alias("folds")]
    if "params" in folds.columns:
        aggs.append(F.min("params").alias("params"))
    for m in metrics:
        c = f"{prefix}{m}"
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"), F.var_samp(c).alias(f"{c}_var")]
    return folds.groupBy(*group_cols).agg(*aggs)


def rank_configs(summary: DataFrame, metric: str = "f1_macro", within: Sequence[str] = ("run_id",),
                 tie_cols: Sequence[str] = ("param_id", "n"), prefix: str = "b_") -> DataFrame:
    """rank = 1..count per group by metric mean desc, its deviation asc, mean fit time asc, nulls last."""
    if metric not in METRICS:
        raise ValueError(f"unknown selection metric {metric!r}; expected one of {', '.join(METRICS)}")
    mean, std, fit = f"{prefix}{metric}_mean", f"{prefix}{metric}_std", f"{prefix}fit_time_mean"
    order = [F.col(mean).desc_nulls_last(), F.col(std).asc_nulls_last(), F.col(fit).asc_nulls_last(),
             *[F.col(c).asc() for c in tie_cols]]
    w = Window.partitionBy(*within).orderBy(*order)
    return summary.withColumn("rank", F.row_number().over(w).cast("int"))


def best_config(ranked: DataFrame, metric: str = "f1_macro", prefix: str = "b_") -> DataFrame:
    """The rank-1 row of every group, with the selection metric and column named."""
    return (ranked.filter(F.col("rank") == 1)
            .withColumn("selection_metric", F.lit(metric))
            .withColumn("selection_column", F.lit(f"{prefix}{metric}_mean"))
            .withColumnRenamed("param_id", "best_param_id")
            .withColumnRenamed("params", "best_params"))


def publication_table(summary: DataFrame, key_cols: Sequence[str] = CONFIG_KEY, metrics: Sequence[str] = METRICS,
                      prefix: str = "b_", places: int = 6) -> DataFrame:
    """n, folds, and mean_m / std_m of every metric (only the mean for times), rounded half-to-even."""
    cols = [F.col(c) for c in key_cols]
    if "folds" in summary.columns:
        cols.append(F.col("folds"))
    for m in metrics:
        cols.append(F.bround(F.col(f"{prefix}{m}_mean"), places).alias(f"mean_{m}"))
        if m not in ("fit_time", "score_time"):
            cols.append(F.bround(F.col(f"{prefix}{m}_std"), places).alias(f"std_{m}"))
    return summary.select(*cols)
