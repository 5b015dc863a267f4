"""Analytics across experiment runs: size sweeps, marginal gain, PCA impact and restart bookkeeping."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series of the marginal-gain table: metric columns and time columns of the sweep summary.
GAIN_METRICS = ("f1_macro_mean", "f1_macro_std", "accuracy_mean")
GAIN_TIMES = ("fit_time", "score_time", "total_time")


def sweep_summary_by_size(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Per (dataset, n) over phase-A2 runs: runs and plain means of the per-run CV means and deviations."""
    sweep = runs.filter(F.col("phase") == "A2").select("run_id", "dataset")
    per_run = (summary.join(sweep, "run_id")
               .select("dataset", "n", "run_id",
                       F.col("b_f1_macro_mean").alias("f1_macro_mean"),
                       F.col("b_f1_macro_std").alias("f1_macro_std"),
                       F.col("b_accuracy_mean").alias("accuracy_mean"),
                       F.col("b_fit_time_mean").alias("fit_time"),
                       F.col("b_score_time_mean").alias("score_time"))
               .withColumn("total_time", F.col("fit_time") + F.col("score_time")))
    return (per_run.groupBy("dataset", "n")
            .agg(F.countDistinct("run_id").alias("runs"),
                 *[F.avg(c).alias(c) for c in ("f1_macro_mean", "f1_macro_std", "accuracy_mean",
                                                "fit_time", "score_time", "total_time")]))


def minmax_normalize(df: DataFrame, value_col: str, group_cols: Sequence[str], out_col: str) -> DataFrame:
    """Scale value_col to [0, 1] within each group; all 0 when max and min are numerically equal."""
    w = Window.partitionBy(*group_cols)
    lo, hi = F.min(value_col).over(w), F.max(value_col).over(w)
    close = (hi - lo) <= (F.lit(1e-8) + F.lit(1e-5) * F.abs(lo))
    scaled = F.when(F.col(value_col).isNull(), F.lit(None).cast("double")) \
        .when(close, F.lit(0.0)).otherwise((F.col(value_col) - lo) / (hi - lo))
    return df.withColumn(out_col, scaled)


def marginal_gain(sweep: DataFrame, series_cols: Sequence[str] = ("dataset",),
                  metrics: Sequence[str] = GAIN_METRICS, times: Sequence[str] = GAIN_TIMES) -> DataFrame:
    """Long table of metric gained per second of added time along increasing n, per series."""
    s = list(series_cols)
    metric_stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("metric_value"))
                                       for m in metrics]))
    time_stack = F.explode(F.array(*[F.struct(F.lit(t).alias("time_kind"), F.col(t).cast("double").alias("time"))
                                     for t in times]))
    long = (sweep.select(*s, "n", metric_stack.alias("_m"), *times)
            .select(*s, "n", "_m.metric", "_m.metric_value", time_stack.alias("_t"))
            .select(*s, "metric", "_t.time_kind", "n", "metric_value", "_t.time"))
    keys = [*s, "metric", "time_kind"]
    w = Window.partitionBy(*keys).orderBy("n")
    long = (long.withColumn("delta_metric", F.col("metric_value") - F.lag("metric_value").over(w))
            .withColumn("delta_time", F.col("time") - F.lag("time").over(w)))
    long = long.withColumn("gain", F.when(F.col("delta_time") > 0, F.col("delta_metric") / F.col("delta_time")))
    return minmax_normalize(long, "gain", keys, "gain_normalized")


def pca_impact(runs: DataFrame, best: DataFrame) -> DataFrame:
    """Per (dataset, model_family): winners' mean CV macro F1 and fit time with and without PCA."""
    phased = runs.filter(F.col("phase").isin("B", "C")).select(
        "run_id", "dataset", "model_family", (F.col("phase") == "B").alias("with_pca"))
    joined = phased.join(best.select("run_id", "b_f1_macro_mean", "b_fit_time_mean"), "run_id")
    def side(flag, col):
        return F.avg(F.when(F.col("with_pca") == flag, F.col(col)))

    out = joined.groupBy("dataset", "model_family").agg(
        side(True, "b_f1_macro_mean").alias("f1_pca"), side(False, "b_f1_macro_mean").alias("f1_no_pca"),
        side(True, "b_fit_time_mean").alias("fit_pca"), side(False, "b_fit_time_mean").alias("fit_no_pca"))
    return out.select("dataset", "model_family", "f1_pca", "f1_no_pca",
                      (F.col("f1_pca") - F.col("f1_no_pca")).alias("f1_delta"), "fit_pca", "fit_no_pca",
                      (F.col("fit_no_pca") - F.col("fit_pca")).alias("time_saved"))


def resolve_restart_chains(runs: DataFrame) -> DataFrame:
    """Root run, depth and chain status of every run, by pointer doubling over restarted_from.

    Each row holds the furthest ancestor reached so far, the hops to it and that ancestor's parent.
    A round joins the table to itself on that parent and adopts the parent's own state, doubling the
    distance covered, so a chain of length L resolves in about log2(L) rounds. A pointer still open after
    log2(rows) + 2 rounds can only come from a cycle.
    """
    ids = runs.select(F.col("run_id").alias("restarted_from"), F.lit(True).alias("_known"))
    state = (runs.select("run_id", "restarted_from").join(ids, "restarted_from", "left")
             .select("run_id", F.col("run_id").alias("root"), F.lit(0).alias("depth"),
                     F.when(F.col("_known"), F.col("restarted_from")).alias("next"))).cache()
    total = state.count()
    rounds = int(math.ceil(math.log2(total + 1))) + 2
    for _ in range(rounds):
        if state.filter(F.col("next").isNotNull()).limit(1).count() == 0:
            break
        hop = state.select(F.col("run_id").alias("_at"), F.col("root").alias("_root"),
                           F.col("depth").alias("_depth"), F.col("next").alias("_next"))
        open_ = F.col("next").isNotNull()
        state = (state.join(hop, F.col("next") == F.col("_at"), "left")
                 .select("run_id",
                         F.when(open_, F.col("_root")).otherwise(F.col("root")).alias("root"),
                         F.when(open_, F.col("depth") + 1 + F.col("_depth")).otherwise(F.col("depth")).alias("depth"),
                         F.when(open_, F.col("_next")).alias("next"))).cache()
    if state.filter(F.col("next").isNotNull()).limit(1).count() > 0:
        raise ValueError("restart chains contain a cycle")
    status = (state.join(runs.select("run_id", "status", "started_at"), "run_id")
              .groupBy("root").agg(F.max_by("status", F.struct("started_at", "run_id")).alias("chain_status")))
    return (state.join(status, "root")
            .select("run_id", F.col("root").alias("root_run_id"), F.col("depth").cast("int"), "chain_status"))


def expected_fold_work(runs: DataFrame, grids: dict[str, list[int]], sweep_sizes: Sequence[int],
                       folds: int = 5) -> DataFrame:
    """Every (run_id, param_id, n, fold) a run is expected to write.

    grids maps model family to its param ids; a sweep run (phase A2) expects param 1 at each sweep size,
    other runs their grid at target_n. Work rows are generated per run with explode, not joins.
    """
    family_ids = F.create_map(*[x for fam, ids in grids.items()
                                for x in (F.lit(fam), F.array(*[F.lit(i) for i in ids]))])
    sizes = F.array(*[F.lit(int(n)).cast("bigint") for n in sweep_sizes])
    is_sweep = F.col("phase") == "A2"
    work = runs.select(
        "run_id",
        F.explode(F.when(is_sweep, F.array(F.lit(1))).otherwise(family_ids[F.col("model_family")])).alias("param_id"),
        F.when(is_sweep, sizes).otherwise(F.array(F.col("target_n").cast("bigint"))).alias("_sizes"))
    work = work.select("run_id", "param_id", F.explode("_sizes").alias("n"))
    return work.select("run_id", F.col("param_id").cast("int"), "n",
                       F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))


def pending_folds(runs: DataFrame, folds_written: DataFrame, grids: dict[str, list[int]],
                  sweep_sizes: Sequence[int], folds: int = 5) -> DataFrame:
    """Expected fold work of stopped runs nobody restarted yet, minus what they already wrote."""
    restarted = runs.filter(F.col("restarted_from").isNotNull()).select(F.col("restarted_from").alias("run_id"))
    waiting = runs.filter(F.col("status") == "stopped").join(restarted, "run_id", "left_anti")
    expected = expected_fold_work(waiting, grids, sweep_sizes, folds)
    done = folds_written.select("run_id", "param_id", "n", "fold").distinct()
    return expected.join(done, ["run_id", "param_id", "n", "fold"], "left_anti")
