"""Comparisons between experiment runs: what rebalancing gains, and whether repeated runs agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforge.plans.run_reports import (CLASSIFICATION_METRICS_SQL, UPSERT_FOLD_SCORES_SQL, classification_metrics,
                                         latest_folds)
from flowforge.sources.tables import read_table

SETUP = ["dataset", "model_family", "scaler", "use_pca"]
REPEAT = ["dataset", "experiment", "target_n", "seed"]
#: Results further apart than this differ.
TOLERANCE = 1e-9


def rebalancing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality of every rebalancing strategy, and its gain over no rebalancing in the same setup.

    A setup is a dataset, model family, scaler and PCA choice. Metrics are means over its runs with hold-out
    predictions; the gains are null where no run went without rebalancing.
    """
    runs = read_table(spark, data_dir, "runs").select("run_id", *SETUP, "strategy").dropDuplicates(["run_id"])
    means = (runs.join(classification_metrics(spark, data_dir), "run_id").groupBy(*SETUP, "strategy")
             .agg(F.count(F.lit(1)).alias("runs"), *[F.avg(m).alias(m) for m in ("accuracy", "f1_macro", "mcc")]))
    setup = Window.partitionBy(*SETUP)
    for metric in ("f1_macro", "mcc"):
        plain = F.max(F.when(F.col("strategy") == "NONE", F.col(metric))).over(setup)
        means = means.withColumn(f"{metric}_delta", F.col(metric) - plain)
    return means


def reproducibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished experiments that were run again with the same seed, and how many of their fold results differ.

    A fold result is compared where at least two of the runs have it. It differs if F1, accuracy or MCC are more
    than 1e-9 apart between two runs, or known in one and null in another.
    """
    runs = (read_table(spark, data_dir, "runs").filter(F.col("status") == "finished")
            .select("run_id", *REPEAT).dropDuplicates(["run_id"]))
    metrics = ("b_f1_macro", "b_accuracy", "b_mcc")
    gap = {m: F.max(m) - F.min(m) for m in metrics}
    apart = F.lit(False)
    for m in metrics:
        mixed = (F.count(m) > 0) & (F.count(m) < F.count(F.lit(1)))
        apart = apart | mixed | F.coalesce(gap[m] > TOLERANCE, F.lit(False))
    cells = (latest_folds(spark, data_dir).join(runs, "run_id").groupBy(*REPEAT, "param_id", "n", "fold")
             .agg(F.count(F.lit(1)).alias("rows"), apart.alias("apart"),
                  F.when(F.count("b_f1_macro") > 1, gap["b_f1_macro"]).alias("gap"))
             .filter("rows > 1"))
    none = F.lit(None).cast("double")
    parts = runs.select(*REPEAT, F.lit(1).alias("run"), F.lit(0).alias("cell"), F.lit(0).alias("apart"), none.alias("gap"))
    parts = parts.unionByName(cells.select(*REPEAT, F.lit(0).alias("run"), F.lit(1).alias("cell"),
                                           F.col("apart").cast("int").alias("apart"), "gap"))
    return (parts.groupBy(*REPEAT).agg(F.sum("run").alias("runs"), F.sum("cell").alias("compared"),
                                       F.sum("apart").alias("differing"), F.max("gap").alias("max_f1_gap"))
            .filter("runs > 1"))


REBALANCING_IMPACT_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}),
s AS (SELECT dataset, model_family, scaler, use_pca, strategy, count(*) AS runs, avg(accuracy) AS accuracy,
        avg(f1_macro) AS f1_macro, avg(mcc) AS mcc
      FROM (SELECT DISTINCT run_id, dataset, model_family, scaler, use_pca, strategy FROM runs) JOIN m USING (run_id)
      GROUP BY ALL)
SELECT s.*, s.f1_macro - b.f1_macro AS f1_macro_delta, s.mcc - b.mcc AS mcc_delta
FROM s LEFT JOIN s AS b ON b.strategy = 'NONE' AND b.dataset IS NOT DISTINCT FROM s.dataset
  AND b.model_family IS NOT DISTINCT FROM s.model_family AND b.scaler IS NOT DISTINCT FROM s.scaler
  AND b.use_pca IS NOT DISTINCT FROM s.use_pca
"""

REPRODUCIBILITY_CHECK_SQL = f"""
WITH f AS ({UPSERT_FOLD_SCORES_SQL}),
r AS (SELECT DISTINCT run_id, dataset, experiment, target_n, seed FROM runs WHERE status = 'finished'),
x AS (SELECT r.*, f.* EXCLUDE (run_id) FROM r JOIN f USING (run_id)),
pairs AS (SELECT a.dataset, a.experiment, a.target_n, a.seed, a.param_id, a.n, a.fold,
    bool_or(NOT (a.b_f1_macro IS NOT DISTINCT FROM b.b_f1_macro OR coalesce(abs(a.b_f1_macro - b.b_f1_macro) <= 1e-9, false))
         OR NOT (a.b_accuracy IS NOT DISTINCT FROM b.b_accuracy OR coalesce(abs(a.b_accuracy - b.b_accuracy) <= 1e-9, false))
         OR NOT (a.b_mcc IS NOT DISTINCT FROM b.b_mcc OR coalesce(abs(a.b_mcc - b.b_mcc) <= 1e-9, false))) AS apart,
    max(abs(a.b_f1_macro - b.b_f1_macro)) AS gap
  FROM x AS a JOIN x AS b ON a.run_id < b.run_id AND a.dataset IS NOT DISTINCT FROM b.dataset
    AND a.experiment IS NOT DISTINCT FROM b.experiment AND a.target_n IS NOT DISTINCT FROM b.target_n
    AND a.seed IS NOT DISTINCT FROM b.seed AND a.param_id = b.param_id AND a.n = b.n AND a.fold = b.fold
  GROUP BY ALL),
g AS (SELECT dataset, experiment, target_n, seed, count(*) AS runs FROM r GROUP BY ALL HAVING count(*) > 1)
SELECT g.*, count(p.fold) AS compared, count(*) FILTER (WHERE p.apart) AS differing, max(p.gap) AS max_f1_gap
FROM g LEFT JOIN pairs AS p ON g.dataset IS NOT DISTINCT FROM p.dataset AND g.experiment IS NOT DISTINCT FROM p.experiment
  AND g.target_n IS NOT DISTINCT FROM p.target_n AND g.seed IS NOT DISTINCT FROM p.seed
GROUP BY g.dataset, g.experiment, g.target_n, g.seed, g.runs
"""
