"""Reports over stored experiment results: hold-out predictions, class probabilities and fold scores.

Each job reads the result tables from a folder and returns one report DataFrame. Repeated writes are
merged first: predictions and probabilities by their row key, fold scores by latest write per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import analytics, metrics, selection
from flowforge.plans.grids import GRIDS, SWEEP_SIZES, grid_points
from flowforge.sources.tables import read_table

RUN = ["run_id"]
CLASSIFICATION_COLUMNS = ["run_id", "rows", "accuracy", "precision_macro", "recall_macro", "f1_macro",
                          "fpr_macro", "fnr_macro", "precision_weighted", "recall_weighted", "f1_weighted",
                          "fpr_weighted", "fnr_weighted", "mcc"]


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions with repeated writes of a (run_id, holdout_index) collapsed to one row."""
    return read_table(spark, data_dir, "holdout_predictions").dropDuplicates(["run_id", "holdout_index"])


def probability_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities with repeats of a (run_id, holdout_index, class) collapsed to one row."""
    return read_table(spark, data_dir, "class_probabilities").dropDuplicates(["run_id", "holdout_index", "class"])


def latest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.upsert_latest(read_table(spark, data_dir, "fold_scores"))


def label_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, each label seen in its hold-out truth or predictions."""
    return metrics.label_universe(holdout_rows(spark, data_dir), RUN)


def _dense(spark, data_dir):
    pred = holdout_rows(spark, data_dir)
    counts = metrics.confusion_counts(pred, RUN)
    return metrics.dense_confusion(counts, metrics.label_universe(pred, RUN), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, dense confusion counts over its label universe, zero cells included."""
    return _dense(spark, data_dir).select("run_id", "true_label", "predicted_label", "count")


def confusion_wide(dense: DataFrame) -> DataFrame:
    """One wide matrix per run: true_label, then one count column per predicted class."""
    labels = sorted(r[0] for r in dense.select("predicted_label").distinct().collect())
    return (dense.groupBy("run_id", "true_label").pivot("predicted_label", labels).agg(F.sum("count"))
            .fillna(0))


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, confusion counts with each cell's share of its true class."""
    return metrics.normalize_confusion(_dense(spark, data_dir), RUN) \
        .select("run_id", "true_label", "predicted_label", "count", "share")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class: support, predicted rows, hits, precision, recall, F1, FPR and FNR."""
    pred = holdout_rows(spark, data_dir)
    m = metrics.class_margins(metrics.confusion_counts(pred, RUN), metrics.label_universe(pred, RUN), RUN)
    return m.select("run_id", F.col("label").cast("int"), "t", "p", "tp", "precision", "recall", "f1", "fpr", "fnr")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, hold-out accuracy, macro and weighted rates and MCC."""
    return metrics.classification_summary(holdout_rows(spark, data_dir), RUN).select(*CLASSIFICATION_COLUMNS)


def roc_auc_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, exact one-vs-rest ROC AUC weighted by true class size."""
    probs = probability_rows(spark, data_dir)
    rows = probs.select("run_id", "holdout_index", "true_label").dropDuplicates(["run_id", "holdout_index"])
    return metrics.roc_auc_weighted(probs, rows, RUN)


def probability_sum_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose per-row class probabilities do not sum to 1 within 1e-6."""
    return metrics.probability_sum_violations(probability_rows(spark, data_dir), RUN)


def holdout_prediction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and hold-out row: true and predicted class and whether they match."""
    return holdout_rows(spark, data_dir).select(
        "run_id", "holdout_index", "true_label", "predicted_label",
        (F.col("true_label") == F.col("predicted_label")).alias("is_correct"))


def missed_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and attack class (code other than 0): rows, rows called benign, rows correct."""
    pred = holdout_rows(spark, data_dir).filter(F.col("true_label") != 0)
    out = pred.groupBy("run_id", "true_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted_label") == 0).alias("called_benign"),
        F.count_if(F.col("predicted_label") == F.col("true_label")).alias("correct"))
    return out.withColumn("missed_share", F.col("called_benign") / F.col("rows"))


def text_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of text-to-text predictions equal to the target after trimming surrounding white space."""
    pairs = read_table(spark, data_dir, "text_label_outputs")
    def strip(c):
        return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")

    hit = F.coalesce(strip("predicted_text") == strip("target_text"), F.lit(False))
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(hit).alias("matches")) \
        .withColumn("exact_match", F.try_divide(F.col("matches").cast("double"), F.col("pairs").cast("double")))


def upsert_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold results with only the latest write of each (run, grid point, size, fold)."""
    return latest_folds(spark, data_dir)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, grid point, size): fold count, params and mean / sample std / sample variance of 16 metrics."""
    return selection.cv_summary(latest_folds(spark, data_dir))


def rank_configs(spark: SparkSession, data_dir: str, metric: str = "f1_macro") -> DataFrame:
    """Grid points ranked within each run by CV macro F1, lower deviation, lower fit time."""
    ranked = selection.rank_configs(selection.cv_summary(latest_folds(spark, data_dir)), metric)
    return ranked.select("run_id", "param_id", "n", "rank", f"b_{metric}_mean", f"b_{metric}_std",
                         "b_fit_time_mean")


def _best(spark, data_dir):
    return selection.best_config(selection.rank_configs(selection.cv_summary(latest_folds(spark, data_dir))))


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the winning grid point with its params and CV means."""
    return _best(spark, data_dir).select("run_id", "selection_metric", "selection_column", "best_param_id",
                                         "best_params", "b_f1_macro_mean", "b_f1_macro_std", "b_accuracy_mean")


def cv_publication_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV summary renamed mean_* / std_* and rounded half-to-even to six places."""
    return selection.publication_table(selection.cv_summary(latest_folds(spark, data_dir)))


def sweep_summary_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and target size: CV metrics of sampling-size sweeps averaged over runs."""
    return analytics.sweep_summary_by_size(read_table(spark, data_dir, "runs"),
                                           selection.cv_summary(latest_folds(spark, data_dir)))


def marginal_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric gained per added second along increasing sample size, raw and scaled to 0..1 per series."""
    sweep = sweep_summary_by_size(spark, data_dir)
    return analytics.marginal_gain(sweep).select(
        "dataset", "metric", "time_kind", "n", "metric_value", "time", "delta_metric", "delta_time", "gain",
        "gain_normalized")


def pca_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and model family: winners' CV macro F1 and fit time with and without PCA."""
    return analytics.pca_impact(read_table(spark, data_dir, "runs"), _best(spark, data_dir))


def resolve_restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the first run of its restart chain, restarts followed, and the chain's latest status."""
    return analytics.resolve_restart_chains(read_table(spark, data_dir, "runs"))


def restart_pending_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points, sizes and folds a stopped, not yet restarted run still has to compute."""
    grids = {family: [pid for pid, _ in grid_points(family)] for family in GRIDS}
    return analytics.pending_folds(read_table(spark, data_dir, "runs"),
                                   read_table(spark, data_dir, "fold_scores"), grids, SWEEP_SIZES)


RUN_META = ["dataset", "experiment", "model_family", "scaler", "use_pca", "strategy"]


def sweep_fold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fold rows of sampling-size sweep runs with their experiment metadata."""
    runs = read_table(spark, data_dir, "runs").filter(F.col("phase") == "A2").select("run_id", *RUN_META)
    return (latest_folds(spark, data_dir).join(runs, "run_id")
            .select("run_id", "n", "fold", *RUN_META, "b_f1_macro", "b_accuracy", "b_fit_time", "b_score_time"))


def holdout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's hold-out results with run metadata in one table."""
    runs = read_table(spark, data_dir, "runs").select("run_id", *RUN_META)
    cls = classification_metrics(spark, data_dir).select(
        "run_id", F.col("rows").alias("test_rows"), F.col("accuracy").alias("h_accuracy"),
        F.col("f1_macro").alias("h_f1_macro"), F.col("f1_weighted").alias("h_f1_weighted"),
        F.col("mcc").alias("h_mcc"))
    auc = roc_auc_weighted(spark, data_dir).select("run_id", F.col("roc_auc").alias("h_roc_auc"))
    return runs.join(cls, "run_id").join(auc, "run_id", "left")


def build_comparison_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finished phase B or C run: its winner's CV results and its hold-out results."""
    runs = (read_table(spark, data_dir, "runs")
            .filter((F.col("status") == "finished") & F.col("phase").isin("B", "C"))
            .select("run_id", "dataset", "experiment", "model_family", "scaler", "use_pca", "strategy"))
    best = _best(spark, data_dir).select("run_id", "best_param_id", F.col("b_f1_macro_mean").alias("mean_f1_macro"),
                                         F.col("b_f1_macro_std").alias("std_f1_macro"),
                                         F.col("b_accuracy_mean").alias("mean_accuracy"))
    hold = classification_metrics(spark, data_dir).select(
        "run_id", F.col("f1_macro").alias("holdout_f1_macro"), F.col("accuracy").alias("holdout_accuracy"))
    out = runs.join(best, "run_id", "left").join(hold, "run_id", "left")
    for c in ("mean_f1_macro", "std_f1_macro", "mean_accuracy", "holdout_f1_macro", "holdout_accuracy"):
        out = out.withColumn(c, F.bround(F.col(c), 6))
    return out.orderBy("model_family", "experiment", "run_id")


# Reference SQL (DuckDB) for the reports above, over the result tables registered as views by name.
# Tests compare each job with its statement.

HOLDOUT_DEDUP = "SELECT DISTINCT run_id, holdout_index, true_label, predicted_label FROM holdout_predictions"

LABEL_UNIVERSE_SQL = f"""
WITH p AS ({HOLDOUT_DEDUP})
SELECT run_id, label, bool_or(t) AS in_truth, bool_or(pr) AS in_prediction FROM (
  SELECT run_id, true_label AS label, true AS t, false AS pr FROM p
  UNION ALL SELECT run_id, predicted_label, false, true FROM p) GROUP BY run_id, label
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({HOLDOUT_DEDUP}),
u AS (SELECT DISTINCT run_id, true_label AS label FROM p UNION SELECT DISTINCT run_id, predicted_label FROM p),
c AS (SELECT run_id, true_label, predicted_label, count(*) AS cnt FROM p GROUP BY ALL)
SELECT a.run_id, a.label AS true_label, b.label AS predicted_label, coalesce(c.cnt, 0)::BIGINT AS count
FROM u a JOIN u b ON a.run_id = b.run_id
LEFT JOIN c ON c.run_id = a.run_id AND c.true_label = a.label AND c.predicted_label = b.label
"""

CONFUSION_NORMALIZED_SQL = f"""
WITH m AS ({CONFUSION_MATRIX_SQL})
SELECT *, coalesce(count / nullif(sum(count) OVER (PARTITION BY run_id, true_label), 0), 0.0) AS share FROM m
"""

_CLASS_MARGINS_SQL = f"""
WITH p AS ({HOLDOUT_DEDUP}),
u AS (SELECT DISTINCT run_id, true_label AS label FROM p UNION SELECT DISTINCT run_id, predicted_label FROM p),
n AS (SELECT run_id, count(*) AS N FROM p GROUP BY run_id),
m AS (SELECT u.run_id, u.label,
        (SELECT count(*) FROM p WHERE p.run_id = u.run_id AND p.true_label = u.label) AS t,
        (SELECT count(*) FROM p WHERE p.run_id = u.run_id AND p.predicted_label = u.label) AS pp,
        (SELECT count(*) FROM p WHERE p.run_id = u.run_id AND p.true_label = u.label
                                    AND p.predicted_label = u.label) AS tp, n.N
      FROM u JOIN n USING (run_id))
SELECT run_id, label, t, pp AS p, tp,
  coalesce(tp / nullif(pp, 0), 0.0) AS precision, coalesce(tp / nullif(t, 0), 0.0) AS recall,
  coalesce(2.0 * tp / nullif(t + pp, 0), 0.0) AS f1, coalesce((pp - tp) / nullif(N - t, 0), 0.0) AS fpr,
  coalesce((t - tp) / nullif(t, 0), 0.0) AS fnr, N
FROM m
"""

PER_CLASS_METRICS_SQL = f"SELECT * EXCLUDE (N) FROM ({_CLASS_MARGINS_SQL})"

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_CLASS_MARGINS_SQL})
SELECT run_id, max(N)::BIGINT AS rows, sum(tp) / max(N) AS accuracy,
  avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
  avg(fpr) AS fpr_macro, avg(fnr) AS fnr_macro,
  sum(precision * t) / max(N) AS precision_weighted, sum(recall * t) / max(N) AS recall_weighted,
  sum(f1 * t) / max(N) AS f1_weighted, sum(fpr * t) / max(N) AS fpr_weighted, sum(fnr * t) / max(N) AS fnr_weighted,
  CASE WHEN (max(N)::DOUBLE ^ 2 - sum(p::DOUBLE * p)) * (max(N)::DOUBLE ^ 2 - sum(t::DOUBLE * t)) > 0
       THEN (max(N)::DOUBLE * sum(tp) - sum(t::DOUBLE * p))
            / sqrt((max(N)::DOUBLE ^ 2 - sum(p::DOUBLE * p)) * (max(N)::DOUBLE ^ 2 - sum(t::DOUBLE * t)))
       ELSE 0.0 END AS mcc
FROM c GROUP BY run_id
"""

MISSED_ATTACKS_SQL = f"""
WITH p AS ({HOLDOUT_DEDUP})
SELECT run_id, true_label, count(*) AS rows, count(*) FILTER (WHERE predicted_label = 0) AS called_benign,
  count(*) FILTER (WHERE predicted_label = true_label) AS correct,
  count(*) FILTER (WHERE predicted_label = 0) / count(*) AS missed_share
FROM p WHERE true_label <> 0 GROUP BY run_id, true_label
"""

HOLDOUT_PREDICTION_DETAIL_SQL = f"""
SELECT run_id, holdout_index, true_label, predicted_label, true_label = predicted_label AS is_correct
FROM ({HOLDOUT_DEDUP})
"""

ROC_AUC_WEIGHTED_SQL = """
WITH pr AS (SELECT DISTINCT run_id, holdout_index, true_label, class, probability FROM class_probabilities),
r AS (SELECT DISTINCT ON (run_id, holdout_index) run_id, holdout_index, true_label FROM pr),
n AS (SELECT run_id, count(*) AS N FROM r GROUP BY run_id),
cls AS (SELECT run_id, true_label AS c, count(*) AS t FROM r GROUP BY ALL),
s AS (SELECT r.run_id, cls.c, r.true_label = cls.c AS pos, coalesce(pr.probability, 0.0) AS score
      FROM r JOIN cls ON r.run_id = cls.run_id
      LEFT JOIN pr ON pr.run_id = r.run_id AND pr.holdout_index = r.holdout_index AND pr.class = cls.c),
g AS (SELECT run_id, c, score, count(*) FILTER (WHERE pos) AS npos, count(*) FILTER (WHERE NOT pos) AS nneg
      FROM s GROUP BY ALL),
w AS (SELECT *, coalesce(sum(nneg) OVER (PARTITION BY run_id, c ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT run_id, c, sum(npos * (below + nneg / 2.0)) AS u FROM w GROUP BY ALL)
SELECT run_id, count(*)::INTEGER AS classes,
  CASE WHEN count(*) >= 2 THEN sum(u / (t::DOUBLE * (N - t)) * t) / sum(t) END AS roc_auc
FROM a JOIN cls USING (run_id, c) JOIN n USING (run_id) GROUP BY run_id
"""

TEXT_EXACT_MATCH_SQL = r"""
SELECT count(*) AS pairs,
  count(*) FILTER (WHERE regexp_replace(predicted_text, '^\s+|\s+$', '', 'g')
                         = regexp_replace(target_text, '^\s+|\s+$', '', 'g')) AS matches,
  matches / pairs AS exact_match
FROM text_label_outputs
"""

# Columns of fold_scores after the key, in table order; ties of the latest write go to the larger values.
FOLD_VALUE_COLUMNS = ("params", "train_rows", "resampled_rows", "val_rows",
                      *[f"b_{m}" for m in selection.METRICS])

UPSERT_FOLD_SCORES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, param_id, n, fold "
    "ORDER BY written_at DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in FOLD_VALUE_COLUMNS)
    + ") AS rn FROM fold_scores) WHERE rn = 1")

CV_SUMMARY_SQL = (
    f"WITH f AS ({UPSERT_FOLD_SCORES_SQL}) SELECT run_id, param_id, n, count(*) AS folds, min(params) AS params, "
    + ", ".join(f"avg(b_{m}) AS b_{m}_mean, stddev_samp(b_{m}) AS b_{m}_std, var_samp(b_{m}) AS b_{m}_var"
                for m in selection.METRICS)
    + " FROM f GROUP BY run_id, param_id, n")

RANK_CONFIGS_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL})
SELECT run_id, param_id, n, row_number() OVER (PARTITION BY run_id ORDER BY b_f1_macro_mean DESC NULLS LAST,
  b_f1_macro_std ASC NULLS LAST, b_fit_time_mean ASC NULLS LAST, param_id, n)::INTEGER AS rank,
  b_f1_macro_mean, b_f1_macro_std, b_fit_time_mean
FROM s
"""

_BEST_WITH_FIT_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL}), r AS ({RANK_CONFIGS_SQL})
SELECT s.run_id, 'f1_macro' AS selection_metric, 'b_f1_macro_mean' AS selection_column, s.param_id AS best_param_id,
  s.params AS best_params, s.b_f1_macro_mean, s.b_f1_macro_std, s.b_accuracy_mean, s.b_fit_time_mean
FROM s JOIN r USING (run_id, param_id, n) WHERE r.rank = 1
"""

BEST_CONFIG_SQL = f"SELECT * EXCLUDE (b_fit_time_mean) FROM ({_BEST_WITH_FIT_SQL})"

CV_PUBLICATION_TABLE_SQL = (
    f"WITH s AS ({CV_SUMMARY_SQL}) SELECT run_id, param_id, n, folds, "
    + ", ".join(f"round_even(b_{m}_mean, 6) AS mean_{m}" + ("" if m in ("fit_time", "score_time")
                                                            else f", round_even(b_{m}_std, 6) AS std_{m}")
                for m in selection.METRICS)
    + " FROM s")

SWEEP_SUMMARY_BY_SIZE_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL})
SELECT r.dataset, s.n, count(DISTINCT s.run_id) AS runs, avg(b_f1_macro_mean) AS f1_macro_mean,
  avg(b_f1_macro_std) AS f1_macro_std, avg(b_accuracy_mean) AS accuracy_mean, avg(b_fit_time_mean) AS fit_time,
  avg(b_score_time_mean) AS score_time, avg(b_fit_time_mean + b_score_time_mean) AS total_time
FROM s JOIN runs r USING (run_id) WHERE r.phase = 'A2' GROUP BY r.dataset, s.n
"""

MARGINAL_GAIN_SQL = f"""
WITH s AS ({SWEEP_SUMMARY_BY_SIZE_SQL}),
m AS (SELECT dataset, n, 'f1_macro_mean' AS metric, f1_macro_mean AS metric_value, fit_time, score_time, total_time FROM s
      UNION ALL SELECT dataset, n, 'f1_macro_std', f1_macro_std, fit_time, score_time, total_time FROM s
      UNION ALL SELECT dataset, n, 'accuracy_mean', accuracy_mean, fit_time, score_time, total_time FROM s),
l AS (SELECT dataset, metric, 'fit_time' AS time_kind, n, metric_value, fit_time AS time FROM m
      UNION ALL SELECT dataset, metric, 'score_time', n, metric_value, score_time FROM m
      UNION ALL SELECT dataset, metric, 'total_time', n, metric_value, total_time FROM m),
d AS (SELECT *, metric_value - lag(metric_value) OVER w AS delta_metric, time - lag(time) OVER w AS delta_time
      FROM l WINDOW w AS (PARTITION BY dataset, metric, time_kind ORDER BY n)),
g AS (SELECT *, CASE WHEN delta_time > 0 THEN delta_metric / delta_time END AS gain FROM d),
b AS (SELECT *, min(gain) OVER (PARTITION BY dataset, metric, time_kind) AS lo,
             max(gain) OVER (PARTITION BY dataset, metric, time_kind) AS hi FROM g)
SELECT dataset, metric, time_kind, n, metric_value, time, delta_metric, delta_time, gain,
  CASE WHEN gain IS NULL THEN NULL WHEN hi - lo <= 1e-8 + 1e-5 * abs(lo) THEN 0.0 ELSE (gain - lo) / (hi - lo) END
    AS gain_normalized
FROM b
"""

PCA_IMPACT_SQL = f"""
WITH b AS ({_BEST_WITH_FIT_SQL}),
j AS (SELECT r.dataset, r.model_family, r.phase = 'B' AS with_pca, b.b_f1_macro_mean, b.b_fit_time_mean
      FROM runs r JOIN b USING (run_id) WHERE r.phase IN ('B', 'C')),
a AS (SELECT dataset, model_family,
        avg(b_f1_macro_mean) FILTER (WHERE with_pca) AS f1_pca, avg(b_f1_macro_mean) FILTER (WHERE NOT with_pca) AS f1_no_pca,
        avg(b_fit_time_mean) FILTER (WHERE with_pca) AS fit_pca, avg(b_fit_time_mean) FILTER (WHERE NOT with_pca) AS fit_no_pca
      FROM j GROUP BY ALL)
SELECT dataset, model_family, f1_pca, f1_no_pca, f1_pca - f1_no_pca AS f1_delta, fit_pca, fit_no_pca,
  fit_no_pca - fit_pca AS time_saved FROM a
"""

SWEEP_FOLD_TABLE_SQL = f"""
SELECT f.run_id, f.n, f.fold, r.dataset, r.experiment, r.model_family, r.scaler, r.use_pca, r.strategy,
  f.b_f1_macro, f.b_accuracy, f.b_fit_time, f.b_score_time
FROM ({UPSERT_FOLD_SCORES_SQL}) f JOIN runs r USING (run_id) WHERE r.phase = 'A2'
"""

HOLDOUT_TABLE_SQL = f"""
WITH c AS ({CLASSIFICATION_METRICS_SQL}), a AS ({ROC_AUC_WEIGHTED_SQL})
SELECT r.run_id, r.dataset, r.experiment, r.model_family, r.scaler, r.use_pca, r.strategy, c.rows AS test_rows,
  c.accuracy AS h_accuracy, c.f1_macro AS h_f1_macro, c.f1_weighted AS h_f1_weighted, c.mcc AS h_mcc,
  a.roc_auc AS h_roc_auc
FROM runs r JOIN c USING (run_id) LEFT JOIN a USING (run_id)
"""

BUILD_COMPARISON_TABLES_SQL = f"""
WITH b AS ({BEST_CONFIG_SQL}), c AS ({CLASSIFICATION_METRICS_SQL})
SELECT r.run_id, r.dataset, r.experiment, r.model_family, r.scaler, r.use_pca, r.strategy, b.best_param_id,
  round_even(b.b_f1_macro_mean, 6) AS mean_f1_macro, round_even(b.b_f1_macro_std, 6) AS std_f1_macro,
  round_even(b.b_accuracy_mean, 6) AS mean_accuracy, round_even(c.f1_macro, 6) AS holdout_f1_macro,
  round_even(c.accuracy, 6) AS holdout_accuracy
FROM runs r LEFT JOIN b USING (run_id) LEFT JOIN c USING (run_id)
WHERE r.status = 'finished' AND r.phase IN ('B', 'C')
ORDER BY r.model_family, r.experiment, r.run_id
"""

RESTART_PENDING_FOLDS_SQL = """
WITH waiting AS (SELECT * FROM runs r WHERE status = 'stopped'
                 AND NOT EXISTS (SELECT 1 FROM runs x WHERE x.restarted_from = r.run_id)),
grid(model_family, points) AS (VALUES ('knn', 12), ('logreg', 4), ('mlp', 6)),
work AS (
  SELECT w.run_id, 1 AS param_id, s.n FROM waiting w
    CROSS JOIN (VALUES (500), (1000), (2000), (5000), (10000), (20000), (40000)) s(n) WHERE w.phase = 'A2'
  UNION ALL
  SELECT w.run_id, p.param_id, w.target_n FROM waiting w JOIN grid g USING (model_family)
    CROSS JOIN LATERAL (SELECT unnest(range(1, g.points + 1)) AS param_id) p WHERE w.phase <> 'A2')
SELECT w.run_id, w.param_id::INTEGER AS param_id, w.n::BIGINT AS n, f.fold::INTEGER AS fold
FROM work w CROSS JOIN (VALUES (1), (2), (3), (4), (5)) f(fold)
WHERE NOT EXISTS (SELECT 1 FROM fold_scores s WHERE s.run_id = w.run_id AND s.param_id = w.param_id
                  AND s.n = w.n AND s.fold = f.fold)
"""

RESOLVE_RESTART_CHAINS_SQL = """
WITH RECURSIVE chain(run_id, cur, depth) AS (
  SELECT run_id, run_id, 0 FROM runs
  UNION ALL
  SELECT c.run_id, r.restarted_from, c.depth + 1 FROM chain c JOIN runs r ON r.run_id = c.cur
  JOIN runs p ON p.run_id = r.restarted_from),
root AS (SELECT run_id, arg_max(cur, depth) AS root_run_id, max(depth) AS depth FROM chain GROUP BY run_id),
st AS (SELECT root_run_id, status AS chain_status FROM (
  SELECT root.root_run_id, r.status, row_number() OVER (PARTITION BY root.root_run_id
         ORDER BY r.started_at DESC, r.run_id DESC) AS rn FROM root JOIN runs r USING (run_id)) WHERE rn = 1)
SELECT run_id, root_run_id, depth::INTEGER AS depth, chain_status FROM root JOIN st USING (root_run_id)
"""


def export_experiment_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write fold results, predictions and confusion cells partitioned by dataset and experiment.

    Only the partitions being written are replaced (dynamic partition overwrite), so rewriting one
    experiment leaves the others' files alone. Run parameters are written beside the reports. Returns
    rows written per (dataset, experiment, report), read back from storage.
    """
    import os
    from flowforge.session import scratch_dir
    base = output_dir or scratch_dir(spark, "reports")
    runs = read_table(spark, data_dir, "runs")
    stamp = runs.select("run_id", "dataset", "experiment")
    reports = {
        "fold_results": latest_folds(spark, data_dir),
        "predictions": holdout_prediction_detail(spark, data_dir),
        "confusion": confusion_matrix(spark, data_dir),
    }
    for name, df in reports.items():
        (df.join(stamp, "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataset", "experiment").parquet(os.path.join(base, name)))
    runs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("dataset", "experiment").parquet(os.path.join(base, "run_parameters"))
    counts = None
    for name in reports:
        part = (spark.read.parquet(os.path.join(base, name)).groupBy("dataset", "experiment")
                .agg(F.count(F.lit(1)).alias("rows")).withColumn("report", F.lit(name)))
        counts = part if counts is None else counts.unionByName(part)
    return counts.select("dataset", "experiment", "report", "rows")


def comparison_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison table of every run's winner: metadata, then its parameters as sorted param_* columns,
    then sorted CV and hold-out metric columns, rows ordered by family, scaler, PCA, strategy, experiment."""
    runs = read_table(spark, data_dir, "runs")
    best = _best(spark, data_dir)
    pub = selection.publication_table(best.withColumnRenamed("best_param_id", "param_id"))
    hold = classification_metrics(spark, data_dir)
    parsed = best.select("run_id", F.from_json("best_params", "map<string,string>").alias("_p"))
    keys = sorted(r[0] for r in parsed.select(F.explode(F.map_keys("_p"))).distinct().collect())
    params = parsed.select("run_id", *[F.col("_p")[k].alias(f"param_{k}") for k in keys])
    cv_cols = sorted(c for c in pub.columns if c.startswith(("mean_", "std_")))
    h_cols = sorted(c for c in hold.columns if c not in ("run_id", "rows"))
    meta = ["run_id", "dataset", "phase", "experiment", "model_family", "scaler", "use_pca", "strategy"]
    table = (runs.select(*meta).join(best.select("run_id", "best_param_id"), "run_id", "left")
             .join(params, "run_id", "left").join(pub.select("run_id", *cv_cols), "run_id", "left")
             .join(hold.select("run_id", *[F.col(c).alias(f"h_{c}") for c in h_cols]), "run_id", "left"))
    ordered = [*meta, "best_param_id", *[f"param_{k}" for k in keys], *cv_cols, *[f"h_{c}" for c in h_cols]]
    return table.select(*ordered).orderBy(F.col("model_family").asc_nulls_last(), F.col("scaler").asc_nulls_last(),
                                          F.col("use_pca").asc_nulls_last(), F.col("strategy").asc_nulls_last(),
                                          F.col("experiment").asc_nulls_last(), "run_id")
