"""Jobs for the modelling operators on the split clean table.

Every job reads flow_records, runs the clean job and the stratified split, and applies one operator to
the scaled training rows (and the hold-out rows where it scores them).
"""

from __future__ import annotations

import itertools
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import neighbors as NB
from flowforge.operators import pca as P
from flowforge.operators import rebalancing as RB
from flowforge.operators import scaling as S
from flowforge.operators.models import fit_logreg, fit_mlp
from flowforge.operators.validation import validate_model_input
from flowforge.plans.clean_job import clean_table
from flowforge.plans.experiments import Prepared, prepare, selected_components, transform_sides
from flowforge.plans.grids import DEFAULT_TARGET, MODELS, SCALERS, STRATEGIES, SWEEP_MODEL, SWEEP_SIZES
from flowforge.plans.searches import FOLD_SCHEMA, FoldStore, cross_validate, experiment_name, grid_search
from flowforge.plans.variants import Variant, fold_row, prepare_variants, score_jobs
from flowforge.session import scratch_dir

LABEL = "LABEL"
log = logging.getLogger(__name__)


def _sides(prep: Prepared, scaler: str = "standard", use_pca: bool = False):
    train = prep.split.filter(F.col("partition") == "train")
    test = prep.split.filter(F.col("partition") == "test")
    k = selected_components(prep, scaler) if use_pca else None
    tr, te = transform_sides(train, test, prep.features, scaler, use_pca, k)
    return tr.persist(StorageLevel.MEMORY_AND_DISK), te.persist(StorageLevel.MEMORY_AND_DISK)


def _scaled_long(spark, data_dir, kind):
    prep = prepare(spark, data_dir)
    train = prep.split.filter(F.col("partition") == "train")
    fitted = S.fit_scaler(kind, train, prep.features)
    scaled = fitted.transform(prep.split, keep=["row_id", "partition"])
    return S.long_form(scaled, prep.features, ["row_id", "partition"])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of every clean row standard-scaled with training-partition statistics."""
    return _scaled_long(spark, data_dir, "standard")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of every clean row robust-scaled with training-partition quartiles."""
    return _scaled_long(spark, data_dir, "robust")


def pca_component_study(spark: SparkSession, data_dir: str, threshold: float = 0.99) -> DataFrame:
    """Per scaler: explained variance of every component of the scaled training rows and the 99% choice."""
    prep = prepare(spark, data_dir)
    train = prep.split.filter(F.col("partition") == "train")
    rows = []
    for kind in SCALERS:
        scaled = S.fit_scaler(kind, train, prep.features).transform(train)
        fit = P.fit_pca(scaled, prep.features)
        rows += [(kind, *r) for r in P.variance_table(fit, threshold)]
    return spark.createDataFrame(rows, "scaler string, component int, explained_variance_ratio double, "
                                       "cumulative_variance double, selected boolean")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit principal axes of the standard-scaled training rows, one row per feature and component."""
    prep = prepare(spark, data_dir)
    train = prep.split.filter(F.col("partition") == "train")
    scaled = S.fit_standard(train, prep.features).transform(train)
    fit = P.fit_pca(scaled, prep.features)
    return spark.createDataFrame(P.loadings_table(fit), "feature string, component int, loading double")


def pca_project(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Standard-scaled rows projected on the training partition's first k components (default: the 99% count)."""
    prep = prepare(spark, data_dir)
    train = prep.split.filter(F.col("partition") == "train")
    fitted = S.fit_standard(train, prep.features)
    scaled_all = fitted.transform_array(prep.split, keep=["row_id", "partition"])
    scaled_train = scaled_all.filter(F.col("partition") == "train")
    fit = P.fit_pca(scaled_train, source="features", dims=len(prep.features))
    k = k or fit.select_components()
    return fit.project(scaled_all, k, keep=["row_id", "partition"], source="features", out_col="pcs")


def fold_transform(spark: SparkSession, data_dir: str, scaler: str = "standard", use_pca: bool = False,
                   k: int | None = None) -> DataFrame:
    """Per fold, training and validation sides transformed with statistics of the fold's training side."""
    prep = prepare(spark, data_dir)
    out = None
    for fold in range(1, prep.n_folds + 1):
        train = prep.folds.filter(F.col("fold") != fold)
        val = prep.folds.filter(F.col("fold") == fold)
        tr, va = transform_sides(train, val, prep.features, scaler, use_pca, k)
        part = (tr.select(F.lit(fold).alias("fold"), "row_id", F.lit("train").alias("side"), "features")
                .unionByName(va.select(F.lit(fold).alias("fold"), "row_id", F.lit("val").alias("side"), "features")))
        out = part if out is None else out.unionByName(part)
    return out


def knn_neighbors(spark: SparkSession, data_dir: str, k: int = 15, metric: str = "euclidean") -> DataFrame:
    """The k nearest standard-scaled training rows of every hold-out row."""
    tr, te = _sides(prepare(spark, data_dir))
    return NB.knn_join(te.select(F.col("row_id").alias("query_id"), "features"),
                       tr.select(F.col("row_id").alias("train_id"), F.col(LABEL).alias("label"), "features"),
                       k, metric)


def _knn_votes(spark, data_dir, k, metric, weights):
    tr, te = _sides(prepare(spark, data_dir))
    nb = NB.knn_join(te.select(F.col("row_id").alias("query_id"), "features"),
                     tr.select(F.col("row_id").alias("train_id"), F.col(LABEL).alias("label"), "features"), k, metric)
    classes = sorted(r[0] for r in tr.select(LABEL).distinct().collect())
    return NB.knn_votes(nb, k, weights), classes


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5, metric: str = "manhattan",
                 weights: str = "distance") -> DataFrame:
    """Hold-out predictions of a distance-weighted kNN vote over standard-scaled training rows."""
    votes, _ = _knn_votes(spark, data_dir, k, metric, weights)
    return NB.knn_predict(votes)


def knn_class_probabilities(spark: SparkSession, data_dir: str, k: int = 5, metric: str = "manhattan",
                            weights: str = "distance") -> DataFrame:
    """Per hold-out row, the kNN vote share of every training class, zeros included."""
    votes, classes = _knn_votes(spark, data_dir, k, metric, weights)
    return NB.knn_class_shares(votes, classes)


def _rebalanced_train(spark, data_dir, strategy, target_n=DEFAULT_TARGET, seed=42):
    prep = prepare(spark, data_dir)
    tr, te = _sides(prep)
    return RB.rebalance(tr, strategy, target_n, seed), te


def logreg_classify(spark: SparkSession, data_dir: str, C: float = 1.0, strategy: str = "NONE") -> DataFrame:
    """Logistic regression fitted on (rebalanced) standard-scaled training rows, hold-out predictions."""
    train, test = _rebalanced_train(spark, data_dir, strategy)
    return fit_logreg(train, C).predict(test)


def mlp_classify(spark: SparkSession, data_dir: str, hidden: tuple = (100,), alpha: float | None = None,
                 strategy: str = "NONE", seed: int = 42) -> DataFrame:
    """Feed-forward network fitted on (rebalanced) standard-scaled training rows, hold-out predictions."""
    train, test = _rebalanced_train(spark, data_dir, strategy)
    return fit_mlp(train, hidden, alpha, seed, solver="adam").predict(test)


def sampling_plan(spark: SparkSession, data_dir: str, target_n: int = DEFAULT_TARGET, k_neighbors: int = 5) -> DataFrame:
    """Per class of the training partition: shrink, grow or keep, the target rows and the shared SMOTE k."""
    prep = prepare(spark, data_dir)
    counts = RB.class_counts(prep.split.filter(F.col("partition") == "train"), LABEL)
    plan = RB.sampling_plan(counts, target_n, k_neighbors)
    return spark.createDataFrame([(int(lab), int(n), act, int(t), plan.smote_k) for lab, n, act, t in plan.rows],
                                 "LABEL int, n bigint, action string, target_rows bigint, smote_k int")


def random_undersample(spark: SparkSession, data_dir: str, target_n: int = DEFAULT_TARGET, seed: int = 42) -> DataFrame:
    """Training rows kept when every class is capped at target_n by a seeded choice."""
    prep = prepare(spark, data_dir)
    train = prep.split.filter(F.col("partition") == "train").select("row_id", LABEL)
    return RB.random_undersample(train, target_n, seed)


def nearmiss_undersample(spark: SparkSession, data_dir: str, target_n: int = DEFAULT_TARGET, version: int = 1) -> DataFrame:
    """Training rows kept by NearMiss on the standard-scaled training partition."""
    tr, _ = _sides(prepare(spark, data_dir))
    return RB.nearmiss_undersample(tr, target_n, version).select("row_id", LABEL)


def smote_oversample(spark: SparkSession, data_dir: str, target_n: int = DEFAULT_TARGET, k_neighbors: int = 5,
                     seed: int = 42) -> DataFrame:
    """Standard-scaled training rows plus SMOTE rows growing every small class to target_n."""
    tr, _ = _sides(prepare(spark, data_dir))
    plan = RB.sampling_plan(RB.class_counts(tr, LABEL), target_n, k_neighbors)
    return RB.smote_oversample(tr, plan, seed).select("row_id", LABEL, "synthetic", "features")


def enn_filter(spark: SparkSession, data_dir: str, n_neighbors: int = 3) -> DataFrame:
    """Standard-scaled training rows kept by edited nearest neighbours (all neighbours agree)."""
    tr, _ = _sides(prepare(spark, data_dir))
    return RB.enn_filter(tr, n_neighbors, "all", id_col="row_id").select("row_id", LABEL)


def enn_mode_filter(spark: SparkSession, data_dir: str, n_neighbors: int = 3) -> DataFrame:
    """Standard-scaled training rows kept by edited nearest neighbours (most common neighbour label agrees)."""
    tr, _ = _sides(prepare(spark, data_dir))
    return RB.enn_filter(tr, n_neighbors, "mode", id_col="row_id").select("row_id", LABEL)


def rebalance_training_rows(spark: SparkSession, data_dir: str, strategy: str = "RUS_SMOTE_ENN",
                            target_n: int = DEFAULT_TARGET, seed: int = 42) -> DataFrame:
    """Standard-scaled training rows after one named rebalancing strategy.

    The rows are written under the checkpoint folder, and the rows of every class before and after are logged.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")
    scaled, _ = _sides(prepare(spark, data_dir))
    folder = scratch_dir(spark, "rebalanced")
    (RB.rebalance(scaled, strategy, target_n, seed).select("row_id", LABEL, "synthetic", "features")
     .write.parquet(folder))
    train = spark.read.parquet(folder)
    log.info("%s: rows by class %s before, %s after", strategy, dict(RB.class_counts(scaled, LABEL)),
             dict(RB.class_counts(train, LABEL)))
    return train


def rebalance_spill_to_test(spark: SparkSession, data_dir: str, target_n: int = DEFAULT_TARGET,
                            method: str = "random", seed: int = 42, k_neighbors: int = 5) -> DataFrame:
    """Legacy rebalancing: cut rows of oversized training classes move to test, then SMOTE grows the rest."""
    if method not in ("random", "nearmiss"):
        raise ValueError("method must be 'random' or 'nearmiss'")
    tr, te = _sides(prepare(spark, data_dir))
    counts = RB.class_counts(tr, LABEL)
    if method == "random":
        kept = RB.random_undersample(tr, target_n, seed, counts=counts)
    else:
        kept = RB.nearmiss_undersample(tr, target_n, 1, 3, counts=counts)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    moved = tr.join(kept.select("row_id"), "row_id", "left_anti")
    plan = RB.sampling_plan([(lab, min(n, target_n)) for lab, n in counts], target_n, k_neighbors)
    grown = RB.smote_oversample(kept, plan, seed)
    train_out = grown.select("row_id", LABEL, F.lit("train").alias("partition"), "synthetic")
    test_out = te.unionByName(moved).select("row_id", LABEL, F.lit("test").alias("partition"),
                                            F.lit(False).alias("synthetic"))
    return train_out.unionByName(test_out)


def validate_numeric_features(spark: SparkSession, data_dir: str, label_col: str = LABEL, fail: bool = True) -> DataFrame:
    """Type check of the clean table before modelling: the label exists and every feature is numeric."""
    return validate_model_input(clean_table(spark, data_dir).table.drop("row_id"), label_col, fail)


def cross_validate_config(spark: SparkSession, data_dir: str, scaler: str = "standard", use_pca: bool = False,
                          strategy: str = "NONE", target_n: int = DEFAULT_TARGET, model: str = "knn",
                          point: dict | None = None) -> DataFrame:
    """Per fold of the training partition: scale, rebalance the training side, fit one setting, score the fold.

    All results of the folds are written below the checkpoint folder first.
    """
    point = point or {"metric": "manhattan", "n_neighbors": 5}
    variant = Variant(scaler, use_pca, strategy, target_n)
    folder = scratch_dir(spark, "cv-fold-results")
    cross_validate(spark, prepare(spark, data_dir), variant, model, [(1, point)]).write.parquet(folder)
    return spark.read.parquet(folder).select(
        "fold", "train_rows", "resampled_rows", "val_rows",
        *[F.col(f"b_{m}").alias(m) for m in ("accuracy", "f1_macro", "mcc", "roc_auc", "fit_time", "score_time")])


def grid_search_experiment(spark: SparkSession, data_dir: str, scaler: str = "standard", use_pca: bool = False,
                           strategy: str = "NONE", model: str = "knn", output_dir: str | None = None) -> DataFrame:
    """One experiment: 5-fold grid search, winner by CV macro F1, refit and one hold-out score.

    All reports are written below output_dir, or below the checkpoint folder.
    """
    result = grid_search(spark, prepare(spark, data_dir), Variant(scaler, use_pca, strategy), model)
    folder = output_dir or scratch_dir(spark, "grid-search")
    result.write(folder)
    return spark.read.parquet(f"{folder}/holdout")


def sampling_size_study(spark: SparkSession, data_dir: str, sizes: tuple = SWEEP_SIZES,
                        output_dir: str | None = None) -> DataFrame:
    """Cross-validated kNN quality and cost after RUS_SMOTE_ENN rebalancing to each per-class target size.

    All sizes and folds are rebalanced and classified together. The result of every fold and the summary are written
    as folds and summary below output_dir, or below the checkpoint folder.
    """
    prep = prepare(spark, data_dir)
    model, point = SWEEP_MODEL
    folds = range(1, prep.n_folds + 1)
    data = prepare_variants(spark, prep, [Variant("standard", True, "RUS_SMOTE_ENN", n) for n in sizes], folds)
    scores, _ = score_jobs(data, model, {1: point}, [(s, 1) for s in sorted(set(data.sets.values()))], prep.seed)
    rows = [fold_row(data, number, fold, 1, point, scores) for number in range(len(sizes)) for fold in folds]
    folder = output_dir or scratch_dir(spark, "sampling-size-study")
    spark.createDataFrame(rows, FOLD_SCHEMA).write.mode("overwrite").parquet(f"{folder}/folds")
    (spark.read.parquet(f"{folder}/folds").groupBy(F.col("n").cast("int").alias("n"))
     .agg(F.avg("b_f1_macro").alias("f1_macro_mean"), F.stddev_samp("b_f1_macro").alias("f1_macro_std"),
          F.avg("b_accuracy").alias("accuracy_mean"), F.avg("b_fit_time").alias("fit_time_mean"),
          F.avg("b_score_time").alias("score_time_mean")).write.mode("overwrite").parquet(f"{folder}/summary"))
    return spark.read.parquet(f"{folder}/summary")


def experiment_matrix(spark: SparkSession, data_dir: str, scalers=SCALERS, pca_choices=(True, False),
                      strategies=STRATEGIES, models=MODELS, target_n: int = DEFAULT_TARGET,
                      output_dir: str | None = None) -> DataFrame:
    """Every scaler x PCA x strategy x model variant's winner and hold-out metrics; failures do not stop others.

    The reports of each variant are written below output_dir (or the checkpoint folder) under its name, and its fold
    results to a store there: run again with the same output_dir, a stopped matrix computes only what is missing.
    """
    prep = prepare(spark, data_dir)
    folder = output_dir or scratch_dir(spark, "experiments")
    store = FoldStore(spark, f"{folder}/fold-results")
    rows = []
    for scaler, use_pca, strategy, model in itertools.product(scalers, pca_choices, strategies, models):
        variant = Variant(scaler, use_pca, strategy, target_n)
        key = (scaler, use_pca, strategy, model)
        try:
            result = grid_search(spark, prep, variant, model, store=store)
            result.write(f"{folder}/{experiment_name(variant, model)}")
            h = spark.read.parquet(f"{folder}/{experiment_name(variant, model)}/holdout").first()
            rows.append((*key, h["best_param_id"], h["best_params"], h["accuracy"], h["f1_macro"], h["mcc"], h["fit_time"],
                         h["score_time"]))
        except Exception as err:  # a failed variant is reported and the matrix goes on
            rows.append((*key, None, f"failed: {err}"[:500], None, None, None, None, None))
    return spark.createDataFrame(rows, "scaler string, use_pca boolean, strategy string, model string, "
                                       "best_param_id int, best_params string, accuracy double, f1_macro double, "
                                       "mcc double, fit_time double, score_time double")


def score_holdout(train: DataFrame, test: DataFrame, labels: list[int], k: int, metric: str) -> DataFrame:
    """One row of classification metrics of the distance-weighted kNN over labels.

    The predictions are written first: the metrics read them several times, and each time would repeat the search.
    """
    from flowforge.operators import metrics as M
    spark = train.sparkSession
    nb = NB.knn_join(test.select(F.col("row_id").alias("query_id"), "features"),
                     train.select(F.col("row_id").alias("train_id"), F.col(LABEL).alias("label"), "features"), k, metric)
    folder = scratch_dir(spark, "holdout-predictions")
    (NB.knn_predict(NB.knn_votes(nb, k, "distance"))
     .join(test.select(F.col("row_id").alias("query_id"), F.col(LABEL).alias("true_label")), "query_id")
     .withColumn("split", F.lit("test")).write.parquet(folder))
    universe = spark.createDataFrame([("test", int(lab)) for lab in labels], "split string, label int")
    return M.classification_summary(spark.read.parquet(folder), ["split"], universe).drop("split")


def knn_holdout_metrics(spark: SparkSession, data_dir: str, k: int = 5, metric: str = "manhattan") -> DataFrame:
    """How well the distance-weighted kNN (k=5, Manhattan) on standard-scaled clean flows detects each class.

    Clean, split 80/20, scale with training statistics, classify every hold-out row from its exact
    neighbours and summarise the hold-out in one row of classification metrics.
    """
    prep = prepare(spark, data_dir)
    return score_holdout(*_sides(prep), prep.labels, k, metric)
