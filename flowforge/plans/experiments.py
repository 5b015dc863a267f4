"""The split clean table that all experiments share, with its folds, and one-off transforms of it."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import pca as P
from flowforge.operators import scaling as S
from flowforge.operators import splitting as SP
from flowforge.plans.clean_job import clean_table
from flowforge.plans.grids import DEFAULT_FOLDS, DEFAULT_SEED

LABEL = "LABEL"


@dataclass
class Prepared:
    """The split clean table, its training folds (built on first use) and the label universe."""
    split: DataFrame
    features: list[str]
    labels: list[int]
    seed: int
    n_folds: int
    pca_counts: dict = field(default_factory=dict)
    _folds: DataFrame | None = None

    @property
    def judged_rows(self) -> DataFrame:
        """Training rows with their fold, and hold-out rows with fold 0."""
        test = self.split.filter(F.col("partition") == "test").withColumn("fold", F.lit(0))
        return self.folds.unionByName(test.select(*self.folds.columns))

    @property
    def folds(self) -> DataFrame:
        if self._folds is None:
            train = self.split.filter(F.col("partition") == "train")
            self._folds = SP.stratified_kfold(train, LABEL, self.n_folds, self.seed).checkpoint(eager=True)
        return self._folds


def prepare(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n_folds: int = DEFAULT_FOLDS,
            test_size: float = 0.2) -> Prepared:
    result = clean_table(spark, data_dir)
    split = SP.stratified_split(result.table, LABEL, test_size, seed).checkpoint(eager=True)
    labels = sorted(r[0] for r in split.select(LABEL).distinct().collect())
    return Prepared(split, list(result.features), labels, seed, n_folds)


def selected_components(prep: Prepared, scaler: str, threshold: float = 0.99) -> int:
    """Components reaching 99% of the variance of the scaled training partition (cached per scaler)."""
    if scaler not in prep.pca_counts:
        train = prep.split.filter(F.col("partition") == "train")
        fitted = S.fit_scaler(scaler, train, prep.features)
        scaled = fitted.transform(train, keep=[])
        prep.pca_counts[scaler] = P.fit_pca(scaled, prep.features).select_components(threshold)
    return prep.pca_counts[scaler]


def transform_sides(train: DataFrame, others: DataFrame, features: list[str], scaler: str, use_pca: bool,
                    k: int | None):
    """Fit the scaler (and PCA) on `train` only; return both sides as (row_id, LABEL, features array)."""
    fitted = S.fit_scaler(scaler, train, features)
    tr = fitted.transform_array(train, keep=["row_id", LABEL])
    ot = fitted.transform_array(others, keep=["row_id", LABEL])
    if use_pca:
        pfit = P.fit_pca(tr, source="features", dims=len(features))
        k = k or pfit.select_components()
        tr = pfit.project(tr, k, keep=["row_id", LABEL], source="features", out_col="features")
        ot = pfit.project(ot, k, keep=["row_id", LABEL], source="features", out_col="features")
    return tr, ot
