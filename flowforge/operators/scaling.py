"""Feature scalers fitted on training rows and applied to any rows.

Fitting takes one or a few aggregates over the training rows; applying is a projection with the fitted constants as
literals, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.operators.quantiles import exact_quantiles


@dataclass
class Scaler:
    kind: str
    features: list[str]
    center: list[float]
    scale: list[float]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Replace each feature by (x - center) / scale; other columns in `keep` pass through."""
        cols = [F.col(c) for c in keep]
        for c, m, s in zip(self.features, self.center, self.scale):
            cols.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
        return df.select(*cols)

    def transform_array(self, df: DataFrame, keep: Sequence[str] = (), out_col: str = "features") -> DataFrame:
        """Scaled features as one array<double> column."""
        vals = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(self.features, self.center,
                                                                                    self.scale)]
        return df.select(*[F.col(c) for c in keep], F.array(*vals).alias(out_col))


def fit_standard(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Mean and population standard deviation per feature; a zero deviation counts as 1."""
    feats = list(features)
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(feats)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(feats)]).collect()[0]
    center = [float(row[f"m{i}"] or 0.0) for i in range(len(feats))]
    scale = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(feats))]
    return Scaler("standard", feats, center, scale)


def fit_robust(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Median and interquartile range per feature, quantiles interpolated at p * (n - 1).

    A zero range counts as 1, so rare flags are only centred; a feature without any finite value is left as it is.
    """
    feats = list(features)
    quartiles = exact_quantiles(train, feats, (0.25, 0.5, 0.75))
    center, scale = [], []
    for low, middle, high in (quartiles[c] for c in feats):
        center.append(middle or 0.0)
        scale.append((high - low if middle is not None else 0.0) or 1.0)
    return Scaler("robust", feats, center, scale)


def fit_scaler(kind: str, train: DataFrame, features: Sequence[str]) -> Scaler:
    if kind == "standard":
        return fit_standard(train, features)
    if kind == "robust":
        return fit_robust(train, features)
    raise ValueError(f"unknown scaler {kind!r}; expected 'standard' or 'robust'")


def long_form(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and feature: keep..., feature, value."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                  for c in features]))
    return df.select(*keep, stacked.alias("_f")).select(*keep, "_f.feature", "_f.value")
