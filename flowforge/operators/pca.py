"""Principal components of scaled training rows.

The covariance matrix comes from one pass of co-moments (operators.moments); its eigen-decomposition
is a d x d problem solved on the driver. Projection is a projection of dot products with literal loadings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.operators.moments import comoments


@dataclass
class PCAFit:
    features: list[str]
    mean: np.ndarray
    components: np.ndarray      # rows are unit principal axes, by descending eigenvalue
    eigenvalues: np.ndarray
    n_samples: int

    @property
    def explained_variance_ratio(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def select_components(self, threshold: float = 0.99) -> int:
        """Smallest k whose cumulative explained variance ratio reaches the threshold."""
        cum = np.cumsum(self.explained_variance_ratio)
        hits = np.nonzero(cum >= threshold - 1e-12)[0]
        return int(hits[0]) + 1 if len(hits) else len(cum)

    def project_columns(self, k: int, source: str | None = None) -> list:
        """k column expressions PC_j = (x - mean) . component_j; from named features or an array column."""
        exprs = []
        for j in range(k):
            terms = None
            for i, c in enumerate(self.features):
                x = F.col(source)[i] if source else F.col(c).cast("double")
                t = (x - F.lit(float(self.mean[i]))) * F.lit(float(self.components[j, i]))
                terms = t if terms is None else terms + t
            exprs.append(terms)
        return exprs

    def project(self, df: DataFrame, k: int, keep: Sequence[str], source: str | None = None,
                out_col: str = "pcs") -> DataFrame:
        return df.select(*keep, F.array(*self.project_columns(k, source)).alias(out_col))


def fit_pca(train: DataFrame, features: Sequence[str] | None = None, source: str | None = None,
            dims: int | None = None) -> PCAFit:
    """Fit principal axes on named feature columns, or on an array column `source` of length dims."""
    moments = comoments(train, features, source, dims)
    names = list(features) if not source else moments.columns
    return principal_axes(names, *moments.covariance(), int(moments.n[0, 0]) if names else 0)


def principal_axes(names: list[str], mean: np.ndarray, cov: np.ndarray, n_samples: int) -> PCAFit:
    """Unit principal axes of a covariance matrix, each with its largest loading positive."""
    d = len(names)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals = np.clip(vals[order], 0.0, None)
    comps = vecs[:, order].T.copy()
    for j in range(d):
        big = int(np.argmax(np.abs(comps[j])))
        if comps[j, big] < 0:
            comps[j] = -comps[j]
    return PCAFit(names, mean, comps, vals, n_samples)


def variance_table(fit: PCAFit, threshold: float = 0.99) -> list[tuple]:
    """(component, explained_variance_ratio, cumulative_variance, selected) for every component."""
    ratio = fit.explained_variance_ratio
    cum = np.cumsum(ratio)
    chosen = fit.select_components(threshold)
    return [(j + 1, float(ratio[j]), float(cum[j]), j + 1 == chosen) for j in range(len(ratio))]


def loadings_table(fit: PCAFit) -> list[tuple]:
    """(feature, component, loading) of every unit principal axis."""
    return [(f, j + 1, float(fit.components[j, i])) for j in range(len(fit.features))
            for i, f in enumerate(fit.features)]
