"""Pairwise co-moments of many numeric columns in one pass.

Each task turns its Arrow batches into matrices and accumulates, for every column pair (i, j) over rows
where both are present: the pair count, the sums of i and j, the sums of squares and the cross products,
as four matrix products. The per-task partials (4 * d^2 numbers) are summed by the JVM Summarizer.
Values are shifted by the column means first, so the sums stay small and the differences exact enough.
NaN counts as missing, like null.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class CoMoments:
    columns: list[str]
    shift: np.ndarray
    n: np.ndarray        # n[i, j]: rows where i and j are both present
    s: np.ndarray        # s[i, j]: sum of (x_i - shift_i) over those rows
    q: np.ndarray        # q[i, j]: sum of (x_i - shift_i)^2 over those rows
    p: np.ndarray        # p[i, j]: sum of (x_i - shift_i)(x_j - shift_j) over those rows

    def pairwise_correlation(self) -> np.ndarray:
        """Pearson correlation over pairwise-complete rows; NaN with under 2 rows or a zero variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            n = self.n
            sxy = self.p - self.s * self.s.T / n
            sxx = self.q - self.s * self.s / n
            syy = sxx.T
            r = sxy / np.sqrt(sxx * syy)
            bad = (n < 2) | ~(sxx > 1e-12 * np.maximum(self.q, 1e-300)) | ~(syy > 1e-12 * np.maximum(self.q.T, 1e-300))
            r[bad] = np.nan
        return np.clip(r, -1.0, 1.0)

    def covariance(self) -> tuple[np.ndarray, np.ndarray]:
        """(mean, population covariance) assuming complete rows."""
        n = self.n[0, 0]
        mean_shifted = np.diag(self.s) / n
        cov = self.p / n - np.outer(mean_shifted, mean_shifted)
        return self.shift + mean_shifted, (cov + cov.T) / 2


def _moment_sums(x: np.ndarray) -> np.ndarray:
    """Pair counts, sums, sums of squares and cross products of shifted rows, one after the other."""
    present = ~np.isnan(x)
    x0 = np.where(present, x, 0.0)
    m = present.astype(np.float64)
    return np.concatenate([(m.T @ m).ravel(), (x0.T @ m).ravel(), ((x0 * x0).T @ m).ravel(), (x0.T @ x0).ravel()])


def _batch_matrix(batch: pa.RecordBatch, d: int) -> np.ndarray:
    return np.column_stack([pc.fill_null(batch.column(i).cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
                            for i in range(d)])


def comoments_by(df: DataFrame, columns: Sequence[str], by: str) -> dict[int, CoMoments]:
    """Co-moments of named columns for every value of the integer column `by`, about one common shift.

    Sums of several groups add up: see merged.
    """
    d = len(columns)
    data = df.select(*[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(columns)],
                     F.col(by).cast("int").alias("_by"))
    means = data.agg(*[F.avg(F.when(~F.isnan(f"x{i}"), F.col(f"x{i}"))).alias(f"x{i}") for i in range(d)]).first()
    shift = np.array([means[f"x{i}"] if means[f"x{i}"] is not None else 0.0 for i in range(d)])

    def partials(batches):
        sums = {}
        for batch in batches:
            x, groups = _batch_matrix(batch, d) - shift, batch.column(d).to_numpy()
            for g in np.unique(groups):
                sums[g] = sums.get(g, 0.0) + _moment_sums(x[groups == g])
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tolist() for v in sums.values()])],
                                             ["_by", "m"])

    parts = data.mapInArrow(partials, "_by int, m array<double>").groupBy("_by")
    return {row["_by"]: CoMoments(list(columns), shift, *row["t"].toArray().reshape(4, d, d))
            for row in parts.agg(Summarizer.sum(array_to_vector("m")).alias("t")).collect()}


def merged(parts: Sequence[CoMoments]) -> CoMoments:
    """Co-moments of the rows of all groups together."""
    sums = [sum(getattr(part, name) for part in parts) for name in ("n", "s", "q", "p")]
    return CoMoments(parts[0].columns, parts[0].shift, *sums)


def comoments(df: DataFrame, columns: Sequence[str] | None = None, source: str | None = None,
              dims: int | None = None) -> CoMoments:
    """Co-moments of named columns, or of the elements of an array column `source` of length dims."""
    if source:
        exprs = [F.col(source)[i].cast("double").alias(f"x{i}") for i in range(dims)]
        names = [f"x{i}" for i in range(dims)]
    else:
        names = list(columns)
        exprs = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(names)]
    d = len(names)
    data = df.select(*exprs)
    means = data.agg(*[F.avg(F.when(~F.isnan(f"x{i}"), F.col(f"x{i}"))).alias(f"x{i}") for i in range(d)]).first()
    shift = np.array([means[f"x{i}"] if means[f"x{i}"] is not None else 0.0 for i in range(d)])

    def partials(batches):
        acc = np.zeros(4 * d * d)
        seen = False
        for batch in batches:
            if batch.num_rows:
                seen = True
                acc += _moment_sums(_batch_matrix(batch, d) - shift)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([acc.tolist()], type=pa.list_(pa.float64()))], ["m"])

    parts = data.mapInArrow(partials, "m array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("m")).alias("t")).first()["t"]
    vec = np.zeros(4 * d * d) if total is None else total.toArray()
    n, s, q, p = (vec[k * d * d:(k + 1) * d * d].reshape(d, d) for k in range(4))
    return CoMoments(names, shift, n, s, q, p)
