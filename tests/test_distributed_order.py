"""Quantiles, score ranks and text codes that no single task may order."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from flowforge.operators import cleaning, metrics, scaling
from flowforge.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy_on_skewed_and_odd_columns(spark):
    rng = np.random.default_rng(5)
    n = 999
    columns = {
        "skewed": np.exp(rng.normal(0, 12, n)), "ties": rng.choice([0.0, 0.0, 0.0, 1.0, 7.5], n),
        "signed": np.r_[rng.normal(size=n - 2) * 1e-9, -1e300, 1e300], "wide": np.r_[np.linspace(-1, 1, n - 2), -1.7e308, 1.7e308],
        "same": np.full(n, 0.1), "few": np.r_[3.0, 1.0, [math.nan] * (n - 3), math.inf]}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    df = df.withColumn("none", F.lit(None).cast("double")).withColumn("whole", F.lit(3))
    for slices in (2, 16, 4096):
        got = exact_quantiles(df, df.columns, (0.0, 0.25, 0.5, 0.75, 1.0), slices)
        for name, values in columns.items():
            wanted = np.quantile(values[np.isfinite(values)] / 4, (0.0, 0.25, 0.5, 0.75, 1.0)) * 4
            assert np.allclose(got[name], wanted, rtol=1e-12, atol=0), (name, slices)
        assert got["none"] == [None] * 5 and got["whole"] == [3.0] * 5
    assert exact_quantiles(df.filter("skewed < 0"), ["ties"], (0.5,)) == {"ties": [None]}


def test_robust_scaler_leaves_empty_features(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "a double, b double")
    fitted = scaling.fit_robust(df, ["a", "b"])
    assert fitted.center == [0.0, 2.0] and fitted.scale == [1.0, 1.0]


def test_auc_of_scores_close_together(spark):
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 400)
    score = 10.0 ** -rng.integers(9, 14, 400) * (1 + truth)
    rows = spark.createDataFrame([(1, i, int(t)) for i, t in enumerate(truth)], "g int, holdout_index long, true_label int")
    probs = spark.createDataFrame([(1, i, c, float(s if c else 1 - s)) for i, s in enumerate(score) for c in (0, 1)],
                                  "g int, holdout_index long, class int, probability double")

    def area(scores, positive):
        above = scores[positive][:, None] - scores[~positive][None]
        return ((above > 0) + (above == 0) / 2).mean()

    wanted = (area(score, truth == 1) * (truth == 1).sum() + area(1 - score, truth == 0) * (truth == 0).sum()) / 400
    assert abs(metrics.roc_auc_weighted(probs, rows, ["g"]).first()["roc_auc"] - wanted) < 1e-12


def test_codes_follow_first_appearance_in_every_column(spark):
    rng = np.random.default_rng(4)
    rows = [(i, f"a{rng.integers(300)}", f"b{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "row_id bigint, few string, unique string").repartition(7)
    codes = {(r["column"], r["value"]): r["code"] for r in cleaning.factorize_codes(df, ["few", "unique"]).collect()}
    order = list(dict.fromkeys(r[1] for r in rows))
    assert codes == {("few", v): i for i, v in enumerate(order)} | {("unique", f"b{i}"): i for i in range(500)}
