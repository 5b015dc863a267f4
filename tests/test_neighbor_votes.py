"""Cuts through unevenly spread rows, and votes for several settings at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowforge.operators import neighbors


def test_cuts_follow_most_rows_not_a_few_far_ones():
    rng = np.random.default_rng(5)
    rows = np.column_stack([rng.normal(0, 0.01, 4000), rng.normal(0, 1, 4000)])
    rows[:20, 0] = 500.0
    cuts = neighbors.fit_cuts(rows, 3)
    reached = neighbors.regions_reached(cuts, rows[20:520], np.full(500, 0.05))[0]
    assert len(reached) / 500 < 1.5


def test_cuts_split_rows_that_mostly_share_the_largest_value():
    rows = np.zeros((100, 1))
    rows[:30, 0] = -np.arange(1, 31)
    home = neighbors.regions_reached(neighbors.fit_cuts(rows, 1), rows)[1]
    assert np.bincount(home).tolist() == [30, 70]


def test_votes_of_several_settings_equal_those_taken_one_by_one(spark):
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(200, 2)), 1).tolist()
    rows = spark.createDataFrame([(i % 2, i, i % 5, x) for i, x in enumerate(points)],
                                 "part int, train_id long, label int, features array<double>")
    queries = rows.filter("train_id < 60").select("part", F.col("train_id").alias("query_id"), "features")
    settings = {0: [(1, 3, "distance"), (2, 7, "uniform")], 1: [(1, 3, "distance"), (3, 5, "distance")]}
    args = dict(k=7, metric="manhattan", group="part")
    votes = neighbors.point_votes(neighbors.knn_join(queries, rows, listed=True, **args), settings, "part")
    got = {(r["part"], r["param_id"], r["query_id"], r["label"]): (r["share"], r["best"])
           for r in votes.select("part", "query_id", F.inline("votes")).collect()}
    wanted = {}
    near = neighbors.knn_join(queries, rows, **args).cache()
    for part, chosen in settings.items():
        for param_id, k, weights in chosen:
            single = neighbors.knn_votes(near.filter(F.col("part") == part), k, weights)
            best = {r["query_id"]: r["predicted_label"] for r in neighbors.knn_predict(single).collect()}
            for r in single.collect():
                wanted[part, param_id, r["query_id"], r["label"]] = r["share"], best[r["query_id"]] == r["label"]
    assert got.keys() == wanted.keys()
    for key, (share, best) in wanted.items():
        assert abs(got[key][0] - share) < 1e-12 and got[key][1] == best
