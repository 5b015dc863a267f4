"""Neighbour searches of several folds over one table against brute force. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowforge.operators import neighbors
from flowforge.operators.neighbors import View, knn_join


@pytest.mark.parametrize("small_rows", [0, 10_000])
def test_views_leave_out_their_fold_and_scale_alone(spark, small_rows):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3)) * [1.0, 500.0, 0.01] + [0.0, 1e4, 3.0]
    folds = np.arange(600) % 3 + 1
    views = {10 + f: View(f, x[folds != f].mean(0), x[folds != f].std(0)) for f in (1, 2, 3)}
    rows = spark.createDataFrame([(i, int(f), v.tolist()) for i, (f, v) in enumerate(zip(folds, x))],
                                 "row_id bigint, part int, features array<double>")
    queries = rows.select((F.col("part") + 10).alias("set_id"), F.col("row_id").alias("query_id"), "features")
    found = knn_join(queries, rows.select(F.col("row_id").alias("train_id"), F.lit(1).alias("label"), "part", "features"), 4,
                     "manhattan", group="set_id", region_rows=40, block_rows=150, small_rows=small_rows, views=views)
    near = {}
    for r in found.collect():
        near.setdefault((r["set_id"], r["query_id"]), {})[r["rank"]] = r["train_id"], r["distance"]
    assert len(near) == 600
    for (set_id, query), ranks in near.items():
        view = views[set_id]
        distance = np.abs((x[query] - view.center) / view.scale - (x - view.center) / view.scale).sum(1)
        distance[folds == view.left_out] = np.inf
        expected = np.lexsort((np.arange(600), distance))[:4]
        assert [ranks[i + 1] for i in range(4)] == [(i, distance[i]) for i in expected.tolist()]


def test_far_reaching_queries_meet_the_regions_in_bounded_portions(monkeypatch):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(4000, 3))
    cuts = neighbors.fit_cuts(rows, 6)
    boxes = neighbors.box_sides({r: (rows.min(0), rows.max(0)) for r in range(64)}, 64)
    reach = np.where(np.arange(300) % 3 == 0, np.inf, 0.0)
    expected = sorted(zip(*(x.tolist() for x in neighbors.regions_reached(cuts, rows[:300], reach))))
    assert len(expected) >= 100 * 64 + 200
    monkeypatch.setattr(neighbors, "PAIRS_AT_ONCE", 500)
    found = list(neighbors.touched(cuts, boxes, rows, reach, np.arange(300), "euclidean", 2.0))
    assert max(len(which) for which, _ in found) <= 500
    assert sorted((q, r) for which, regions in found for q, r in zip(which.tolist(), regions.tolist())) == expected
