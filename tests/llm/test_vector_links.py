"""Links between vectors in large cells and close to the threshold."""

from __future__ import annotations

import numpy as np

from flowforge.llm import vector_join


def test_few_copies_of_a_vector():
    rng = np.random.default_rng(6)
    units = rng.standard_normal((2000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    copies = sum(len(rows) for _, rows, *_ in vector_join.grid_copies(units, 0.04))
    assert 2000 <= copies <= 7 * 2000


def test_links_across_tiles_and_at_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "TILE_ROWS", 20)
    rng = np.random.default_rng(7)
    base = np.r_[1.0, np.zeros(7)]
    # vectors in one narrow cone, a third of them within a few millionths of the threshold from the first
    side = rng.standard_normal((400, 8)) * (base == 0)
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.where(np.arange(400) % 3 == 0, 0.98 + rng.uniform(-3e-6, 3e-6, 400), rng.uniform(0.97, 1, 400))
    x = np.vstack([base, cosine[:, None] * base + np.sqrt(1 - cosine ** 2)[:, None] * side])
    norms = np.linalg.norm(x, axis=1)
    linked = (x @ x.T) / (norms[:, None] * norms) >= 0.98
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vector_join.join_vectors(table).collect()}
    assert found == {i: int(n) - 1 for i, n in enumerate(linked.sum(1))}
