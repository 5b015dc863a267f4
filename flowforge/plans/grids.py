"""Hyper-parameter grids and sizes of the experiments.

A grid point's id counts from 1 over the grid's keys in sorted order, the last key varying fastest;
its params text is the JSON of the point with sorted keys.
"""

from __future__ import annotations

import itertools
import json

# Search space of each model family.
GRIDS = {
    "knn": {"n_neighbors": [3, 5, 7, 9, 11, 15], "metric": ["euclidean", "manhattan"]},
    "logreg": {"C": [0.01, 0.1, 1.0, 10.0]},
    "mlp": {"hidden_layer_sizes": [[50], [100], [100, 50]], "alpha": [0.0001, 0.001]},
}

# Fixed model of the sampling-size study: k nearest neighbours, k=5, Manhattan distance.
SWEEP_MODEL = ("knn", {"metric": "manhattan", "n_neighbors": 5})

# Rows per class the sampling-size study rebalances to.
SWEEP_SIZES = (500, 1000, 2000, 5000, 10000, 20000, 40000)

DEFAULT_TARGET = 10000
DEFAULT_FOLDS = 5
DEFAULT_SEED = 42

STRATEGIES = ("NONE", "RUS_SMOTE", "RUS_SMOTE_ENN", "NearMiss_SMOTE", "NearMiss_SMOTE_ENN")
SCALERS = ("standard", "robust")
MODELS = ("knn", "logreg", "mlp")


def params_json(point: dict) -> str:
    """Canonical text of a grid point: JSON with sorted keys."""
    return json.dumps(point, sort_keys=True)


def grid_points(model: str, overrides: dict | None = None) -> list[tuple[int, dict]]:
    """(param_id, point) for every point of the model's grid, ids from 1, last sorted key fastest."""
    if model not in GRIDS:
        raise ValueError(f"unknown model family {model!r}; expected one of {', '.join(GRIDS)}")
    grid = dict(GRIDS[model])
    grid.update(overrides or {})
    keys = sorted(grid)
    points = [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]
    return list(enumerate(points, start=1))
