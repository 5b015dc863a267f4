"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("flow_records", "capture_lines", "runs", "fold_scores", "holdout_predictions", "class_probabilities",
          "text_label_outputs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="flowforge-test-")
    session = (SparkSession.builder.master("local[8]").appName("flowforge-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(folder, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    def connect(folder: str):
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
        return con
    return connect


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def assert_same_rows(spark_rows, duck_rows, columns, tol=1e-9):
    """Compare two row sets as multisets, matching floats within a relative tolerance."""
    def key(r):
        return tuple((0, "") if v is None else (1, str(_norm(v))) for v in r)
    left = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=key)
    right = sorted((tuple(r) for r in duck_rows), key=key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {a} / {b}"
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"{c}: {x} vs {y} in {a} / {b}"
            else:
                assert x == y, f"{c}: {x} vs {y} in {a} / {b}"
