"""Steps that must not gather a large class or a common value in one task."""

from __future__ import annotations

import pytest

from flowforge.functions.ranking import bucket_count
from flowforge.operators import cleaning


@pytest.fixture
def no_automatic_broadcast(spark):
    """Tables look too large to be broadcast unless the code asks for it, as they do to the planner at scale."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_codes_are_applied_without_moving_rows(spark, no_automatic_broadcast):
    df = spark.createDataFrame([(1, "tcp"), (2, "udp"), (3, None), (4, "tcp")], "row_id bigint, protocol string")
    coded = cleaning.apply_codes(df, cleaning.factorize_codes(df, ["protocol"]).persist(), ["protocol"])
    assert "SortMergeJoin" not in plan_of(coded)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, 0), (2, 1), (3, -1), (4, 0)]


def test_gaps_are_filled_without_gathering_classes(spark, no_automatic_broadcast):
    rows = [(i, "benign", float(i)) for i in range(6)] + [(6, "rare", 1.0), (7, "rare", None), (8, "benign", None)]
    df = spark.createDataFrame(rows, "row_id bigint, LABEL string, x double")
    filled = cleaning.impute_by_class(df, "LABEL", ["x"], min_complete=3)
    assert "SortMergeJoin" not in plan_of(filled.table) + plan_of(filled.report)
    assert {r["row_id"]: r["x"] for r in filled.table.collect()} == {i: float(i) for i in range(6)} | {6: 1.0, 7: 1.0}


def test_large_class_is_ranked_by_many_tasks():
    assert bucket_count(1_000_000) >= 10 and bucket_count(10) == 1
