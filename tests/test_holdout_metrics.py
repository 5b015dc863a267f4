"""Metrics of the hold-out come from stored predictions. All rows are made up for the test."""

from __future__ import annotations

from flowforge.plans.modeling import score_holdout


def test_neighbours_are_searched_once(spark, capsys):
    rows = [(i, i % 2, [float(i % 2 * 10 + i / 100)]) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id bigint, LABEL int, features array<double>")
    found = score_holdout(df.filter("row_id >= 20"), df.filter("row_id < 20"), [0, 1], 3, "manhattan")
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "holdout-predictions" in plan and "MapInArrow" not in plan and "CoGroup" not in plan
    assert found.first()["accuracy"] == 1.0
