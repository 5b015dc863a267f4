"""Comparisons of runs, forward-in-time evaluation and learned text answers."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from flowforge.plans import run_comparisons as C
from flowforge.plans import temporal, text_scoring
from tests.conftest import assert_same_rows, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(C.rebalancing_impact, C.REBALANCING_IMPACT_SQL),
                                     (C.reproducibility_check, C.REPRODUCIBILITY_CHECK_SQL)], ids=["impact", "repeats"])
def test_comparison_matches_reference_sql(spark, duck, scale, job, sql):
    folder = scale_dir(scale)
    result, ref = job(spark, folder), duck(folder).sql(sql)
    assert result.columns == ref.columns
    assert_same_rows(result.collect(), ref.fetchall(), result.columns)


def test_repeats_with_other_results_are_found(spark, tmp_path):
    runs = [(1, "d", "e", None, 7, "finished"), (2, "d", "e", None, 7, "finished"), (3, "d", "e", None, 8, "finished"),
            (4, "d", "e", None, 7, "stopped")]
    spark.createDataFrame(runs, "run_id bigint, dataset string, experiment string, target_n bigint, seed bigint, status string") \
        .write.parquet(str(tmp_path / "runs.parquet"))
    template = spark.read.parquet(scale_dir("sf0.01") + "/fold_scores.parquet").limit(1)
    values = [(1, 1, 0.5, 0.1), (2, 1, 0.75, 0.1), (1, 2, 0.5, None), (2, 2, 0.5, 0.2), (1, 3, 0.5, 0.1), (2, 3, 0.5, 0.1),
              (1, 4, 0.9, 0.1), (4, 4, 0.1, 0.1)]
    rows = spark.createDataFrame(values, "run_id bigint, fold int, b_f1_macro double, b_mcc double")
    (template.drop("run_id", "fold", "b_f1_macro", "b_mcc").crossJoin(rows).select(*template.columns)
     .write.parquet(str(tmp_path / "fold_scores.parquet")))
    assert [tuple(r) for r in C.reproducibility_check(spark, str(tmp_path)).collect()] == [("d", "e", None, 7, 2, 3, 2, 0.25)]


def test_each_day_is_judged_by_the_days_before(spark):
    days = [datetime.date(2026, 3, d) for d in (2, 3, 4)]
    rows = [(1, 0, 0.0, days[0]), (2, 1, 9.0, days[0]), (3, 0, 0.1, days[1]), (4, 2, 20.0, days[1]),
            (5, 2, 20.1, days[2]), (6, 1, 9.1, days[2])]
    dated = spark.createDataFrame(rows, "row_id bigint, LABEL int, x double, capture_date date")
    got = [tuple(r)[:5] for r in temporal.evaluate_forward(dated, ["x"], k=1).orderBy("capture_date").collect()]
    assert got == [(days[1], 2, 2, 1, 0.5), (days[2], 4, 2, 0, 1.0)]
    assert temporal.evaluate_forward(dated.filter("row_id < 3"), ["x"]).count() == 0


def test_answers_are_learned_from_other_rows(spark):
    rows = [(i, f"{i % 2 * 1000 + i % 7}|{'tcp' if i % 2 else 'udp'}", " scan " if i % 2 else "benign") for i in range(200)]
    rows += [(200, None, "benign"), (201, "", None), (202, "1003|tcp", "seen once")]
    pairs = spark.createDataFrame(rows, "pair_id bigint, source_text string, target_text string")
    got = {r["pair_id"]: r["answer"] for r in text_scoring.score_by_learning(pairs).collect()}
    assert len(got) == 203 and all(got[i] == ("scan" if i % 2 else "benign") for i in range(200))
    assert got[202] == "scan"
    untold = pairs.withColumn("target_text", F.lit(None).cast("string"))
    assert {r["answer"] for r in text_scoring.score_by_learning(untold).collect()} == {None}


def test_supplied_model_answers_in_batches(spark):
    def make_model():
        return lambda texts: [None if t is None else f" {t.upper()} of {len(texts)} " for t in texts]
    df = spark.createDataFrame([("a",), (None,), ("b",)], "t string").coalesce(1)
    got = [r["answer"] for r in text_scoring.score_texts(df, "t", make_model, batch_size=2).collect()]
    assert got == ["A of 2", None, "B of 1"]


def test_learned_answers_beat_the_most_common_target(spark):
    scored = text_scoring.score_text_batches(spark, scale_dir("sf0.1"))
    hits, rows = scored.agg(F.count_if("exact"), F.count(F.lit(1))).first()
    common = scored.groupBy("target_text").count().agg(F.max("count")).first()[0]
    assert rows > 0 and hits > common
