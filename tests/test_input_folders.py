"""Jobs on tables that are stored as folders of several files and named by a URI."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowforge.operators.encoding import one_hot_long
from flowforge.plans.clean_job import clean_flow_dataset
from flowforge.streaming.progress import stream_cv_progress


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_clean_job_follows_every_file_of_a_folder(spark, small_dir, tmp_path):
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    target = f"file://{tmp_path}/flow_records.parquet"
    flows.repartition(3).write.parquet(target)
    first = clean_flow_dataset(spark, f"file://{tmp_path}").orderBy("step_no").collect()
    assert first == clean_flow_dataset(spark, small_dir).orderBy("step_no").collect()

    flows.limit(10).withColumn("row_id", F.col("row_id") + 10_000_000).write.mode("append").parquet(target)
    again = clean_flow_dataset(spark, f"file://{tmp_path}").orderBy("step_no").first()
    assert again["rows"] == first[0]["rows"] + 10


def test_stream_reads_a_folder_of_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/fold_scores.parquet").repartition(3).write.parquet(f"{tmp_path}/fold_scores.parquet")
    found, expected = (sorted(map(str, stream_cv_progress(spark, d).collect())) for d in (str(tmp_path), small_dir))
    assert len(found) == len(expected) > 0


def test_one_hot_has_a_flag_for_every_level(spark):
    rows = spark.createDataFrame([(i, f"v{i}", None if i else "x") for i in range(120)], "row_id bigint, a string, b string")
    flags = one_hot_long(rows, ["a", "b"])
    assert flags.count() == 120 * 121
    assert {(r.row_id, r.level) for r in flags.filter("flag").collect()} == {(i, f"v{i}") for i in range(120)} | {(0, "x")}
