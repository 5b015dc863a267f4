"""Streamed flows against the same rows at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowforge.session import scratch_dir
from flowforge.streaming import flows


def test_repeats_across_batches_without_state(spark, monkeypatch):
    monkeypatch.setattr(flows, "FILES_PER_BATCH", 1)
    folder, out = scratch_dir(spark, "flows"), scratch_dir(spark, "ingest")
    for start in (5, 0, 3):
        rows = spark.range(start, start + 4).select(
            F.col("id").alias("row_id"), F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"),
            (F.col("id") % 3).alias("flow_duration"), F.lit(" benign").alias("label"))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/flow_records.parquet")
    found = flows.stream_ingest_flows(spark, folder, out)
    assert sorted(tuple(r) for r in found.select("row_id", "FLOW_DURATION").collect()) == [(0, 0), (1, 1), (2, 2)]
    assert not os.path.exists(f"{out}/checkpoint/state")
    assert len([name for name in os.listdir(f"{out}/batches") if name.startswith("epoch=")]) == 3
