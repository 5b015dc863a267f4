"""Streaming view of cross-validation progress as fold results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators.selection import upsert_latest
from flowforge.streaming.common import job_folders, read_batches, run_to_completion, stream_table


def stream_cv_progress(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per (run, grid point, size): folds done, mean macro F1 over the latest write of each fold, last write.

    Fold rows stream in and are written per epoch; the view merges all writes with the same latest-write
    rule as the batch merge, so replayed batches change nothing and late rows count whenever they arrive.
    """
    folds = stream_table(spark, data_dir, "fold_scores")
    sink, ckpt = job_folders(spark, "stream-cv", output_dir)
    run_to_completion(folds, sink, ckpt)
    written = read_batches(spark, sink).drop("epoch")
    latest = upsert_latest(written)
    return latest.groupBy("run_id", "param_id", "n").agg(
        F.countDistinct("fold").alias("folds_done"), F.avg("b_f1_macro").alias("f1_macro_mean"),
        F.max("written_at").alias("last_written_at"))
