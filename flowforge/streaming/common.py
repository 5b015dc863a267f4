"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flowforge.session import scratch_dir


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The table `<name>.parquet` of data_dir read as a stream (schema taken from the stored file)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path[:-1] + "[t]"))  # streams take a single file only by a pattern, which fits folders too


def run_to_completion(df: DataFrame, sink_dir: str, checkpoint_dir: str, output_mode: str = "append",
                      transform=None) -> None:
    """Process everything available, writing each micro-batch to sink_dir/epoch=<id> (replaced on replay)."""
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(sink_dir, f"epoch={epoch_id}"))

    query = (df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def job_folders(spark: SparkSession, purpose: str, output_dir: str | None = None) -> tuple[str, str]:
    """(sink folder, checkpoint folder) under output_dir, or under a new folder in the shared checkpoint dir."""
    base = output_dir or scratch_dir(spark, purpose)
    return os.path.join(base, "batches"), os.path.join(base, "checkpoint")


def read_batches(spark: SparkSession, sink_dir: str, schema: str | None = None) -> DataFrame:
    """All batches written to sink_dir; an empty table of the given schema if there were none."""
    try:
        return spark.read.parquet(sink_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not schema:
            raise
        return spark.createDataFrame([], schema)
