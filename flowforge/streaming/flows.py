"""Streaming ingest of flow records and hourly traffic per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforge.functions.text import IDENTIFIER_COLUMNS, canonical_label
from flowforge.operators import cleaning
from flowforge.streaming.common import job_folders, read_batches, run_to_completion, stream_table

# Capture-time formats of the exports: ISO with microseconds, day-first, and month-first 12-hour clock.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSSSSS", "dd/MM/yyyy HH:mm:ss", "M/d/yyyy h:mm:ss a")

#: Files of flow records that one batch of the ingest takes.
FILES_PER_BATCH = 16


def tidy_flows(df: DataFrame) -> DataFrame:
    """Normalise names, drop identifiers, null out NaN, infinities and blanks, canonicalise the label."""
    out = cleaning.normalize_columns(df.drop("source_file", "line_no"), keep=("row_id",))
    out, _ = cleaning.drop_columns(out, list(IDENTIFIER_COLUMNS))
    feats = [c for c in out.columns if c not in ("row_id", "LABEL")]
    out = cleaning.nullify_invalid(out, feats + ["LABEL"])
    return out.withColumn("LABEL", canonical_label(F.col("LABEL")))


def stream_ingest_flows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tidy flow records as a stream and keep the first (lowest row_id) copy of each repeated flow.

    Each batch writes its distinct flows (features and label, nulls equal) with their lowest row_id; the tidy table
    is the minimum per flow over those writes, so replays add nothing. No state is carried from batch to batch: it
    would hold every flow seen so far, and each batch would cost more than the one before.
    """
    tidy = tidy_flows(stream_table(spark, data_dir, "flow_records", FILES_PER_BATCH))
    keys = [c for c in tidy.columns if c != "row_id"]

    def firsts(flows: DataFrame) -> DataFrame:
        return flows.groupBy(*keys).agg(F.min("row_id").alias("row_id"))

    sink, ckpt = job_folders(spark, "stream-ingest", output_dir)
    run_to_completion(tidy, sink, ckpt, transform=firsts)
    out = firsts(read_batches(spark, sink))
    return out.select("row_id", "LABEL", *[c for c in keys if c != "LABEL"])


def parse_capture_time(col) -> F.Column:
    """Capture time from any of the export formats as a timestamp without time zone; null when unparsable."""
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)).cast(T.TimestampNTZType()) for fmt in TIMESTAMP_FORMATS])


def stream_hourly_class_traffic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flows, bytes and distinct sources per capture hour and canonical label, from a stream.

    Rows are bucketed into tumbling hours by parsed capture time; each batch writes its partial counts
    per (hour, label, source); the result sums partials, so late rows fold into their hour whatever batch
    brings them. Rows without a parsable time are counted on the side (see unparsable_time_rows).
    """
    raw = stream_table(spark, data_dir, "flow_records")
    parsed = raw.select(parse_capture_time(F.col("timestamp")).alias("ts"),
                        canonical_label(F.col("label")).alias("label"), "src_ip",
                        (F.coalesce(F.col("total_fwd_bytes"), F.lit(0)) +
                         F.coalesce(F.col("total_bwd_bytes"), F.lit(0))).alias("bytes"))

    def partials(batch: DataFrame) -> DataFrame:
        return (batch.withColumn("window_start", F.date_trunc("hour", F.col("ts")))
                .groupBy("window_start", "label", "src_ip")
                .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")))

    sink, ckpt = job_folders(spark, "stream-hourly", output_dir)
    run_to_completion(parsed, sink, ckpt, transform=partials)
    written = read_batches(spark, sink)
    timed = written.filter(F.col("window_start").isNotNull())
    per_source = timed.groupBy("window_start", "label", "src_ip").agg(F.sum("flows").alias("flows"),
                                                                      F.sum("bytes").alias("bytes"))
    return per_source.groupBy("window_start", "label").agg(
        F.sum("flows").cast("bigint").alias("flows"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.count("src_ip").cast("bigint").alias("distinct_sources"))


def unparsable_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the hourly traffic job: rows whose capture time is missing or unparsable, per label."""
    flows = spark.read.parquet(f"{data_dir}/flow_records.parquet")
    bad = flows.filter(parse_capture_time(F.col("timestamp")).isNull())
    return bad.groupBy(canonical_label(F.col("label")).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
