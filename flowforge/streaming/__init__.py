"""Structured Streaming versions of the ingest and monitoring jobs.

Streams read Parquet folders with the file source. Each micro-batch is written by foreachBatch into a
folder named by its epoch (overwriting that folder), so a batch replayed after a restart replaces its
own output instead of adding to it; the stream's checkpoint records which batches are done. Final
results are derived from the written batches, so they equal the batch computation over the whole input.
"""
