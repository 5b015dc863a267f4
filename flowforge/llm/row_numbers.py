"""One number for every document of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.functions.ranking import dense_index


def numbered(docs: DataFrame) -> DataFrame:
    """docs with the column _row (not null, in the order of doc_id): doc_id itself where that identifies every
    row, else the row's rank by doc_id, nulls first, and text."""
    unclear = (docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
               .filter((F.col("rows") > 1) | F.col("doc_id").isNull()))
    if unclear.isEmpty():
        return docs.withColumn("_row", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)))
    return dense_index(docs, ["doc_id", "text"], "_row").withColumn("_row", F.coalesce("_row", F.lit(0)))
