"""Forward-in-time test of the nearest-neighbour classifier: learn from earlier capture days, score the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import metrics as M
from flowforge.operators import neighbors as NB
from flowforge.plans.clean_job import clean_table
from flowforge.plans.experiments import LABEL, transform_sides
from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table
from flowforge.streaming.flows import parse_capture_time

RESULT = ("capture_date date, train_rows bigint, test_rows bigint, unseen_class_rows bigint, accuracy double, "
          "f1_macro double, mcc double")


def evaluate_forward(dated: DataFrame, features: list[str], k: int = 5, metric: str = "manhattan") -> DataFrame:
    """One row of metrics for every capture_date but the first, learned from the rows of all earlier dates.

    dated: row_id, LABEL, capture_date and numeric features; it is read once for every date. Scaling is fitted on
    the earlier rows only. Classes that no earlier row has count as unseen_class_rows and are always missed.
    """
    spark = dated.sparkSession
    by_date: dict = {}
    for row in dated.groupBy("capture_date", LABEL).count().collect():
        by_date.setdefault(row["capture_date"], {})[row[LABEL]] = row["count"]
    dates, seen, train_rows, rows = sorted(by_date), set(), 0, []
    folder = scratch_dir(spark, "forward-predictions")
    for date in dates:
        classes = by_date[date]
        if train_rows:
            earlier, day = dated.filter(F.col("capture_date") < F.lit(date)), dated.filter(F.col("capture_date") == F.lit(date))
            train, test = transform_sides(earlier, day, features, "standard", False, None)
            found = NB.knn_join(test.withColumnRenamed("row_id", "query_id"), train, k, metric, train_id="row_id", label=LABEL)
            truth = day.select(F.col("row_id").alias("query_id"), F.col(LABEL).alias("true_label"), "capture_date")
            NB.knn_predict(NB.knn_votes(found, k)).join(truth, "query_id").write.mode("append").parquet(folder)
            rows.append((date, train_rows, sum(classes.values()), sum(n for c, n in classes.items() if c not in seen)))
        seen |= set(classes)
        train_rows += sum(classes.values())
    if not rows:
        return spark.createDataFrame([], RESULT)
    counts = spark.createDataFrame(rows, RESULT.split(", accuracy")[0])
    quality = M.classification_summary(spark.read.parquet(folder), ["capture_date"])
    return counts.join(quality.select("capture_date", "accuracy", "f1_macro", "mcc"), "capture_date")


def temporal_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well flows of each capture day are classified from all days before it.

    Reads the clean flow table; rows without a readable capture time are left out.
    """
    clean = clean_table(spark, data_dir)
    days = (read_table(spark, data_dir, "flow_records")
            .select("row_id", F.to_date(parse_capture_time(F.col("timestamp"))).alias("capture_date"))
            .groupBy("row_id").agg(F.min("capture_date").alias("capture_date")).filter("capture_date IS NOT NULL"))
    return evaluate_forward(clean.table.join(days, "row_id").checkpoint(), list(clean.features))
