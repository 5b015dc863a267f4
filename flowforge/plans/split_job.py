"""Split jobs over the clean flow table: stratified train / test split, folds, shuffles and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.functions.draws import uniform_draw_sql
from flowforge.operators import splitting
from flowforge.plans.clean_job import CleanResult, clean_table
from flowforge.sources.tables import read_table

LABEL = "LABEL"


def split_clean(result: CleanResult, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The clean table with a partition column ('train' / 'test')."""
    return splitting.stratified_split(result.table, LABEL, test_size, seed)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 split of the clean table: row_id, LABEL, partition."""
    return split_clean(clean_table(spark, data_dir)).select("row_id", LABEL, "partition")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and shares per class and in total for the original table and both partitions."""
    result = clean_table(spark, data_dir)
    split = split_clean(result)
    return splitting.split_distribution(split, LABEL, n_columns=len(result.features) + 1)


def split_parameters(spark: SparkSession, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return spark.createDataFrame([(test_size, 1 - test_size, seed, LABEL)],
                                 "test_size double, train_size double, random_state bigint, label_col string")


def write_split_outputs(spark: SparkSession, split: DataFrame, output_dir: str, n_columns: int,
                        test_size: float = 0.2, seed: int = 42) -> None:
    """Write the train and test tables, the parameters and the split reports under output_dir."""
    for part in ("train", "test"):
        split.filter(F.col("partition") == part).drop("partition").write.mode("overwrite") \
            .parquet(os.path.join(output_dir, part))
    split_parameters(spark, test_size, seed).write.mode("overwrite").parquet(os.path.join(output_dir, "split_parameters"))
    dist = splitting.split_distribution(split, LABEL, n_columns)
    dist.filter(F.col(LABEL).isNull()).drop(LABEL).write.mode("overwrite").parquet(os.path.join(output_dir, "split_summary"))
    dist.filter(F.col(LABEL).isNotNull()).write.mode("overwrite") \
        .parquet(os.path.join(output_dir, "split_label_distribution"))


def stratified_split_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy split: ceil(N * 0.2) test rows shared among classes by largest remainder."""
    table = clean_table(spark, data_dir).table
    return splitting.stratified_split_proportional(table, LABEL, 0.2, 42).select("row_id", LABEL, "partition")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled stratified folds over the training partition: row_id, LABEL, fold."""
    train = split_clean(clean_table(spark, data_dir)).filter(F.col("partition") == "train")
    return splitting.stratified_kfold(train, LABEL, k, seed).select("row_id", LABEL, "fold")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded permutation of all flow records: row_id, position."""
    flows = read_table(spark, data_dir, "flow_records")
    return splitting.shuffle_positions(flows.select("row_id"), seed).select("row_id", "position")


# Reference SQL (DuckDB): the seeded permutation of flow_records.
SHUFFLE_ROWS_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY {uniform_draw_sql(42, 'shuffle', 'row_id')}, row_id) - 1 AS position
FROM flow_records
"""
