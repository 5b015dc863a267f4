"""Legacy encodings: one-hot flags and numeric coercion of text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot_long(df: DataFrame, columns: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(row_id, column, level, flag) for every row and every level of each column; null is false everywhere.

    The levels stay a table of their own, of any size: Spark broadcasts it only while it is small.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], f"{id_col} bigint, column string, level string, flag boolean")
    text = [F.col(c).cast("string") for c in columns]
    levels = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), v.alias("level"))
                                            for c, v in zip(columns, text)])).alias("_l"))
              .select("_l.*").filter(F.col("level").isNotNull()).distinct())
    values = F.create_map(*[part for c, v in zip(columns, text) for part in (F.lit(c), v)])
    return (df.select(id_col, values.alias("_values")).crossJoin(levels)
            .select(id_col, "column", "level",
                    F.coalesce(F.col("_values")[F.col("column")] == F.col("level"), F.lit(False)).alias("flag")))


def parse_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, parse_share, distinct_values): share of all rows parsing as a number (null and NaN fail),
    and distinct values with null counted as one value."""
    rows = F.count(F.lit(1))
    aggs = [rows.alias("_n")]
    for c in columns:
        num = F.col(c).try_cast("double")
        aggs += [F.count_if(num.isNotNull() & ~F.isnan(num)).alias(f"{c}__ok"),
                 F.count_distinct(F.col(c)).alias(f"{c}__d"), F.max(F.col(c).isNull().cast("int")).alias(f"{c}__null")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                           (F.col(f"{c}__ok") / F.col("_n")).alias("parse_share"),
                                           (F.col(f"{c}__d") + F.coalesce(F.col(f"{c}__null"), F.lit(0)))
                                           .cast("bigint").alias("distinct_values")) for c in columns]))
    return wide.select(stacked.alias("_s")).select("_s.*")


#: Decimal text with optional sign, point and exponent, or a signed infinity; white space around it is ignored.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)\s*$"


def coerce_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str], threshold: float = 0.99) -> DataFrame:
    """keep..., column, value for every row and every text column that is almost wholly numeric.

    A column is converted if more than this share of all rows holds a number in it; nulls count against it. Fields of a
    converted column that are no numbers become null. Other columns give no rows.
    """
    rows, *numbers = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c}`").rlike(NUMBER)) for c in columns]).first()
    chosen = [c for c, n in zip(columns, numbers) if n > threshold * rows]
    value = "struct<column: string, value: double>"
    fields = F.array(*[F.struct(F.lit(c).alias("column"), F.when(F.col(f"`{c}`").rlike(NUMBER), F.regexp_replace(
        f"`{c}`", r"\s", "").cast("double")).alias("value")) for c in chosen]).cast(f"array<{value}>")
    return df.select(*keep, F.explode(fields).alias("_f")).select(*keep, "_f.column", "_f.value")


def bounded_encoding_plan(profile: DataFrame, parse_threshold: float = 0.99, max_unique: int = 50) -> DataFrame:
    """Action per text column: 'converted' above the parse threshold, else 'encoded' or 'skipped' by distinct count."""
    action = (F.when(F.col("parse_share") > parse_threshold, "converted")
              .when(F.col("distinct_values") <= max_unique, "encoded").otherwise("skipped"))
    return profile.select("column", action.alias("action"), "parse_share", "distinct_values")
