"""Cleaning operators for raw flow tables.

All operators are lazy DataFrame transformations except the ones that must learn something from the
data first (constant columns, correlated columns, string codes, label codes); those return a small
fitted result and apply it with a projection or a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforge.functions.draws import uniform_draw
from flowforge.functions.ranking import DEFAULT_ROWS_PER_BUCKET, bucket_count, dense_index, rank_by_draw
from flowforge.operators.moments import comoments
from flowforge.functions.text import CANONICAL_BENIGN, canonical_label, is_blank, normalize_name

# Columns that record where a row came from; never features, never compared.
PROVENANCE = ("row_id", "source_file", "line_no")
#: Codes of one text column that are sent to every task.
BROADCAST_CODES = 500_000


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in columns if isinstance(types[c], T.NumericType)]


def string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in columns if isinstance(types[c], T.StringType)]


def normalize_columns(df: DataFrame, keep: Sequence[str] = PROVENANCE) -> DataFrame:
    """Rename every column except `keep` by normalize_name; two names mapping to one is an error."""
    names = [c if c in keep else normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.select(*[F.col(f"`{raw}`").alias(new) for raw, new in zip(df.columns, names)])


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool = False) -> tuple[DataFrame, list[str]]:
    """Drop the named columns; with strict, an unknown name is an error. Returns the table and the dropped names."""
    missing = [n for n in names if n not in df.columns]
    if strict and missing:
        raise ValueError(f"unknown columns: {missing}")
    dropped = [n for n in names if n in df.columns]
    return df.drop(*dropped), dropped


def nullify_invalid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NaN and both infinities in float columns, and empty or white-space-only strings, become null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in columns and isinstance(types[c], (T.DoubleType, T.FloatType)):
            bad = F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
            col = F.when(~bad, col)
        elif c in columns and isinstance(types[c], T.StringType):
            col = F.when(~is_blank(col), col)
        out.append(col.alias(c))
    return df.select(*out)


def is_invalid(col_name: str, data_type: T.DataType):
    """True when a raw value is null, NaN, an infinity or a blank string."""
    col = F.col(col_name)
    cond = col.isNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    elif isinstance(data_type, T.StringType):
        cond = cond | is_blank(col)
    return cond


def drop_invalid_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where none of `columns` is null, NaN, infinite or blank."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    bad = F.lit(False)
    for c in columns:
        bad = bad | is_invalid(c, types[c])
    return df.filter(~bad)


def deduplicate(df: DataFrame, data_cols: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """One row per distinct combination of data_cols (nulls equal), keeping the lowest id.

    A single hash aggregate: copies are merged map-side, so a group holding a large share of the rows
    costs no more than its partial aggregates.
    """
    return df.groupBy(*data_cols).agg(F.min(id_col).alias(id_col)).select(id_col, *data_cols)


def duplicate_members(df: DataFrame, data_cols: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(row_id, kept_row_id, group_size) for every row that repeats an earlier row on data_cols."""
    groups = (df.groupBy(*data_cols).agg(F.min(id_col).alias("kept_row_id"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1))
    cond = [df[c].eqNullSafe(groups[c]) for c in data_cols]
    joined = df.select(id_col, *data_cols).join(groups, cond)
    return (joined.filter(F.col(id_col) != F.col("kept_row_id"))
            .select(F.col(id_col).alias("row_id"), "kept_row_id", "group_size"))


@dataclass
class Imputation:
    table: DataFrame      # complete rows and imputed rows, ids unchanged
    report: DataFrame     # row_id, label, action, filled for every incomplete row
    widened: list[str]    # integral columns widened to double because they received medians


def impute_by_class(df: DataFrame, label_col: str, feature_cols: Sequence[str], id_col: str = "row_id",
                    min_complete: int = 50) -> Imputation:
    """Fill numeric gaps of incomplete rows with their class median when the class is rare.

    An incomplete row is dropped if its class has at least min_complete complete rows. Otherwise its null
    numeric features take the median of the class's complete rows. Rows still incomplete afterwards
    (null text feature, null label, class without complete rows) are dropped. Medians are taken only over
    rare classes, so no group larger than min_complete rows is ever gathered.
    """
    feats = list(feature_cols)
    nums = numeric_columns(df, feats)
    complete_cond = F.col(label_col).isNotNull()
    for c in feats:
        complete_cond = complete_cond & F.col(c).isNotNull()
    flagged = df.withColumn("_complete", complete_cond)
    complete = flagged.filter("_complete").drop("_complete")
    incomplete = flagged.filter(~F.col("_complete")).drop("_complete")
    # tables of one row per class go to every task, as a join by label would gather the largest class in one
    counts = F.broadcast(complete.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n_complete")))
    rare = counts.filter(F.col("_n_complete") < min_complete).select(label_col)
    medians = (complete.join(F.broadcast(rare), label_col, "left_semi").groupBy(label_col)
               .agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(f"_med_{c}") for c in nums]))
    cand = incomplete.join(counts, label_col, "left")
    keep_candidate = F.col(label_col).isNotNull() & F.coalesce(F.col("_n_complete") < min_complete, F.lit(True))
    cand = cand.withColumn("_candidate", keep_candidate).join(F.broadcast(medians), label_col, "left")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    integral = [c for c in nums if isinstance(types[c], T.IntegralType)]
    filled = F.lit(0)
    for c in nums:
        filled = filled + F.when(F.col(c).isNull() & F.col(f"_med_{c}").isNotNull(), 1).otherwise(0)
    still = F.lit(False)
    for c in feats:
        value = F.coalesce(F.col(c), F.col(f"_med_{c}")) if c in nums else F.col(c)
        still = still | value.isNull()
    cand = cand.withColumn("_filled", filled).withColumn("_ok", F.col("_candidate") & ~still)
    # integral columns that receive a median become double, as a fractional median must survive
    widened = []
    if integral:
        probe = cand.filter("_ok").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in integral]).collect()[0]
        widened = [c for c in integral if probe[c]]
    out_cols = []
    for c in df.columns:
        if c in nums and (c in widened or c not in integral):
            v = F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}"))
            out_cols.append(v.cast("double" if c in widened else types[c]).alias(c))
        else:
            out_cols.append(F.col(c))
    imputed = cand.filter("_ok").select(*out_cols)
    base = complete.select(*[F.col(c).cast("double").alias(c) if c in widened else F.col(c) for c in df.columns])
    report = cand.select(F.col(id_col).alias("row_id"), F.col(label_col).cast("string").alias("label"),
                         F.when(F.col("_ok"), "imputed").otherwise("dropped").alias("action"),
                         F.when(F.col("_ok"), F.col("_filled")).otherwise(0).cast("int").alias("filled"))
    return Imputation(base.unionByName(imputed), report, widened)


def constant_profile(df: DataFrame, columns: Sequence[str]) -> list[dict]:
    """Per column: whether it holds at most one distinct non-null value, and that value as text.

    One aggregate of min, max and count per column.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("string").alias(f"{c}__min"), F.max(c).cast("string").alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__n"), (F.min(c) == F.max(c)).alias(f"{c}__eq")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for c in columns:
        n = row[f"{c}__n"]
        constant = n == 0 or bool(row[f"{c}__eq"])
        out.append({"column": c, "constant": constant, "value": row[f"{c}__min"] if n else None})
    return out


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values of each column: (column, distinct_values).

    Values are unpivoted to (column, value) text pairs, deduplicated map-side, then counted per column.
    """
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                          for c in columns])).alias("_p")).select("_p.column", "_p.value")
    return (pairs.filter(F.col("value").isNotNull()).distinct().groupBy("column")
            .agg(F.count(F.lit(1)).alias("distinct_values")))


def factorize_codes(df: DataFrame, columns: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(column, value, code, first_row_id): codes 0, 1, ... in order of first appearance; null gets -1."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string, code int, first_row_id bigint")
    pairs = df.select(id_col, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                                  for c in columns])).alias("_p")).select(id_col, "_p.column", "_p.value")
    firsts = pairs.groupBy("column", "value").agg(F.min(id_col).alias("first_row_id"))
    # numbered over all columns by many tasks; a column's codes count from its own first number
    valued = dense_index(firsts.filter(F.col("value").isNotNull()), ["column", "first_row_id", "value"], "_number")
    begins = valued.groupBy("column").agg(F.min("_number").alias("_begin"))
    valued = (valued.join(F.broadcast(begins), "column")
              .withColumn("code", (F.col("_number") - F.col("_begin")).cast("int")))
    nulls = firsts.filter(F.col("value").isNull()).select(
        "column", "value", F.lit(-1).alias("code"), F.lit(None).cast("bigint").alias("first_row_id"))
    return valued.select("column", "value", "code", "first_row_id").unionByName(nulls)


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text column by its integer code (null becomes -1).

    The codes of a column go to every task unless they are very many: a join by value would gather all rows of a
    common value in one task.
    """
    sizes = dict((r[0], r[1]) for r in codes.groupBy("column").count().collect()) if columns else {}
    out = df
    for c in columns:
        mapping = codes.filter(F.col("column") == c).filter(F.col("value").isNotNull()) \
            .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        if sizes.get(c, 0) <= BROADCAST_CODES:
            mapping = F.broadcast(mapping)
        out = (out.join(mapping, out[c] == mapping[f"_v_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int")).drop(f"_v_{c}", f"_c_{c}"))
    return out.select(*df.columns)


def correlation_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """(left_column, right_column, abs_corr, exceeds) for every pair, left before right in column order.

    Pearson correlation over rows where both values are present, from one pass of pairwise co-moments.
    Null with a zero variance or under two rows; exceeds is abs_corr > threshold (false when null).
    """
    cols = list(columns)
    spark = df.sparkSession
    schema = "left_column string, right_column string, abs_corr double, exceeds boolean"
    if len(cols) < 2:
        return spark.createDataFrame([], schema)
    r = comoments(df, cols).pairwise_correlation()
    out = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            v = None if np.isnan(r[i, j]) else float(abs(r[i, j]))
            out.append((cols[i], cols[j], v, bool(v is not None and v > threshold)))
    return spark.createDataFrame(out, schema)


def correlated_to_drop(pairs_rows: Sequence, columns: Sequence[str]) -> dict[str, str]:
    """Columns to drop mapped to the earliest column whose correlation with them exceeds the threshold."""
    position = {c: i for i, c in enumerate(columns)}
    drop: dict[str, str] = {}
    for left, right, _, exceeds in sorted(pairs_rows, key=lambda r: (position[r[1]], position[r[0]])):
        if exceeds and right not in drop:
            drop[right] = left
    return drop


def label_codes(df: DataFrame, label_col: str, id_col: str = "row_id", pinned: str | None = "Benign") -> DataFrame:
    """(original_label, encoded_label, rows): codes by descending row count, ties to the earlier first row.

    The exact label `pinned`, when present, gets 0 and the rest count from 1. Labels are compared as
    exact strings. The dictionary has one row per class, so its final ordering runs on a tiny table.
    """
    counts = (df.filter(F.col(label_col).isNotNull()).groupBy(label_col)
              .agg(F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("_first")))
    pin = F.lit(False) if pinned is None else (F.col(label_col) == F.lit(pinned))
    order = Window.orderBy(pin.desc(), F.col("rows").desc(), F.col("_first").asc())
    coded = counts.withColumn("encoded_label", (F.row_number().over(order) - 1).cast("int"))
    return coded.select(F.col(label_col).alias("original_label"), "encoded_label", F.col("rows").cast("bigint"))


def apply_label_codes(df: DataFrame, label_col: str, codes: DataFrame) -> DataFrame:
    """Replace the label text with its code; the dictionary is one row per class."""
    mapping = codes.select(F.col("original_label").alias("_lbl"), F.col("encoded_label").alias("_code"))
    cols = [F.col("_code").alias(label_col) if c == label_col else F.col(c) for c in df.columns]
    return df.join(F.broadcast(mapping), df[label_col] == mapping["_lbl"]).select(*cols)


def canonicalize_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Rewrite every spelling of benign to 'Benign'; other labels unchanged, null stays null."""
    return df.withColumn(label_col, canonical_label(F.col(label_col)))


def downsample_class(df: DataFrame, label_col: str, target_label: str = CANONICAL_BENIGN, fraction: float = 0.20,
                     seed: int = 42, id_col: str = "row_id", rows_per_bucket: int | None = None) -> DataFrame:
    """Keep exactly max(1, round-half-even(n * fraction)) rows of one class, a seeded choice, and all others."""
    is_target = F.coalesce(F.col(label_col) == F.lit(target_label), F.lit(False))
    target = df.filter(is_target)
    n = target.count()
    if n == 0:
        raise ValueError(f"class {target_label!r} is absent")
    keep = max(1, round(n * fraction))
    kept = (rank_by_draw(target.withColumn("_u", uniform_draw(seed, "downsample", F.col(id_col)))
                         .withColumn("_g", F.lit(1)), ["_g"], "_u", id_col,
                         bucket_count(n, rows_per_bucket or DEFAULT_ROWS_PER_BUCKET), "_rank")
            .filter(F.col("_rank") <= keep).select(*df.columns))
    return df.filter(~is_target).unionByName(kept)
