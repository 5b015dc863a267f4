"""The clean job: raw flow records to a numeric, label-encoded table plus its audit tables.

Steps, in order: raw, normalize_columns, drop_identifiers, nullify_invalid, drop_duplicates,
impute_nulls, drop_constant, encode_strings, drop_correlated, encode_label. The variant for very large
captures adds canonicalize_label and downsample_benign after drop_correlated and drop_class after
encode_label. Each step records rows and columns (features plus the label) after it.

Deduplication and the class-median imputation are the two wide steps; the deduplicated table is
persisted and the final table is checkpointed to the shared checkpoint folder so later jobs (split,
folds, neighbour joins) start from a short lineage.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.functions.text import IDENTIFIER_COLUMNS
from flowforge.operators import cleaning
from flowforge.session import ensure_checkpoint_dir
from flowforge.sources.tables import read_table

LABEL = "LABEL"


@dataclass
class CleanResult:
    table: DataFrame                    # row_id, surviving features, LABEL int
    steps: DataFrame                    # step_no, step, rows, columns, removed_rows, removed_columns
    removed_columns: DataFrame          # step, column, reason, extra_info
    label_mapping: DataFrame            # original_label, encoded_label, rows
    null_summary: DataFrame             # rows_without_nulls, rows_with_nulls, min_class_impute, imputed, removed
    class_distribution: DataFrame       # step, label, count, proportion
    imputation: DataFrame               # row_id, label, action, filled
    correlation: DataFrame              # left_column, right_column, abs_corr, exceeds
    string_codes: DataFrame             # column, value, code, first_row_id
    constant_columns: list = field(default_factory=list)
    features: list = field(default_factory=list)
    dropped_class: int | None = None


DIST_SCHEMA = "step string, label string, count bigint, proportion double"


def _label_counts(df: DataFrame, label_col: str) -> list[tuple]:
    """(label as text, rows) per class; one row per class reaches the driver."""
    return [(r[0], r[1]) for r in df.groupBy(F.col(label_col).cast("string")).count().collect()]


def _distribution(spark: SparkSession, step: str, counts: list[tuple]) -> DataFrame:
    total = sum(n for _, n in counts)
    return spark.createDataFrame([(step, lab, n, n / total if total else 0.0) for lab, n in counts], DIST_SCHEMA)


def clean_flows(flows: DataFrame, downsample: bool = False, seed: int = 42, min_class_impute: int = 50,
                threshold: float = 0.95, benign_fraction: float = 0.20, drop_class: int | None = None,
                checkpoint: bool = True) -> CleanResult:
    """Run the clean job on a raw flow table (row_id, source_file, line_no, features..., label)."""
    spark = flows.sparkSession
    steps: list[tuple[str, int, int]] = []
    dists: list[DataFrame] = []
    removed: list[tuple[str, str, str, str | None]] = []

    def record(step, rows, n_cols, dist=None):
        steps.append((step, rows, n_cols))
        if dist is not None:
            dists.append(dist)

    provenance = [c for c in cleaning.PROVENANCE if c in flows.columns]
    raw_label = "label" if "label" in flows.columns else LABEL
    raw_feats = [c for c in flows.columns if c not in provenance and c != raw_label]
    raw_counts = _label_counts(flows, raw_label)
    raw_rows = sum(n for _, n in raw_counts)
    record("raw", raw_rows, len(raw_feats) + 1, _distribution(spark, "raw", raw_counts))

    df = cleaning.normalize_columns(flows.drop(*[c for c in provenance if c != "row_id"]), keep=("row_id",))
    feats = [c for c in df.columns if c not in ("row_id", LABEL)]
    record("normalize_columns", raw_rows, len(feats) + 1, _distribution(spark, "normalize_columns", raw_counts))

    df, dropped_ids = cleaning.drop_columns(df, list(IDENTIFIER_COLUMNS))
    removed += [("drop_identifiers", c, "identifier", None) for c in sorted(dropped_ids)]
    feats = [c for c in feats if c not in dropped_ids]
    record("drop_identifiers", raw_rows, len(feats) + 1, _distribution(spark, "drop_identifiers", raw_counts))

    df = cleaning.nullify_invalid(df, feats + [LABEL])
    record("nullify_invalid", raw_rows, len(feats) + 1,
           _distribution(spark, "nullify_invalid", _label_counts(df, LABEL)))

    df = cleaning.deduplicate(df, feats + [LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
    dedup_counts = _label_counts(df, LABEL)
    dedup_rows = sum(n for _, n in dedup_counts)
    record("drop_duplicates", dedup_rows, len(feats) + 1, _distribution(spark, "drop_duplicates", dedup_counts))

    imp = cleaning.impute_by_class(df, LABEL, feats, "row_id", min_class_impute)
    imp_report = imp.report.persist(StorageLevel.MEMORY_AND_DISK)
    df = imp.table.persist(StorageLevel.MEMORY_AND_DISK)
    imp_counts = _label_counts(df, LABEL)
    imputed_rows = sum(n for _, n in imp_counts)
    actions = dict((r[0], r[1]) for r in imp_report.groupBy("action").count().collect())
    imputed = actions.get("imputed", 0)
    incomplete = imputed + actions.get("dropped", 0)
    null_summary = spark.createDataFrame(
        [(dedup_rows - incomplete, incomplete, min_class_impute, imputed, incomplete - imputed)],
        "rows_without_nulls bigint, rows_with_nulls bigint, min_class_impute int, imputed_rows bigint, "
        "removed_rows bigint")
    record("impute_nulls", imputed_rows, len(feats) + 1, _distribution(spark, "impute_nulls", imp_counts))

    profile = cleaning.constant_profile(df, feats)
    constants = [p["column"] for p in profile if p["constant"]]
    removed += [("drop_constant", p["column"], "constant", p["value"])
                for p in sorted(profile, key=lambda p: p["column"]) if p["constant"]]
    feats = [c for c in feats if c not in constants]
    df = df.select("row_id", *feats, LABEL)
    record("drop_constant", imputed_rows, len(feats) + 1, _distribution(spark, "drop_constant", imp_counts))

    text_feats = cleaning.string_columns(df, feats)
    codes = cleaning.factorize_codes(df, text_feats).persist()
    df = cleaning.apply_codes(df, codes, text_feats)
    record("encode_strings", imputed_rows, len(feats) + 1, _distribution(spark, "encode_strings", imp_counts))

    corr = cleaning.correlation_pairs(df, feats, threshold).persist()
    to_drop = cleaning.correlated_to_drop(corr.collect(), feats)
    removed += [("drop_correlated", c, "correlated", to_drop[c]) for c in sorted(to_drop)]
    feats = [c for c in feats if c not in to_drop]
    df = df.select("row_id", *feats, LABEL)
    rows_now = imputed_rows
    record("drop_correlated", rows_now, len(feats) + 1, _distribution(spark, "drop_correlated", imp_counts))

    if downsample:
        df = cleaning.canonicalize_labels(df, LABEL)
        record("canonicalize_label", rows_now, len(feats) + 1,
               _distribution(spark, "canonicalize_label", _label_counts(df, LABEL)))
        df = cleaning.downsample_class(df, LABEL, fraction=benign_fraction, seed=seed).persist(
            StorageLevel.MEMORY_AND_DISK)
        down_counts = _label_counts(df, LABEL)
        rows_now = sum(n for _, n in down_counts)
        record("downsample_benign", rows_now, len(feats) + 1, _distribution(spark, "downsample_benign", down_counts))

    mapping_rows = cleaning.label_codes(df, LABEL).collect()
    mapping = spark.createDataFrame([tuple(r) for r in mapping_rows],
                                    "original_label string, encoded_label int, rows bigint")
    df = cleaning.apply_label_codes(df, LABEL, mapping)
    coded = [(str(r["encoded_label"]), r["rows"]) for r in mapping_rows]
    record("encode_label", rows_now, len(feats) + 1, _distribution(spark, "encode_label", coded))

    dropped_class = None
    if downsample:
        dropped_class = drop_class
        if dropped_class is None:
            fewest = mapping.orderBy(F.col("rows").asc(), F.col("encoded_label").desc()).first()
            dropped_class = int(fewest["encoded_label"])
        df = df.filter(F.col(LABEL) != F.lit(dropped_class))
        mapping = mapping.filter(F.col("encoded_label") != F.lit(dropped_class))
        if checkpoint:
            ensure_checkpoint_dir(spark)
            df = df.checkpoint(eager=True)
        kept = [(lab, n) for lab, n in coded if lab != str(dropped_class)]
        rows_now = sum(n for _, n in kept)
        record("drop_class", rows_now, len(feats) + 1, _distribution(spark, "drop_class", kept))
    elif checkpoint:
        ensure_checkpoint_dir(spark)
        df = df.checkpoint(eager=True)

    step_rows = []
    prev = None
    for i, (name, rows, cols) in enumerate(steps, start=1):
        rr = 0 if prev is None else prev[0] - rows
        rc = 0 if prev is None else prev[1] - cols
        step_rows.append((i, name, rows, cols, rr, rc))
        prev = (rows, cols)
    steps_df = spark.createDataFrame(step_rows, "step_no int, step string, rows bigint, columns int, "
                                                "removed_rows bigint, removed_columns int")
    removed_df = spark.createDataFrame(removed, "step string, column string, reason string, extra_info string")
    dist = dists[0]
    for d in dists[1:]:
        dist = dist.unionByName(d)
    return CleanResult(table=df, steps=steps_df, removed_columns=removed_df, label_mapping=mapping,
                       null_summary=null_summary, class_distribution=dist, imputation=imp_report,
                       correlation=corr, string_codes=codes, constant_columns=constants, features=feats,
                       dropped_class=dropped_class)


def write_clean_outputs(result: CleanResult, output_dir: str) -> None:
    """Write the clean table and every audit table as Parquet folders under output_dir (overwrite)."""
    tables = {"clean": result.table, "cleaning_summary": result.steps, "columns_removed": result.removed_columns,
              "label_mapping": result.label_mapping, "null_handling_summary": result.null_summary,
              "label_distribution_by_step": result.class_distribution}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(output_dir, name))


# Bumped whenever the clean job's rules change, so outputs written by earlier rules are never reused.
OUTPUT_FORMAT = 3

REPORTS = ("steps", "removed_columns", "label_mapping", "null_summary", "class_distribution", "imputation",
           "correlation", "string_codes")


META = "constant_columns array<string>, dropped_class int"


def _materialized_dir(spark: SparkSession, data_dir: str, downsample: bool) -> str:
    """Folder in the shared checkpoint folder for the clean outputs of exactly these input files."""
    source = os.path.join(data_dir, "flow_records.parquet")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    key = hashlib.sha1(f"{OUTPUT_FORMAT}|{source}|{state[0]}|{state[1]}|{downsample}".encode()).hexdigest()[:16]
    return os.path.join(ensure_checkpoint_dir(spark), f"clean-{key}")


def _is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the table that is written last is there."""
    try:
        return not spark.read.schema(META).json(os.path.join(folder, "meta")).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _read_materialized(spark: SparkSession, folder: str) -> CleanResult:
    tables = {name: spark.read.parquet(os.path.join(folder, name)) for name in ("table", *REPORTS)}
    meta = spark.read.schema(META).json(os.path.join(folder, "meta")).first().asDict()
    features = [c for c in tables["table"].columns if c not in ("row_id", LABEL)]
    return CleanResult(table=tables["table"], steps=tables["steps"], removed_columns=tables["removed_columns"],
                       label_mapping=tables["label_mapping"], null_summary=tables["null_summary"],
                       class_distribution=tables["class_distribution"], imputation=tables["imputation"],
                       correlation=tables["correlation"], string_codes=tables["string_codes"],
                       constant_columns=list(meta.get("constant_columns") or []), features=features,
                       dropped_class=None if meta.get("dropped_class") is None else int(meta["dropped_class"]))


def clean_table(spark: SparkSession, data_dir: str, downsample: bool = False) -> CleanResult:
    """The clean job's outputs for data_dir, computed once and written to the shared checkpoint folder.

    Later jobs over the same input files (same paths, sizes and modification times) read the written clean
    table and reports instead of cleaning again; reading the written table also cuts the lineage.
    """
    folder = _materialized_dir(spark, data_dir, downsample)
    if _is_complete(spark, folder):
        return _read_materialized(spark, folder)
    result = clean_flows(read_table(spark, data_dir, "flow_records"), downsample=downsample, checkpoint=False)
    result.table.write.mode("overwrite").parquet(os.path.join(folder, "table"))
    for name in REPORTS:
        getattr(result, name).write.mode("overwrite").parquet(os.path.join(folder, name))
    spark.createDataFrame([(result.constant_columns, result.dropped_class)], META).coalesce(1).write.mode("overwrite").json(os.path.join(folder, "meta"))
    return _read_materialized(spark, folder)


def clean_flow_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns after each step of the clean job on flow_records."""
    return clean_table(spark, data_dir).steps


def clean_flow_dataset_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns after each step of the large-capture variant of the clean job."""
    return clean_table(spark, data_dir, downsample=True).steps


def cleaning_removed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column the clean job drops, with step, reason and detail."""
    return clean_table(spark, data_dir).removed_columns


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean job's label dictionary with row counts."""
    return clean_table(spark, data_dir).label_mapping


def null_handling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete and incomplete rows before imputation; imputed and removed rows after."""
    return clean_table(spark, data_dir).null_summary


def class_distribution_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label after every step of the clean job."""
    return clean_table(spark, data_dir).class_distribution


def _deduplicated(spark, data_dir):
    flows = read_table(spark, data_dir, "flow_records")
    provenance = [c for c in cleaning.PROVENANCE if c in flows.columns and c != "row_id"]
    df = cleaning.normalize_columns(flows.drop(*provenance), keep=("row_id",))
    df, _ = cleaning.drop_columns(df, list(IDENTIFIER_COLUMNS))
    feats = [c for c in df.columns if c not in ("row_id", LABEL)]
    df = cleaning.nullify_invalid(df, feats + [LABEL])
    return cleaning.deduplicate(df, feats + [LABEL]), feats


def impute_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the class-median imputation does to each incomplete deduplicated row."""
    df, feats = _deduplicated(spark, data_dir)
    return cleaning.impute_by_class(df, LABEL, feats).report


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of each feature after imputation, and whether it is dropped."""
    df, feats = _deduplicated(spark, data_dir)
    imputed = cleaning.impute_by_class(df, LABEL, feats).table
    counts = cleaning.distinct_counts(imputed, feats)
    names = spark.createDataFrame([(c,) for c in feats], "column string")
    return (names.join(counts, "column", "left")
            .select("column", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"))
            .withColumn("dropped", F.col("distinct_values") <= 1))


def feature_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of features at the pruning step of the clean job."""
    return clean_table(spark, data_dir).correlation


def factorize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of every value of the text features, in order of first appearance."""
    return clean_table(spark, data_dir).string_codes
