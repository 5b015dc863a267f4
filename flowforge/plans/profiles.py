"""Profiles and row-level tidy jobs over raw flow records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforge.functions.draws import uniform_draw_sql
from flowforge.functions.formatting import format_number
from flowforge.functions.text import IDENTIFIER_COLUMNS, canonical_label, is_blank
from flowforge.operators import cleaning
from flowforge.operators.encoding import one_hot_long
from flowforge.plans.clean_job import clean_table
from flowforge.sources.tables import read_table

# Raw columns that are identifiers or provenance, never part of a flow's feature vector.
NON_FLOW_COLUMNS = ("row_id", "source_file", "line_no", "flow_id", "src_ip", "src_port", "dst_ip", "timestamp")


def _flows(spark, data_dir):
    return read_table(spark, data_dir, "flow_records")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of every raw label value, null included, ordered by label with null last."""
    flows = _flows(spark, data_dir)
    counts = flows.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("proportion", F.col("count") / total).orderBy(F.col("label").asc_nulls_last())


def invalid_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: nulls, NaNs, infinities and blank strings, from one aggregate over the table."""
    flows = _flows(spark, data_dir)
    cols = [f for f in flows.schema.fields if f.name != "row_id"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in cols:
        c = F.col(f.name)
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_text = isinstance(f.dataType, T.StringType)
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 (F.count_if(F.isnan(c)) if is_float else F.lit(0)).alias(f"{f.name}__nans"),
                 (F.count_if(c == float("inf")) if is_float else F.lit(0)).alias(f"{f.name}__pos"),
                 (F.count_if(c == float("-inf")) if is_float else F.lit(0)).alias(f"{f.name}__neg"),
                 (F.count_if(is_blank(c)) if is_text else F.lit(0)).alias(f"{f.name}__blank")]
    wide = flows.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column"),
                                           F.col(f"{f.name}__nulls").cast("bigint").alias("nulls"),
                                           F.col(f"{f.name}__nans").cast("bigint").alias("nans"),
                                           F.col(f"{f.name}__pos").cast("bigint").alias("pos_inf"),
                                           F.col(f"{f.name}__neg").cast("bigint").alias("neg_inf"),
                                           F.col(f"{f.name}__blank").cast("bigint").alias("blanks")) for f in cols]))
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("_s")).select(
        "_s.column", "rows", "_s.nulls", "_s.nans", "_s.pos_inf", "_s.neg_inf", "_s.blanks")


def canonicalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow's label with all spellings of benign rewritten to 'Benign'."""
    return _flows(spark, data_dir).select("row_id", canonical_label(F.col("label")).alias("label"))


def downsample_benign(spark: SparkSession, data_dir: str, fraction: float = 0.20, seed: int = 42) -> DataFrame:
    """An exact, seeded fifth of the benign flows and every other flow, with canonical labels."""
    flows = _flows(spark, data_dir).select("row_id", canonical_label(F.col("label")).alias("label"))
    return cleaning.downsample_class(flows, "label", fraction=fraction, seed=seed)


def _flow_columns(flows):
    return [c for c in flows.columns if c not in NON_FLOW_COLUMNS]


def duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row repeating an earlier one on every non-identifier column, with the kept row and group size."""
    flows = _flows(spark, data_dir)
    return cleaning.duplicate_members(flows, _flow_columns(flows))


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of raw rows without any null, NaN, infinity or blank value."""
    flows = _flows(spark, data_dir)
    cols = [c for c in flows.columns if c not in cleaning.PROVENANCE]
    return cleaning.drop_invalid_rows(flows, cols).select("row_id")


def approx_distinct_flows(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct flow vectors per raw label (about 2% error at 95%)."""
    flows = _flows(spark, data_dir)
    vector = F.struct(*[F.col(c) for c in _flow_columns(flows)])
    return flows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"),
                                      F.approx_count_distinct(vector, rsd).alias("distinct_flows"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles of each numeric column, NaN, infinities and nulls excluded."""
    flows = _flows(spark, data_dir)
    cols = [f.name for f in flows.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in ("row_id", "line_no")]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        valid = F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)
        aggs += [F.count(valid).alias(f"{c}__n"), F.percentile_approx(valid, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = flows.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                                           F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("median"),
                                           F.col(f"{c}__q")[2].alias("q75")) for c in cols]))
    return wide.select(stacked.alias("_s")).select("_s.*")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot flags of each non-label text column of the flows, identifiers dropped."""
    flows = _flows(spark, data_dir)
    df = cleaning.normalize_columns(flows.drop("source_file", "line_no"), keep=("row_id",))
    df, _ = cleaning.drop_columns(df, list(IDENTIFIER_COLUMNS))
    text = [c for c in cleaning.string_columns(df, df.columns) if c != "LABEL"]
    return one_hot_long(df, text)


def rows_to_text(spark: SparkSession, data_dir: str, separator: str = "|") -> DataFrame:
    """Each clean row as source_text (feature values joined by the separator) and its label text."""
    result = clean_table(spark, data_dir)
    table = result.table
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    parts = [format_number(F.col(c), isinstance(types[c], T.IntegralType)) for c in result.features]
    mapping = result.label_mapping.select(F.col("encoded_label").alias("LABEL"),
                                          F.col("original_label").alias("target_text"))
    return (table.select("row_id", F.concat_ws(separator, *parts).alias("source_text"), "LABEL")
            .join(F.broadcast(mapping), "LABEL").select("row_id", "source_text", "target_text"))


# Reference SQL (DuckDB) over flow_records. Column kinds of the raw table, in table order.
FLOW_RECORD_COLUMNS = (
    ("row_id", "int"), ("source_file", "text"), ("line_no", "int"), ("flow_id", "text"), ("src_ip", "text"),
    ("src_port", "int"), ("dst_ip", "text"), ("dst_port", "int"), ("protocol", "text"), ("timestamp", "text"),
    ("flow_duration", "int"), ("total_fwd_packets", "int"), ("total_bwd_packets", "int"),
    ("total_fwd_bytes", "int"), ("total_bwd_bytes", "int"), ("fwd_packet_length_mean", "float"),
    ("bwd_packet_length_mean", "float"), ("flow_bytes_s", "float"), ("flow_packets_s", "float"),
    ("flow_iat_mean", "float"), ("bwd_psh_flags", "int"), ("urg_flag_count", "int"),
    ("subflow_fwd_packets", "int"), ("avg_fwd_segment_size", "float"), ("init_win_bytes_fwd", "int"),
    ("down_up_ratio", "float"), ("label", "text"),
)

_BLANK = r"regexp_matches({c}, '^\s*$')"
_CANONICAL = r"CASE WHEN lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) = 'benign' THEN 'Benign' ELSE label END"

CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS count, count(*) / sum(count(*)) OVER () AS proportion FROM flow_records GROUP BY label
"""

CANONICALIZE_LABEL_SQL = f"SELECT row_id, {_CANONICAL} AS label FROM flow_records"


def _invalid(c: str, kind: str) -> str:
    cond = f"{c} IS NULL"
    if kind == "float":
        cond += f" OR isnan({c}) OR isinf({c})"
    if kind == "text":
        cond += " OR " + _BLANK.format(c=c)
    return f"({cond})"


DROP_INVALID_ROWS_SQL = ("SELECT row_id FROM flow_records WHERE NOT (" + " OR ".join(
    _invalid(c, k) for c, k in FLOW_RECORD_COLUMNS if c not in ("row_id", "source_file", "line_no")) + ")")

DUPLICATE_FLOWS_SQL = ("SELECT row_id, kept_row_id, group_size FROM (SELECT row_id, min(row_id) OVER w AS kept_row_id, "
                       "count(*) OVER w AS group_size FROM flow_records WINDOW w AS (PARTITION BY "
                       + ", ".join(c for c, _ in FLOW_RECORD_COLUMNS if c not in NON_FLOW_COLUMNS)
                       + ")) WHERE row_id <> kept_row_id")

INVALID_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE {c} = 'inf'::DOUBLE) AS pos_inf, "
       f"count(*) FILTER (WHERE {c} = '-inf'::DOUBLE) AS neg_inf, " if k == "float"
       else "0::BIGINT AS nans, 0::BIGINT AS pos_inf, 0::BIGINT AS neg_inf, ")
    + (f"count(*) FILTER (WHERE {_BLANK.format(c=c)}) AS blanks" if k == "text" else "0::BIGINT AS blanks")
    + " FROM flow_records"
    for c, k in FLOW_RECORD_COLUMNS if c != "row_id")

DOWNSAMPLE_BENIGN_SQL = f"""
WITH f AS (SELECT row_id, {_CANONICAL} AS label FROM flow_records),
b AS (SELECT row_id, label, row_number() OVER (ORDER BY {uniform_draw_sql(42, 'downsample', 'row_id')}, row_id) AS rk,
             count(*) OVER () AS n FROM f WHERE label = 'Benign')
SELECT row_id, label FROM f WHERE label IS DISTINCT FROM 'Benign'
UNION ALL SELECT row_id, label FROM b WHERE rk <= greatest(1, round_even(n * 0.2, 0))
"""
