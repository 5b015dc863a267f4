"""Flow profiles, shuffles, downsampling and header normalisation against their reference SQL."""

from __future__ import annotations

import pytest

from flowforge.plans import ingest_job, profiles, split_job
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (profiles.class_distribution, profiles.CLASS_DISTRIBUTION_SQL),
    (profiles.canonicalize_label, profiles.CANONICALIZE_LABEL_SQL),
    (profiles.drop_invalid_rows, profiles.DROP_INVALID_ROWS_SQL),
    (profiles.duplicate_flows, profiles.DUPLICATE_FLOWS_SQL),
    (profiles.invalid_value_profile, profiles.INVALID_VALUE_PROFILE_SQL),
    (profiles.downsample_benign, profiles.DOWNSAMPLE_BENIGN_SQL),
    (split_job.shuffle_rows, split_job.SHUFFLE_ROWS_SQL),
    (ingest_job.normalize_headers, ingest_job.NORMALIZE_HEADERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_reference_sql(spark, duck, scale, job, sql):
    folder = scale_dir(scale)
    result = job(spark, folder)
    ref = duck(folder).sql(sql)
    assert [c.lower() for c in ref.columns] == [c.lower() for c in result.columns]
    assert_same_rows(result.collect(), ref.fetchall(), result.columns)


def test_canonical_label_is_idempotent(spark):
    from pyspark.sql import functions as F
    from flowforge.functions.text import canonical_label
    df = spark.createDataFrame([(" benign ",), ("BENIGN\t",), ("Web Attack � XSS",), (None,), ("benignish",)], "l string")
    once = df.select(canonical_label(F.col("l")).alias("l"))
    twice = once.select(canonical_label(F.col("l")).alias("l"))
    assert [r[0] for r in once.collect()] == ["Benign", "Benign", "Web Attack � XSS", None, "benignish"]
    assert once.collect() == twice.collect()


def test_approx_distinct_within_two_percent(spark, duck):
    folder = scale_dir("sf0.01")
    est = {r["label"]: (r["rows"], r["distinct_flows"]) for r in profiles.approx_distinct_flows(spark, folder).collect()}
    cols = ", ".join(c for c, _ in profiles.FLOW_RECORD_COLUMNS if c not in profiles.NON_FLOW_COLUMNS)
    exact = duck(folder).sql(f"SELECT label, count(*), count(DISTINCT ({cols})) FROM flow_records GROUP BY label").fetchall()
    for label, rows, distinct in exact:
        assert est[label][0] == rows
        assert abs(est[label][1] - distinct) <= max(1, 0.02 * distinct)


def test_approx_quantiles_rank_error(spark):
    import numpy as np
    folder = scale_dir("sf0.01")
    got = {r["column"]: r for r in profiles.approx_feature_quantiles(spark, folder).collect()}
    pdf = spark.read.parquet(f"{folder}/flow_records.parquet").select("flow_duration", "flow_bytes_s").toPandas()
    for col in ("flow_duration", "flow_bytes_s"):
        v = pdf[col].astype(float).to_numpy()
        v = np.sort(v[np.isfinite(v)])
        assert got[col]["count"] == len(v)
        for p, key in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            lo, hi = np.searchsorted(v, got[col][key], "left"), np.searchsorted(v, got[col][key], "right")
            target = p * len(v)
            assert lo - 0.001 * len(v) - 1 <= target <= hi + 0.001 * len(v) + 1
