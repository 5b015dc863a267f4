"""Operators on small hand-built rows, including odd ones, against worked results and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowforge.functions.draws import uniform_draw
from flowforge.functions.ranking import rank_by_draw, top_n_per_group
from flowforge.operators import (analytics, cleaning, encoding, metrics, neighbors, pca,
                                 scaling, splitting)
from flowforge.sources.capture_csv import header_names, ingest_lines


def test_ingest_aligns_by_name_pads_short_and_quarantines_long(spark):
    lines = spark.createDataFrame([
        ("a.csv", 1, " Alpha ,Flow Bytes/s,Label"), ("a.csv", 2, "1,2.5,X"), ("a.csv", 3, "3"),
        ("a.csv", 4, "4,5,Y,extra"), ("a.csv", 5, " Alpha ,Flow Bytes/s,Label"), ("a.csv", 6, ",NaN, "),
        ("b.csv", 1, "Label,Flow Bytes/s,Alpha"), ("b.csv", 2, "Z,Infinity,10"),
    ], "file_name string, line_no bigint, line string")
    out = ingest_lines(lines)
    rows = {(r["file_name"], r["line_no"]): r for r in out.table.collect()}
    assert out.table.columns == ["file_name", "line_no", "ALPHA", "FLOW_BYTES_S", "LABEL"]
    assert (rows[("a.csv", 2)]["ALPHA"], rows[("a.csv", 2)]["FLOW_BYTES_S"], rows[("a.csv", 2)]["LABEL"]) == (1, 2.5, "X")
    assert (rows[("a.csv", 3)]["ALPHA"], rows[("a.csv", 3)]["FLOW_BYTES_S"]) == (3, None)
    assert ("a.csv", 5) not in rows and ("a.csv", 4) not in rows
    assert rows[("a.csv", 6)]["ALPHA"] is None and rows[("a.csv", 6)]["FLOW_BYTES_S"] is None
    assert rows[("a.csv", 6)]["LABEL"] == " "
    assert rows[("b.csv", 2)]["ALPHA"] == 10 and rows[("b.csv", 2)]["FLOW_BYTES_S"] == math.inf
    assert [(r["file_name"], r["line_no"]) for r in out.quarantined.collect()] == [("a.csv", 4)]
    names = {r["raw_name"]: r for r in header_names(lines).collect()}
    assert names[" Alpha "]["normalized_name"] == "ALPHA" and names[" Alpha "]["collision"]
    texts = {(r["file_name"], r["line_no"]): r for r in ingest_lines(lines, all_text=True).table.collect()}
    assert (texts[("a.csv", 6)]["ALPHA"], texts[("a.csv", 6)]["FLOW_BYTES_S"]) == (None, "NaN")
    with pytest.raises(ValueError):
        ingest_lines(lines.filter(F.lit(False)))


def test_impute_by_class_threshold(spark):
    df = spark.createDataFrame([(1, 1.0, "c"), (2, 2.0, "c"), (3, None, "c"), (4, None, None)],
                               "row_id bigint, x double, LABEL string")
    filled = cleaning.impute_by_class(df, "LABEL", ["x"], min_complete=3)
    got = {r["row_id"]: r["x"] for r in filled.table.collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 1.5}
    report = {r["row_id"]: (r["action"], r["filled"]) for r in filled.report.collect()}
    assert report == {3: ("imputed", 1), 4: ("dropped", 0)}
    dropped = cleaning.impute_by_class(df, "LABEL", ["x"], min_complete=2)
    assert sorted(r["row_id"] for r in dropped.table.collect()) == [1, 2]


def test_imputed_rows_keep_large_integers(spark):
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(1, big, 1.0, "c"), (2, big, None, "c")], "row_id bigint, n bigint, x double, LABEL string")
    filled = cleaning.impute_by_class(df, "LABEL", ["n", "x"])
    assert {r["row_id"]: (r["n"], r["x"]) for r in filled.table.collect()} == {1: (big, 1.0), 2: (big, 1.0)}


def test_correlation_pruning_keeps_first_column(spark):
    df = spark.createDataFrame([(4.0, 1.0, 4.0), (-4.0, -1.0, -4.0), (1.0, 0.0, -1.0), (-1.0, 0.0, 1.0)], "a double, b double, c double")
    pairs = cleaning.correlation_pairs(df, ["a", "b", "c"]).collect()
    r = {(p["left_column"], p["right_column"]): p["abs_corr"] for p in pairs}
    assert round(r[("a", "b")], 3) == 0.970 and round(r[("b", "c")], 3) == 0.970 and round(r[("a", "c")], 3) == 0.882
    assert set(cleaning.correlated_to_drop([tuple(p) for p in pairs], ["a", "b", "c"])) == {"b", "c"}
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "k double, v double")
    assert cleaning.correlation_pairs(const, ["k", "v"]).first()["abs_corr"] is None


def test_factorize_in_first_appearance_order(spark):
    df = spark.createDataFrame([(1, "udp"), (2, "tcp"), (3, None), (4, "tcp")], "row_id bigint, P string")
    codes = cleaning.factorize_codes(df, ["P"])
    coded = cleaning.apply_codes(df, codes, ["P"])
    assert [r["P"] for r in coded.orderBy("row_id").collect()] == [0, 1, -1, 1]


def test_label_codes_pin_and_ties(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "Benign"), (4, "a"), (5, "b"), (6, "c")], "row_id bigint, L string")
    codes = {r["original_label"]: r["encoded_label"] for r in cleaning.label_codes(df, "L").collect()}
    assert codes == {"Benign": 0, "b": 1, "a": 2, "c": 3}
    unpinned = {r["original_label"]: r["encoded_label"] for r in cleaning.label_codes(df, "L", pinned=None).collect()}
    assert unpinned["b"] == 0 and unpinned["Benign"] in (2, 3)


def test_parse_share_threshold(spark):
    rows = [(str(i),) for i in range(99)] + [("x",)]
    rows2 = [(str(i),) for i in range(199)] + [("x",)]
    p1 = encoding.bounded_encoding_plan(encoding.parse_profile(spark.createDataFrame(rows, "c string"), ["c"])).first()
    p2 = encoding.bounded_encoding_plan(encoding.parse_profile(spark.createDataFrame(rows2, "c string"), ["c"])).first()
    assert p1["action"] == "skipped" and p2["action"] == "converted"


def test_stratified_split_quotas(spark):
    rows = [(i, 0) for i in range(2)] + [(10 + i, 1) for i in range(5)] + [(20 + i, 2) for i in range(7)]
    df = spark.createDataFrame(rows, "row_id bigint, LABEL int")
    out = splitting.stratified_split(df, "LABEL", 0.5, 42)
    tests = {r["LABEL"]: r["count"] for r in out.filter("partition = 'test'").groupBy("LABEL").count().collect()}
    assert tests == {0: 1, 1: 2, 2: 4}
    with pytest.raises(ValueError):
        splitting.stratified_split(df.union(spark.createDataFrame([(99, 5)], df.schema)), "LABEL", 0.5)
    with pytest.raises(ValueError):
        splitting.stratified_split(df, "LABEL", 1.0)


def test_kfold_sizes_and_seed(spark):
    rows = [(i, i % 3 if i < 90 else 3) for i in range(103)]
    df = spark.createDataFrame(rows, "row_id bigint, LABEL int")
    a = splitting.stratified_kfold(df, "LABEL", 5, 42, rows_per_bucket=7)
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 103
    for lab in range(4):
        per = [r["count"] for r in a.filter(F.col("LABEL") == lab).groupBy("fold").count().collect()]
        n = sum(1 for _, l in rows if l == lab)
        assert sum(per) == n and (max(per) - min(per) <= 1) and (len(per) == min(5, n))
    b = splitting.stratified_kfold(df.repartition(5), "LABEL", 5, 42)
    c = splitting.stratified_kfold(df, "LABEL", 5, 7)
    fa = {r["row_id"]: r["fold"] for r in a.collect()}
    assert fa == {r["row_id"]: r["fold"] for r in b.collect()}
    assert fa != {r["row_id"]: r["fold"] for r in c.collect()}


def test_proportional_quotas_law():
    sizes = [(0, 763), (1, 119), (2, 60), (3, 20), (4, 1)]
    q = splitting.proportional_quotas(sizes, 0.2)
    total = sum(n for _, n in sizes)
    t = math.ceil(total * 0.2)
    assert sum(q.values()) == t
    assert all(abs(q[k] - n * t / total) < 1 for k, n in sizes)


def test_bucketed_rank_equals_plain_window(spark):
    df = spark.createDataFrame([(i, i % 3 if i % 7 else 0) for i in range(500)], "row_id bigint, g int") \
        .withColumn("u", uniform_draw(3, "t", F.col("row_id")))
    fast = rank_by_draw(df, ["g"], "u", "row_id", buckets=13, rank_col="r")
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("u", "row_id")))
    assert sorted(map(tuple, fast.select("row_id", "r").collect())) == sorted(map(tuple, plain.select("row_id", "r").collect()))
    top = top_n_per_group(df, ["g"], [F.col("u").asc(), F.col("row_id").asc()], 10, "row_id", salts=4)
    expect = plain.filter("r <= 10").select("row_id").collect()
    assert sorted(r[0] for r in top.select("row_id").collect()) == sorted(r[0] for r in expect)


def _points(spark, rows):
    return spark.createDataFrame([(i, lab, [float(x)]) for i, (lab, x) in enumerate(rows)],
                                 "row_id bigint, LABEL int, features array<double>")


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
@pytest.mark.parametrize("limit", [neighbors.REGION_ROWS, 16])
def test_knn_join_matches_brute_force(spark, metric, limit):
    rng = np.random.default_rng(5)
    train = rng.integers(0, 4, size=(300, 3)).astype(float)
    query = np.vstack([rng.integers(0, 4, size=(40, 3)).astype(float), train[:5]])
    tdf = spark.createDataFrame([(int(i) * 2 + 1, int(i % 4), train[i].tolist()) for i in range(len(train))],
                                "train_id bigint, label int, features array<double>")
    qdf = spark.createDataFrame([(int(i) * 2 + 1, query[i].tolist()) for i in range(len(query))],
                                "query_id bigint, features array<double>")
    got = neighbors.knn_join(qdf, tdf, 7, metric, region_rows=limit, block_rows=64, small_rows=0 if limit < 300 else 300).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["train_id"], r["distance"]))
    for i in range(len(query)):
        diff = np.abs(query[i] - train)
        d = diff.sum(1) if metric == "manhattan" else np.sqrt((diff ** 2).sum(1))
        expect = sorted(((d[j], 2 * j + 1) for j in range(len(train))))[:7]
        mine = sorted(by_q[2 * i + 1])
        assert [t for _, t, _ in mine] == [t for _, t in expect]
        assert all(abs(a[2] - b[0]) < 1e-12 for a, b in zip(mine, expect))


@pytest.mark.parametrize("metric,p", [("euclidean", 2.0), ("manhattan", 1.0), ("minkowski", 3.0)])
@pytest.mark.parametrize("exclude_self,farthest", [(False, False), (True, False), (False, True)])
def test_nearest_rows_match_brute_force(metric, p, exclude_self, farthest, monkeypatch):
    # clustered rows on an integer grid: many exact ties and repeated rows, enough rows to use groups
    rng = np.random.default_rng(11)
    centres = rng.integers(0, 20, size=(25, 5)).astype(float)
    train = centres[rng.integers(0, 25, 9000)] + rng.integers(-1, 2, size=(9000, 5))
    tids = rng.permutation(9000).astype(np.int64) * 3
    query = np.vstack([train[:40], centres[rng.integers(0, 25, 40)] + rng.normal(0, 1.5, (40, 5))])
    qids = np.concatenate([tids[:40], np.arange(40) * 3 + 1]).astype(np.int64)
    monkeypatch.setattr(neighbors, "TILE_CELLS", 30 * len(train))  # queries are searched in several tiles
    got = {}
    for a, b, d in zip(*neighbors.nearest_rows(query, qids, train, tids, 4, metric, p, exclude_self, farthest)):
        got.setdefault(qids[a], []).append((tids[b], d))
    for i in range(len(query)):
        d = neighbors.exact_distances(query[i], train, metric, p)
        order = sorted((-d[j] if farthest else d[j], tids[j]) for j in range(len(train))
                       if not (exclude_self and tids[j] == qids[i]))[:4]
        assert [c for c, _ in got[qids[i]]] == [t for _, t in order]
        assert all(abs(x - abs(y)) < 1e-12 for (_, x), (y, _) in zip(got[qids[i]], order))


def test_grouped_join_searches_every_group_on_its_own(spark):
    rng = np.random.default_rng(31)
    rows = [(g, i, i % 3, (rng.normal(size=3) * (g + 1)).tolist()) for g in range(3) for i in range(200 * g + 2)]
    tdf = spark.createDataFrame(rows, "part int, train_id bigint, label int, features array<double>")
    qdf = tdf.select("part", F.col("train_id").alias("query_id"), "features")
    got = {}
    for r in neighbors.knn_join(qdf, tdf, 4, group="part", exclude_self=True, region_rows=40, small_rows=0).collect():
        got.setdefault((r["part"], r["query_id"]), []).append((r["rank"], r["train_id"], r["train_label"]))
    for g, i, _, x in rows:
        others = sorted((float(np.linalg.norm(np.subtract(x, y))), j, lab) for h, j, lab, y in rows if h == g and j != i)
        assert sorted(got[g, i]) == [(r, j, lab) for r, (_, j, lab) in enumerate(others[:4], 1)]


def test_queries_reach_only_the_regions_they_touch():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(4000, 3))
    cuts = neighbors.fit_cuts(rows[::10], 5)
    home = neighbors.regions_reached(cuts, rows)[1]
    assert np.bincount(home, minlength=32).max() < 400
    near = neighbors.regions_reached(cuts, rows[:50], np.full(50, 0.2))
    for i in range(50):
        touched = set(home[np.linalg.norm(rows - rows[i], axis=1) <= 0.2])
        assert touched <= set(near[1][near[0] == i])
    assert len(near[0]) < 50 * 32 / 4


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_routed_knn_join_with_hot_spot(spark, metric):
    # a third of the training rows are copies of one point, so one cluster is far larger than a block
    rng = np.random.default_rng(23)
    spread = rng.integers(0, 30, size=(1200, 4)).astype(float)
    train = np.vstack([spread, np.tile([[5.0, 5.0, 5.0, 5.0]], (600, 1))])
    ids = np.arange(len(train)) * 2 + 1
    tdf = spark.createDataFrame([(int(ids[i]), int(i % 3), train[i].tolist()) for i in range(len(train))],
                                "train_id bigint, label int, features array<double>")
    qdf = tdf.select(F.col("train_id").alias("query_id"), "features")
    got = neighbors.knn_join(qdf, tdf, 3, metric, exclude_self=True, region_rows=100, block_rows=100, small_rows=0).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["train_id"]))
    assert len(by_q) == len(train)
    for i in range(0, len(train), 7):
        d = neighbors.exact_distances(train[i], train, metric, 2.0)
        expect = [t for _, t in sorted((d[j], ids[j]) for j in range(len(train)) if j != i)[:3]]
        assert [t for _, t in sorted(by_q[ids[i]])] == expect


def test_knn_vote_example(spark):
    nb = spark.createDataFrame([(1, 1, 10, 0, 1.0), (1, 2, 11, 1, 2.0), (1, 3, 12, 1, 3.0),
                                (0, 1, 10, 0, 0.0), (0, 2, 11, 1, 3.0), (0, 3, 12, 1, 4.0)],
                               "query_id long, rank int, train_id long, train_label int, distance double")
    pred = {r["query_id"]: (r["predicted_label"], r["probability"]) for r in neighbors.knn_predict(neighbors.knn_votes(nb, 3)).collect()}
    assert pred[1][0] == 0 and abs(pred[1][1] - 6 / 11) < 1e-12 and pred[0] == (0, 1.0)
    uni = {r["query_id"]: r["predicted_label"] for r in neighbors.knn_predict(neighbors.knn_votes(nb, 3, "uniform")).collect()}
    assert uni[1] == 1
    shares = neighbors.knn_class_shares(neighbors.knn_votes(nb, 3), [0, 1, 2]).filter("query_id = 0").collect()
    assert sorted((r["class"], r["probability"]) for r in shares) == [(0, 1.0), (1, 0.0), (2, 0.0)]


def test_scalers_examples(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0.0), (3.0, 2.0, 0.0), (3.0, 3.0, 0.0), (1.0, 10.0, 0.0), (2.0, 2.5, 0.0),
                                (2.0, 2.5, 9.0)], "a double, b double, c double")
    st = scaling.fit_standard(df.limit(2).filter(F.col("a").isin(1.0, 3.0)), ["a"])
    assert [round(r[0], 12) for r in st.transform(spark.createDataFrame([(1.0,), (3.0,)], "a double")).collect()] == [-1.0, 1.0]
    rb = scaling.fit_robust(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "b double"), ["b"])
    assert rb.center == [2.5] and rb.scale == [3.0]
    flag = scaling.fit_robust(spark.createDataFrame([(0.0,)] * 5 + [(9.0,)], "c double"), ["c"])
    assert flag.center == [0.0] and flag.scale == [1.0]


def test_pca_matches_numpy_and_is_orthonormal(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    fit = pca.fit_pca(df, ["a", "b", "c", "d"])
    cov = np.cov(x, rowvar=False, bias=True)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(fit.eigenvalues, vals, rtol=1e-9)
    assert np.allclose(fit.components @ fit.components.T, np.eye(4), atol=1e-9)
    assert all(c[np.argmax(np.abs(c))] > 0 for c in fit.components)
    proj = np.array([r["pcs"] for r in fit.project(df, 4, keep=[], source=None).collect()])
    assert np.allclose(proj.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(proj.var(axis=0), vals, rtol=1e-9)


def test_metrics_worked_example(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 0)], "true_label int, predicted_label int") \
        .withColumn("g", F.lit(1))
    universe = spark.createDataFrame([(1, i) for i in range(4)], "g int, label int")
    m = metrics.classification_summary(pred, ["g"], universe).first()
    assert abs(m["accuracy"] - 2 / 3) < 1e-12 and abs(m["precision_macro"] - 1 / 3) < 1e-12
    assert abs(m["recall_macro"] - 5 / 12) < 1e-12 and abs(m["f1_macro"] - 11 / 30) < 1e-12
    assert abs(m["fpr_macro"] - 7 / 48) < 1e-12 and abs(m["fnr_macro"] - 1 / 3) < 1e-12
    assert abs(m["mcc"] - 0.452267) < 1e-6


def test_auc_worked_example(spark):
    rows = spark.createDataFrame([(1, 0, 1), (1, 1, 1), (1, 2, 0), (1, 3, 0)], "g int, holdout_index long, true_label int")
    probs = spark.createDataFrame([(1, 0, 1, 0.9), (1, 1, 1, 0.5), (1, 2, 1, 0.5), (1, 3, 1, 0.1),
                                   (1, 0, 0, 0.1), (1, 1, 0, 0.5), (1, 2, 0, 0.5), (1, 3, 0, 0.9)],
                                  "g int, holdout_index long, class int, probability double")
    out = metrics.roc_auc_weighted(probs, rows, ["g"]).first()
    assert out["classes"] == 2 and abs(out["roc_auc"] - 0.875) < 1e-12


def test_marginal_gain_example(spark):
    sweep = spark.createDataFrame([("d", n, m, t) for n, m, t in [(1, 0.5, 1.0), (2, 0.7, 2.0), (3, 0.8, 4.0), (4, 0.9, 4.0)]],
                                  "dataset string, n bigint, f1_macro_mean double, fit_time double")
    out = analytics.marginal_gain(sweep, metrics=["f1_macro_mean"], times=["fit_time"]).orderBy("n").collect()
    gains = [None if r["gain"] is None else round(r["gain"], 12) for r in out]
    assert gains == [None, 0.2, 0.05, None]
    assert [r["gain_normalized"] for r in out] == [None, 1.0, 0.0, None]


def test_restart_chains_and_cycle(spark):
    runs = spark.createDataFrame([(1, None, "stopped", 1), (2, 1, "stopped", 2), (3, 2, "finished", 3), (4, 99, "failed", 4)],
                                 "run_id bigint, restarted_from bigint, status string, t int") \
        .withColumn("started_at", F.timestamp_seconds("t"))
    got = {r["run_id"]: (r["root_run_id"], r["depth"], r["chain_status"]) for r in analytics.resolve_restart_chains(runs).collect()}
    assert got == {1: (1, 0, "finished"), 2: (1, 1, "finished"), 3: (1, 2, "finished"), 4: (4, 0, "failed")}
    cyc = spark.createDataFrame([(1, 2, "stopped", 1), (2, 1, "stopped", 2)], "run_id bigint, restarted_from bigint, status string, t int") \
        .withColumn("started_at", F.timestamp_seconds("t"))
    with pytest.raises(ValueError):
        analytics.resolve_restart_chains(cyc).collect()
