"""Reading stored CSV reports and converting text columns. All files and rows are made up for the tests."""

from __future__ import annotations

import math

import pytest

from flowforge.operators.encoding import coerce_numeric
from flowforge.sources.stored_reports import scan_confusion_matrices, scan_reports


def put(folder, path, text):
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text, encoding="utf-8")


def test_reports_with_different_columns_match_by_name(spark, tmp_path):
    put(tmp_path, "knn/x 1/reports/A__best.csv", 'run_id,score,param_k\n1,0.5,3\n2,,5\n')
    put(tmp_path, "mlp/y/B__best.csv", 'param_layers,score,run_id\n"100,50",0.25,3\n')
    put(tmp_path, "mlp/y/B__other.csv", "run_id\n9\n")
    put(tmp_path, "z/C__best.csv", "model_family,run_id\nown,4\n")
    columns = {"run_id": "bigint", "score": "double", "param_k": "int", "param_layers": "string"}
    rows = sorted(map(tuple, scan_reports(spark, str(tmp_path), "best", columns).collect()), key=lambda r: r[2])
    assert [r[1:] for r in rows] == [("knn", 1, 0.5, 3, None), ("knn", 2, None, 5, None), ("mlp", 3, 0.25, None, "100,50"),
                                     ("own", 4, None, None, None)]
    assert rows[2][0] == "mlp/y/B__best.csv" and rows[0][0] == rows[1][0]
    with pytest.raises(ValueError, match="no missing reports"):
        scan_reports(spark, str(tmp_path), "missing", columns)


def test_confusion_matrices_keep_their_own_classes(spark, tmp_path):
    put(tmp_path, "run7/m__confusion_matrix.csv", "true_label,0,2\n2,1,5\n0,4,0\n")
    put(tmp_path, "deep/er/run12/m__confusion_matrix.csv", ",b,a\na,0,3\n")
    found = {tuple(r)[1:] for r in scan_confusion_matrices(spark, str(tmp_path)).collect()}
    assert found == {(7, "2", "0", 1), (7, "2", "2", 5), (7, "0", "0", 4), (7, "0", "2", 0), (12, "a", "b", 0), (12, "a", "a", 3)}
    put(tmp_path, "run8/m__confusion_matrix.csv", "true_label,0\n0,many\n")
    with pytest.raises(Exception, match="not a number: 'many'"):
        scan_confusion_matrices(spark, str(tmp_path)).collect()


def test_columns_are_converted_above_the_threshold(spark):
    rows = [(i, "1.5e1" if i else " x", str(i) if i > 1 else None, "-Infinity" if i == 7 else " +.5 ") for i in range(200)]
    table = spark.createDataFrame(rows, "id int, once string, twice string, always string")
    found = {(r["id"], r["column"]): r["value"] for r in coerce_numeric(table, ["once", "twice", "always"], ["id"]).collect()}
    assert {c for _, c in found} == {"once", "always"} and len(found) == 400
    assert found[0, "once"] is None and found[1, "once"] == 15.0
    assert found[7, "always"] == -math.inf and found[8, "always"] == 0.5
    assert coerce_numeric(table, ["twice"], ["id"]).count() == 0
