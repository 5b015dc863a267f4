"""Run reports against their reference SQL on the stored result tables, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from flowforge.plans import run_reports as R
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (R.label_universe, R.LABEL_UNIVERSE_SQL),
    (R.confusion_matrix, R.CONFUSION_MATRIX_SQL),
    (R.confusion_normalized, R.CONFUSION_NORMALIZED_SQL),
    (R.per_class_metrics, R.PER_CLASS_METRICS_SQL),
    (R.classification_metrics, R.CLASSIFICATION_METRICS_SQL),
    (R.missed_attacks, R.MISSED_ATTACKS_SQL),
    (R.holdout_prediction_detail, R.HOLDOUT_PREDICTION_DETAIL_SQL),
    (R.roc_auc_weighted, R.ROC_AUC_WEIGHTED_SQL),
    (R.text_exact_match, R.TEXT_EXACT_MATCH_SQL),
    (R.upsert_fold_scores, R.UPSERT_FOLD_SCORES_SQL),
    (R.cv_summary, R.CV_SUMMARY_SQL),
    (R.rank_configs, R.RANK_CONFIGS_SQL),
    (R.best_config, R.BEST_CONFIG_SQL),
    (R.cv_publication_table, R.CV_PUBLICATION_TABLE_SQL),
    (R.sweep_summary_by_size, R.SWEEP_SUMMARY_BY_SIZE_SQL),
    (R.marginal_gain, R.MARGINAL_GAIN_SQL),
    (R.pca_impact, R.PCA_IMPACT_SQL),
    (R.sweep_fold_table, R.SWEEP_FOLD_TABLE_SQL),
    (R.holdout_table, R.HOLDOUT_TABLE_SQL),
    (R.build_comparison_tables, R.BUILD_COMPARISON_TABLES_SQL),
    (R.restart_pending_folds, R.RESTART_PENDING_FOLDS_SQL),
    (R.resolve_restart_chains, R.RESOLVE_RESTART_CHAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, duck, scale, job, sql):
    folder = scale_dir(scale)
    result = job(spark, folder)
    con = duck(folder)
    ref = con.sql(sql)
    assert [c.lower() for c in ref.columns] == [c.lower() for c in result.columns]
    assert_same_rows(result.collect(), ref.fetchall(), result.columns)


def test_comparison_rows_are_ordered(spark):
    rows = R.build_comparison_tables(spark, scale_dir("sf0.01")).collect()
    keys = [(r["model_family"], r["experiment"], r["run_id"]) for r in rows]
    assert keys == sorted(keys)
