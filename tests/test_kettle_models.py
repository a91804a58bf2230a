"""Every kettle model job returns figures that agree with each other."""

from __future__ import annotations

import pytest

from tests.helpers import data_dir
from voltframe.plans import detector, features, kettle_models

JOBS = (
    "kettle_logistic_fixed", "kettle_logistic_f1_tune", "kettle_logistic_recall_rule", "kettle_logistic_rolling",
    "kettle_logistic_rich", "kettle_mlp_recall", "kettle_mlp_early_stop",
    "kettle_mlp_deltas", "kettle_mlp_diagnostics",
)


@pytest.mark.parametrize("job", JOBS)
def test_metrics_follow_from_the_counts(spark, job):
    # The smallest tables have no supply with both classes to train on, which logistic fits need.
    folder = data_dir("sf0.01" if "logistic" in job else "sf0.001")
    rows = [r.asDict() for r in getattr(kettle_models, job)(spark, folder).collect()]
    assert rows
    for r in rows:
        tn, fp, fn, tp = (r[c] for c in ("tn", "fp", "fn", "tp"))
        assert r["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0)
        assert r["recall"] == pytest.approx(tp / (tp + fn) if tp + fn else 0)
        assert r["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0)
        assert r.get("n_test", tn + fp + fn + tp) == tn + fp + fn + tp
        assert r.get("auc") is None or 0 <= r["auc"] <= 1
        assert not r.get("met") or r["recall"] >= 0.8


def test_lagged_fits_have_a_coefficient_for_each_value(spark):
    rows = kettle_models.kettle_linear_lags_fit(spark, data_dir("sf0.001")).collect()
    assert rows and all(len(r["coefficients"]) == 6 and r["r2"] <= 1 for r in rows)


def test_binned_figures_are_near_the_exact_ones(spark):
    base = data_dir("sf0.001")
    exact = {r["appliance"]: r for r in detector.roc_auc(spark, base).where("site_meter_id is null").collect()}
    for r in detector.approx_pooled_auc(spark, base).collect():
        assert (r["positives"], r["negatives"]) == (exact[r["appliance"]]["positives"], exact[r["appliance"]]["negatives"])
        assert r["auc"] == exact[r["appliance"]]["auc"] or abs(r["auc"] - exact[r["appliance"]]["auc"]) <= 0.002
    assert features.approx_quantile_scale(spark, base).count() == features.quantile_scale(spark, base).count()
