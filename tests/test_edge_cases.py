"""Cases that small or dirty supplies bring about: constant values, single classes, missing columns and stores."""

from __future__ import annotations

import os

import pytest

from tests.helpers import data_dir
from voltframe.operators import metrics as mt
from voltframe.plans import detector
from voltframe.sources.tables import MissingColumnsError


def test_constant_truth_is_told_by_its_values(spark):
    rows = spark.createDataFrame(
        [(k, 1.1, 1.1 if k == 1 else 2.0) for k in (1, 2) for _ in range(7)], "k int, t double, p double"
    )
    assert {r["k"]: r["r2"] for r in mt.regression_metrics(rows, ["k"], "t", "p").collect()} == {1: 1.0, 2: 0.0}


def test_binned_auc_is_null_for_a_single_class(spark):
    rows = spark.createDataFrame(
        [("a", 0.5, 1), ("a", 0.7, 1), ("b", 0.2, 0), ("b", 0.9, 1)], "g string, proba double, label int"
    )
    found = {r["g"]: (r["auc"], r["positives"], r["negatives"]) for r in mt.binned_roc_auc(rows, ["g"]).collect()}
    assert found == {"a": (None, 2, 0), "b": (1.0, 1, 1)}


def test_missing_columns_are_an_error(spark, tmp_path):
    base = data_dir("sf0.001")
    for name in ("readings", "meters", "detector_scores"):
        table = spark.read.parquet(f"{base}/{name}.parquet").drop("proba")
        table.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    with pytest.raises(MissingColumnsError, match="proba"):
        detector.prediction_input_check(spark, str(tmp_path))


def test_one_current_score_table_for_each_input(spark):
    base = data_dir("sf0.001")
    first, again = (detector.latest_detector_scores(spark, base) for _ in range(2))
    assert first.inputFiles() and os.path.dirname(first.inputFiles()[0]) == os.path.dirname(again.inputFiles()[0])
