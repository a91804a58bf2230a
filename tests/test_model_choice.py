"""Choosing among fits, and what pooled model jobs store, on hand-worked and small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from voltframe.plans import detector, kettle_models
from voltframe.session import shared_dir

FITS = """site_meter_id long, penalty string, c double, auc double, threshold double, met boolean, precision double,
    recall double, f1 double, tn long"""


def test_best_configuration(spark):
    rows = [
        # Met fits first, by precision, then AUC, F1 and true negatives; then L1 before L2 and small strengths first.
        (1, "l1", 0.1, 0.9, 0.5, False, 1.0, 0.1, 0.9, 9),
        (1, "l1", 0.5, 0.7, 0.5, True, 0.6, 0.8, 0.7, 9),
        (1, "l1", 1.0, None, 0.5, True, 0.6, 0.8, 0.9, 9),
        (1, "l2", 0.1, 0.8, 0.5, True, 0.6, 0.8, 0.7, 9),
        (1, "l2", 0.5, 0.8, 0.5, True, 0.6, 0.8, 0.7, 9),
        # None meets the target: by F1, then precision, then AUC; true negatives don't count.
        (2, "l2", 5.0, 0.6, 0.5, False, 0.5, 0.3, 0.4, 9),
        (2, "l1", 5.0, 0.6, 0.5, False, 0.5, 0.3, 0.4, 1),
        (2, "l1", 2.0, 0.9, 0.5, False, 0.9, 0.2, 0.3, 9),
    ]
    best = kettle_models.best_configuration(spark.createDataFrame(rows, FITS).repartition(5)).collect()
    assert {(r["site_meter_id"], r["penalty"], r["c"]) for r in best} == {(1, "l2", 0.1), (2, "l1", 5.0)}


def test_grid_search_has_one_choice_a_supply(spark):
    rows = kettle_models.kettle_logistic_grid_search(spark, data_dir("sf0.01")).collect()
    assert rows and len({r["site_meter_id"] for r in rows}) == len(rows)
    assert all((r["penalty"], r["c"]) in kettle_models.GRID_CONFIGS and r["met"] == (r["recall"] >= 0.8) for r in rows)


def test_detector_summary_is_written_in_order(spark):
    summary = detector.detector_evaluation(spark, data_dir("sf0.001")).collect()
    folders = spark.read.option("header", True).csv(f"{shared_dir(spark)}/detector_evaluation/*")
    written = [r["appliance"] for r in folders.select("appliance", F.input_file_name().alias("file")).collect()]
    assert len(written) % len(summary) == 0
    assert written[: len(summary)] == sorted(r["appliance"] for r in summary)
