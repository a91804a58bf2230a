"""Evaluation of predictions against hand-worked cases, and prediction files made elsewhere."""

from __future__ import annotations

import datetime as dt
import functools
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from voltframe.operators import align
from voltframe.plans import detector, evaluation
from voltframe.plans.usage import local_time
from voltframe.session import run_dir

START = dt.datetime(2024, 5, 10)


def test_cleaned_decisions_are_counted_against_truth(spark):
    minutes = [START + dt.timedelta(minutes=i) for i in range(6)]
    decisions, watts = [1, 0, 1, 1, 0, 0], [0.0, 0.0, 2000.0, 2000.0, 2000.0, None]
    predictions = spark.createDataFrame([(s, t, "kettle", p / 2 + 0.2, p) for s in (1, 2) for t, p in zip(minutes, decisions)],
                                        "site_meter_id long, ts timestamp, appliance string, proba double, pred_on int")
    multi = spark.createDataFrame([(s, t, w, None, None, None) for s in (1, 2) for t, w in zip(minutes, watts)],
                                  "site_meter_id long, ts timestamp, kettle_w double, microwave_w double, fridge_freezer_w double, toaster_w double")
    present = spark.createDataFrame([(1, "kettle")], "site_meter_id long, appliance string")
    row = evaluation.evaluate_predictions(predictions, multi, present, run_dir(spark, "evaluation")).first()
    # The lone ON minute at the start is cleaned away; supply 2 has no kettle meter.
    assert (row["n_rows"], row["positives"], row["tn"], row["fp"], row["fn"], row["tp"]) == (6, 3, 3, 0, 1, 2)
    assert row["auc"] == pytest.approx((2 * 2.5 + 1) / 9)


def test_readings_are_aligned_once_for_training_scoring_and_truth(spark, monkeypatch):
    aligned, multi_table, train = [], align.multi_table, evaluation.train_multilabel_mlp
    monkeypatch.setattr(align, "multi_table", lambda *args, **kwargs: aligned.append(1) or multi_table(*args, **kwargs))
    monkeypatch.setattr(evaluation, "train_multilabel_mlp", functools.partial(train, max_passes=5))
    rows = evaluation.model_prediction_evaluation(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["n_rows"] == r["tn"] + r["fp"] + r["fn"] + r["tp"] > 0 for r in rows)
    assert len(aligned) == 1


def test_strict_evaluation_stops_at_unfit_supplies(spark):
    base = data_dir("sf0.001")
    unfit = [r["site_meter_id"] for r in detector.prediction_input_check(spark, base).where("not ok").collect()]
    assert unfit
    with pytest.raises(detector.UnfitInputError) as error:
        detector.detector_evaluation(spark, base, strict=True)
    assert all(f"supply {supply} has no shared" in str(error.value) for supply in unfit)


def test_wide_files_of_either_spelling(spark, tmp_path):
    path = os.path.join(tmp_path, "made_elsewhere.csv")
    with open(path, "w") as file:
        file.write("when,site_meter_id,fridge freezer_on,fridge_freezer_on,toaster_on,toaster_proba,mains_w\n"
                   "2024-05-10T00:00:00.000001Z,7,0,1,,0.5,9\n2024-05-10 02:00:00+02:00,7,0,0,1,,9\nsoon,7,1,1,1,1,9\n")
    found = {
        (r["ts"], r["appliance"], r["proba"], r["pred_on"])
        for r in evaluation.read_wide_predictions(spark, path).collect()
    }
    first = START + dt.timedelta(microseconds=1)
    assert found == {
        (first, "fridge freezer", None, 1), (START, "fridge freezer", None, 0), (START, "toaster", None, 1)
    }
    with open(path, "w") as file:
        file.write("ts,site_meter_id,mains_w\n2024-05-10,7,1\n")
    with pytest.raises(evaluation.NoDecisionsError):
        evaluation.read_wide_predictions(spark, path)


def test_local_time_follows_the_clock_and_falls_back_to_utc(spark):
    rows = [(dt.datetime(2024, 3, 31, 0, 30), z) for z in ("Europe/Paris", "Nowhere/Land", None, "")]
    rows.append((dt.datetime(2024, 3, 31, 1, 30), "Europe/Paris"))
    table = spark.createDataFrame(rows, "ts timestamp, zone string")
    assert [r[0] for r in table.select(F.hour(local_time(F.col("ts"), F.col("zone")))).collect()] == [1, 0, 0, 0, 3]
