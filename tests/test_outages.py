"""Outages of meters and of their whole supply."""

from __future__ import annotations

import datetime as dt
import os

from tests.helpers import data_dir
from voltframe.plans import usage
from voltframe.sources.tables import METERS_SCHEMA, READINGS_SCHEMA

DAY = dt.datetime(2024, 5, 10)


def outages(spark, folder, meters, readings, **kwargs):
    """Meter, supply, first minute, end, length and silent minutes of the supply; times in minutes of the day."""
    rows = [(m, 1, parent, 1, "kettle", 1, 1, 60, DAY, None) for m, parent in meters]
    spark.createDataFrame(rows, METERS_SCHEMA).write.parquet(os.path.join(folder, "meters.parquet"))
    rows = [(m, 1, None if at is None else DAY + dt.timedelta(minutes=at), "5", i, DAY) for i, (m, at) in enumerate(readings)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(os.path.join(folder, "readings.parquet"))
    found = usage.meter_outages(spark, str(folder), **kwargs).collect()
    return sorted((m, site, (start - DAY).seconds // 60, (end - DAY).seconds // 60, n, down) for m, site, start, end, n, down in found)


def test_silence_of_a_supply_is_what_all_its_meters_share(spark, tmp_path):
    meters = [(1, None), (2, 1), (3, 1), (4, None)]
    readings = [(1, 0), (1, 1), (1, 10), (1, 13), (2, 3.5), (2, 4), (2, 20), (3, 7), (3, 30), (4, 5)]
    assert outages(spark, tmp_path, meters, readings) == [
        (1, 1, 2, 10, 8, 5), (2, 1, 5, 20, 15, 12), (3, 1, 8, 30, 22, 19)]


def test_odd_rows_change_no_outage(spark, tmp_path):
    # Meter 2 is listed twice, and meter 9 nowhere.
    meters = [(1, None), (2, 1), (2, 1), (None, 1)]
    readings = [(1, 0), (1, 0.4), (1, 0), (1, 5), (2, 2), (2, 2), (2, 4), (2, 4.9), (9, 1), (9, 1), (9, 8), (None, 3), (1, None),
                (None, None)]
    assert outages(spark, tmp_path, meters, readings, limit=0) == [(1, 1, 1, 5, 4, 2), (2, 1, 3, 4, 1, 1), (9, 9, 2, 8, 6, 6)]


def test_readings_are_read_and_shuffled_once(spark):
    found = usage.meter_outages(spark, data_dir("sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("readings.parquet") == 1
    assert plan.count("Exchange hashpartitioning(meter_id") == 2  # all minutes, then those of starts and stops
