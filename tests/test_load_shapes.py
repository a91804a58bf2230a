import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import data_dir
from voltframe.plans import load_shapes
from voltframe.sources.tables import read_table


def made_up_day(spark, watts_by_hour, meter=1):
    """Readings made up for a test: one a given hour."""
    rows = [(meter, 1, datetime.datetime(2030, 1, 1, h), str(w), h, datetime.datetime(2030, 1, 2))
            for h, w in watts_by_hour.items()]
    return spark.createDataFrame(
        rows, "meter_id long, building_id long, ts timestamp, watts string, seq long, received_at timestamp")


def test_profiles_fill_missing_hours_and_leave_out_days_without_consumption(spark):
    sites = spark.createDataFrame([(i, None) for i in (1, 2, 3)], "site_meter_id long, timezone string")
    some = {h: 10.0 if h < 10 else 30.0 for h in range(20)}
    readings = made_up_day(spark, some).union(made_up_day(spark, dict.fromkeys(range(24), 0), 2))
    readings = readings.union(made_up_day(spark, dict.fromkeys(range(19), 5), 3))
    [row] = load_shapes.daily_profiles(readings, sites).collect()
    assert (row["site_meter_id"], row["hours"]) == (1, 20)
    assert row["profile"] == [0.5] * 10 + [1.5] * 10 + [1.0] * 4
    [alone] = load_shapes.embed_profiles(load_shapes.daily_profiles(readings, sites)).collect()
    assert alone["embedding"] == [0, 0, 0] and alone["distance"] == 0


def test_a_supply_with_more_power_has_the_same_places(spark):
    base = data_dir("sf0.01")
    sites = read_table(spark, base, "meters").where("parent_meter_id is null")
    sites = sites.select(F.col("meter_id").alias("site_meter_id"), F.lit("UTC").alias("timezone"))
    readings = read_table(spark, base, "readings")
    more = readings.withColumn("watts", (F.expr("try_cast(watts as double)") * 4).cast("string"))
    plain = readings.withColumn("watts", F.expr("try_cast(watts as double)").cast("string"))
    found = [
        np.array([r["profile"] for r in load_shapes.daily_profiles(rows, sites).sort("site_meter_id", "day").collect()])
        for rows in (plain, more)
    ]
    np.testing.assert_allclose(*found, atol=1e-12)
