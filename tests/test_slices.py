"""Time slices: hand-worked minutes at their edges, and filters that reach the scan."""

from __future__ import annotations

import datetime as dt

from tests.helpers import data_dir
from voltframe.operators import align
from voltframe.operators.catalog import appliance_catalog
from voltframe.sources.tables import SCHEMAS, read_table

START = dt.datetime(2024, 5, 10)
MINUTE = dt.timedelta(minutes=1)


def _supply(spark, mains, kettle):
    """A supply whose meters report 100 W in the given minutes."""
    meters = spark.createDataFrame([(1, None, "mains", 1), (2, 1, "kettle", 2)],
                                   "meter_id long, parent_meter_id long, device string, catalog_pos int")
    meters = meters.selectExpr("*", "5L building_id", "1 instance")
    rows = [(m, 5, START + i * MINUTE, "100", 10_000 * m + i, START) for m, minutes in ((1, mains), (2, kettle)) for i in minutes]
    return spark.createDataFrame(rows, SCHEMAS["readings"]), appliance_catalog(meters)


def _minutes(table):
    return sorted((r["ts"] - START) // MINUTE for r in table.select("ts").collect())


def test_mains_are_filled_while_a_silent_meter_is_still_alive(spark):
    readings, catalog = _supply(spark, range(11), [2, 100])
    half_hour = 30 / 1440
    # The kettle meter reports again after the slice, so the grid goes on and two more mains minutes are filled.
    assert _minutes(align.multi_table(readings, catalog, length_days=half_hour)) == list(range(13))
    readings, catalog = _supply(spark, range(11), [2])
    assert _minutes(align.multi_table(readings, catalog, length_days=half_hour)) == list(range(11))


def test_only_the_slice_is_kept(spark):
    readings, catalog = _supply(spark, range(60), range(20, 60, 2))
    day = 1 / 1440
    assert _minutes(align.multi_table(readings, catalog, offset_days=10 * day, length_days=25 * day)) == list(range(10, 35))
    assert _minutes(align.pair_table(readings, catalog, offset_days=10 * day, length_days=25 * day)) == list(range(20, 35, 2))
    assert _minutes(align.multi_table(readings, catalog, offset_days=5)) == []
    assert _minutes(align.multi_table(readings.limit(0), catalog)) == []


def test_times_are_filtered_in_the_scan(spark):
    base = data_dir("sf0.001")
    table = align.multi_table(read_table(spark, base, "readings"), appliance_catalog(read_table(spark, base, "meters")),
                              length_days=0.1)
    plan = table._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
