"""Edge cases of the operators on small hand-built rows.

Each window case also runs with a second supply interleaved and the rows
shuffled, so results cannot depend on row order or leak between supplies.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import device_type
from voltframe.functions.grid import threshold_grid
from voltframe.functions.timeutil import floor_minute, to_utc
from voltframe.functions.watts import coerce_watts
from voltframe.operators import features as ft
from voltframe.operators import metrics as mt
from voltframe.operators import readings as rd
from voltframe.operators import runs as rn
from voltframe.operators import splits as sp
from voltframe.operators import thresholds as th
from voltframe.operators.align import forward_fill

T0 = dt.datetime(2032, 3, 27, 0, 0, 0)


def minute(i, sec=0):
    return T0 + dt.timedelta(minutes=i, seconds=sec)


def series(spark, values, key=1, extra=None, minutes=None):
    """Rows (site_meter_id, ts, x) for one or two interleaved supplies, shuffled."""
    def num(v):
        return None if v is None else float(v)

    rows = [(key, minute(m), num(v)) for m, v in zip(minutes or range(len(values)), values)]
    if extra is not None:
        rows += [(key + 1, minute(m), num(v)) for m, v in enumerate(extra)]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "site_meter_id long, ts timestamp, x double").repartition(3)


def by_supply(df, key=1, col="out"):
    return [r[col] for r in df.where(F.col("site_meter_id") == key).orderBy("ts").collect()]


def close(a, b, tol=1e-4):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) <= tol)
               for x, y in zip(a, b)) and len(a) == len(b)


def test_dedup_parse_and_minute_means(spark):
    # Made-up readings: the junk first value of minute 1 wins over the valid later one.
    raw = [(minute(0, 5), "100", 1), (minute(0, 5), "900", 2), (minute(0, 35), "200", 3),
           (minute(1, 10), "x", 4), (minute(1, 10), "70", 5), (minute(3), "50", 6), (minute(3), "50", 6)]
    df = spark.createDataFrame([(1, 7, ts, w, s, ts) for ts, w, s in raw],
                               "meter_id long, building_id long, ts timestamp, watts string, seq long, "
                               "received_at timestamp")
    out = rd.minute_means(df).orderBy("ts").collect()
    assert [r.watts for r in out] == [150.0, None, None, 50.0]
    assert [r.n_readings for r in out] == [2, 1, 0, 1]


def test_watts_coercion(spark):
    texts = [" 12.5 ", "-3", "1.2.3", "nan", "inf", "", None, "1e5", ".5", "5.", "+7", "ERR", "-"]
    df = spark.createDataFrame([(t,) for t in texts], "w string")
    got = [r[0] for r in df.select(coerce_watts(F.col("w"))).collect()]
    assert got == [12.5, -3.0, None, None, None, None, None, None, 0.5, 5.0, 7.0, None, None]


def test_device_type(spark):
    devices = [" Kettle ", "TOASTER", '{"type": "Fridge Freezer", "room": "kitchen"}', '{"room": "x"}',
               '{"type": 5}', "{bad", "Washing Machine"]
    df = spark.createDataFrame([(d,) for d in devices], "d string")
    got = [r[0] for r in df.select(device_type(F.col("d"))).collect()]
    assert got == ["kettle", "toaster", "fridge freezer", "", "", "{bad", "washing machine"]


def test_utc_parse_and_floor(spark):
    df = spark.createDataFrame([("2013-03-31 02:00:30+01:00",), ("junk",)], "t string")
    got = df.select(floor_minute(to_utc(F.col("t"))).alias("m")).collect()
    assert got[0].m == dt.datetime(2013, 3, 31, 1, 0, 0) and got[1].m is None


def test_forward_fill_limit(spark):
    df = series(spark, [None, 1, None, None, None, 5], extra=[3, None, None, None])
    w = Window.partitionBy("site_meter_id").orderBy("ts")
    out = df.withColumn("out", forward_fill("x", 2, w))
    assert by_supply(out) == [None, 1, 1, 1, None, 5]
    assert by_supply(out, 2) == [3, 3, 3, None]


def test_on_labels(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (10.01,), (None,), (float("nan"),)], "x double")
    got = df.select(ft.on_label(F.col("x"), 10).alias("a"), ft.on_label(F.col("x"), 10, strict=True).alias("b"))
    rows = got.collect()
    assert [r.a for r in rows] == [0, 1, 1, 0, 0] and [r.b for r in rows] == [0, 0, 1, 0, 0]


def test_lag_reaches_across_gaps(spark):
    df = series(spark, [10, 20, 40], minutes=[0, 1, 9], extra=[1, 2, 3])
    w = ft.series_window()
    out = df.withColumn("out", ft.lag_col("x", 1, w))
    assert by_supply(out) == [None, 10, 20]


def test_differences(spark):
    df = series(spark, [10, 20, 40, 70], extra=[5, 5])
    w = ft.series_window()
    assert by_supply(df.withColumn("out", ft.diff_col("x", 0, w))) == [None, 10, 20, 30]
    assert by_supply(df.withColumn("out", ft.diff_col("x", 1, w))) == [None, None, 10, 20]


def test_rolling_mean_and_sample_deviation(spark):
    df = series(spark, [10, 20, 30, 30], extra=[100, 0])
    w = ft.series_window()
    assert close(by_supply(df.withColumn("out", ft.rolling_mean("x", 3, w))), [10, 15, 20, 26.6667])
    assert close(by_supply(df.withColumn("out", ft.rolling_std("x", 3, w))), [0, 7.0711, 10, 5.7735])


def test_short_run_cleaning_and_idempotence(spark):
    states = [1, 0, 1, 1, 0, 0, 1]
    rows = [(1, "kettle", minute(i), 0.5, s) for i, s in enumerate(states)]
    rows += [(2, "kettle", minute(i), 0.5, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "site_meter_id long, appliance string, ts timestamp, proba double, "
                                     "pred_on int").repartition(2)
    once = rn.suppress_short_runs(df, 2)
    assert by_supply(once, col="pred_on_clean") == [0, 0, 1, 1, 0, 0, 0]
    twice = rn.suppress_short_runs(once.select("site_meter_id", "appliance", "ts", "proba",
                                               F.col("pred_on_clean").alias("pred_on")), 2)
    assert by_supply(twice, col="pred_on_clean") == [0, 0, 1, 1, 0, 0, 0]
    runs = rn.state_runs(df)
    assert by_supply(runs, col="run_id") == [1, 2, 3, 3, 4, 4, 5]
    assert by_supply(runs, col="run_len") == [1, 1, 2, 2, 2, 2, 1]


def test_chrono_split(spark):
    df = series(spark, list(range(9)), extra=list(range(5)))
    out = sp.chrono_split(df)
    assert by_supply(out, col="split") == ["train"] * 7 + ["test"] * 2
    assert by_supply(out, 2, col="split") == ["train"] * 4 + ["test"]


@pytest.mark.parametrize("positive,cut", [(7500, 7400), (6100, 8000), (None, 8000)])
def test_adaptive_split(spark, positive, cut):
    df = spark.range(10000).select(F.lit(1).cast("long").alias("site_meter_id"),
                                   F.timestamp_seconds(F.col("id") * 60).alias("ts"),
                                   F.when(F.col("id") == F.lit(positive if positive is not None else -1), 1)
                                   .otherwise(0).alias("on"))
    out = sp.adaptive_split(df, "on", 300).select("cut").distinct().collect()
    assert [r.cut for r in out] == [cut]


def _scores(spark):
    return spark.createDataFrame([(1, "k", 0, 0.1), (1, "k", 0, 0.5), (1, "k", 1, 0.5), (1, "k", 1, 0.9)],
                                 "site_meter_id long, appliance string, label int, proba double")


def test_confusion_metrics_and_auc(spark):
    df = _scores(spark).withColumn("pred_on", F.when(F.col("proba") >= 0.5, 1).otherwise(0))
    m = mt.confusion_metrics(df, ["site_meter_id"]).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (1, 1, 0, 2)
    assert close([m.precision, m.recall, m.f1, m.accuracy], [0.6667, 1.0, 0.8, 0.75])
    assert mt.roc_auc(df, ["site_meter_id"]).first().auc == pytest.approx(0.875)
    assert mt.pooled_roc_auc(df, ["appliance"], buckets=2).first().auc == pytest.approx(0.875)
    one = df.where(F.col("label") == 1)
    assert mt.roc_auc(one, ["site_meter_id"]).first().auc is None
    none = df.withColumn("label", F.lit(0)).withColumn("pred_on", F.lit(0))
    z = mt.confusion_metrics(none, ["site_meter_id"]).first()
    assert (z.precision, z.recall, z.f1) == (0.0, 0.0, 0.0)


def test_auc_variants_agree_on_random_scores(spark):
    rng = random.Random(3)
    rows = [(i % 3, "kettle", int(rng.random() < 0.2), round(rng.random(), 3)) for i in range(4000)]
    df = spark.createDataFrame(rows, "site_meter_id long, appliance string, label int, proba double")
    y = np.array([r[2] for r in rows])
    s = np.array([r[3] for r in rows])
    pos, neg = s[y == 1], s[y == 0]
    brute = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    assert mt.pooled_roc_auc(df, ["appliance"], buckets=16).first().auc == pytest.approx(brute, abs=1e-12)
    assert abs(mt.binned_roc_auc(df, ["appliance"], bins=1000).first().auc - brute) <= 0.002


def test_binned_auc_sends_bounds_to_the_rows(spark):
    """Rows joined by their group alone would put a whole appliance into one task."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = mt.binned_roc_auc(_scores(spark), ["appliance"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_threshold_choice_rules(spark):
    df = _scores(spark)
    sweep = mt.threshold_sweep(df, ["site_meter_id"], [0.2, 0.5, 0.8])
    best = th.best_at_recall(sweep, ["site_meter_id"], 0.8).first()
    assert best.threshold == 0.2 and best.met
    sweep2 = mt.threshold_sweep(df, ["site_meter_id"], [0.6, 0.95])
    best2 = th.best_at_recall(sweep2, ["site_meter_id"], 0.8).first()
    assert best2.threshold == 0.6 and not best2.met


def test_sweep_laws(spark):
    rng = random.Random(5)
    rows = [(1, int(rng.random() < 0.3), rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "site_meter_id long, label int, proba double")
    grid = threshold_grid((0.0001, 0.05, 30), (0.05, 0.5, 46))
    sw = mt.threshold_sweep(df, ["site_meter_id"], grid).orderBy("grid_idx").collect()
    assert all(r.tn + r.fp + r.fn + r.tp == 500 for r in sw)
    recalls = [r.recall for r in sw]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    for r in sw[::7]:
        assert r.tp == sum(1 for _, y, p in rows if y == 1 and p >= grid[r.grid_idx])


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 0.0, 20.0), (1, 10.0, 10.0), (1, 20.0, 0.0)], "site_meter_id long, y double, p double")
    r = mt.regression_metrics(df, ["site_meter_id"], "y", "p").first()
    assert r.r2 == pytest.approx(-3.0) and r.mae == pytest.approx(13.3333, abs=1e-4)


def test_balanced_weights(spark):
    df = series(spark, [0, 0, 0, 1]).withColumn("on", F.col("x").cast("int")).withColumn("split", F.lit("train"))
    out = df.withColumn("out", sp.balanced_weight("on"))
    assert close(by_supply(out), [0.6667, 0.6667, 0.6667, 2.0])


def test_balanced_weights_sort_rows_once(spark):
    df = series(spark, [0, 0, 0, 1]).withColumn("on", F.col("x").cast("int")).withColumn("split", F.lit("train"))
    numbered = sp.chrono_split(df).withColumn("out", sp.balanced_weight("on"))
    plan = numbered._jdf.queryExecution().sparkPlan().toString() + numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_standardize_population_deviation(spark):
    rows = [(1, minute(i), [float(v), 5.0], "train") for i, v in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "site_meter_id long, ts timestamp, features array<double>, split string")
    z = [r.z for r in sp.standardize(df, 2).orderBy("ts").collect()]
    assert close([v[0] for v in z], [-1.2247, 0.0, 1.2247]) and [v[1] for v in z] == [0.0, 0.0, 0.0]


def test_grid_values():
    g = threshold_grid((0.05, 0.9, 36))
    assert len(g) == 36 and g[0] == 0.05 and g[-1] == 0.9
    assert g[1] == 0.05 + 1 * ((0.9 - 0.05) / 35)


def test_empty_catalog_is_an_error(spark):
    from voltframe.operators.catalog import EmptyCatalogError, require_meters
    from voltframe.sources.tables import METERS_SCHEMA
    with pytest.raises(EmptyCatalogError):
        require_meters(spark.createDataFrame([], METERS_SCHEMA))


def test_nan_is_not_on(spark):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert df.select(ft.on_label(F.col("x"), 10)).first()[0] == 0
    assert math.isnan(df.first().x)


def test_pooled_auc_over_many_ranges_and_groups(spark):
    rng = random.Random(6)
    rows = [(i % 3, round(rng.random(), 2 + i % 3), int(rng.random() < 0.3)) for i in range(3000)]
    df = spark.createDataFrame(rows + [(3, 0.5, 1)], "unit int, proba double, label int")
    found = {r.unit: r for r in mt.pooled_roc_auc(df, ["unit"], buckets=40).collect()}
    for unit in range(3):
        pos, neg = (np.array([p for u, p, y in rows if u == unit and y == label]) for label in (1, 0))
        brute = np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg))
        assert found[unit].auc == pytest.approx(brute, abs=1e-12)
        assert (found[unit].positives, found[unit].negatives) == (len(pos), len(neg))
    assert found[3].auc is None


def test_pooled_auc_default_buckets_match_brute_force(spark):
    rng = random.Random(5)
    rows = [("a", rng.choice([0.1, 0.2, 0.35, 0.5, 0.5, 0.9]), rng.randint(0, 1)) for _ in range(300)]
    rows += [("a", 0.5, 1), ("a", 0.5, 0)]
    df = spark.createDataFrame(rows, "appliance string, proba double, label int")
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert mt.pooled_roc_auc(df, ["appliance"]).first().auc == pytest.approx(brute, abs=1e-12)
