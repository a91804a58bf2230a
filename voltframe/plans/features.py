"""Feature, label and split jobs over the aligned tables.

Every job here shares one window specification (partition by supply, order by
time) on top of the aligned table, whose rows are already partitioned by
supply, so the whole chain runs without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import DETECTED, ON_WATTS, appliance_key
from voltframe.functions.grid import threshold_grid
from voltframe.operators import features as ft
from voltframe.operators import metrics as mt
from voltframe.operators import splits as sp
from voltframe.operators import thresholds as th
from voltframe.operators.catalog import appliance_catalog, meter_selection
from voltframe.plans import shared_sql as q
from voltframe.plans.features_sql import (best_at_recall_cte, features_cte, split_cte, sweep_cte)
from voltframe.plans.ingest import _tables, aligned_multi, aligned_pair, kettle_pair
from voltframe.sql import with_ctes

W = "WINDOW w AS (PARTITION BY site_meter_id ORDER BY ts)"


def _series_window() -> Window:
    return ft.series_window()


# ---------------------------------------------------------------- row features

def lag_features(spark: SparkSession, base_dir: str, lags: int = 5) -> DataFrame:
    """Mains value of the previous 1..lags rows of the same supply (by row position)."""
    w = _series_window()
    pair = aligned_pair(spark, base_dir)
    return pair.select("site_meter_id", "ts", "mains_w",
                       *[ft.lag_col("mains_w", k, w).alias(f"lag_{k}") for k in range(1, lags + 1)])


LAG_FEATURES_SQL = with_ctes(
    *q.ALIGNED_PAIR,
    "SELECT site_meter_id, ts, mains_w, " + ", ".join(f"lag(mains_w, {k}) OVER w AS lag_{k}" for k in range(1, 6))
    + f" FROM pair {W}")


def diff_features(spark: SparkSession, base_dir: str, lags: int = 5) -> DataFrame:
    """First differences x[t-k] - x[t-k-1] of mains, k = 0..lags."""
    w = _series_window()
    pair = aligned_pair(spark, base_dir)
    return pair.select("site_meter_id", "ts",
                       *[ft.diff_col("mains_w", k, w).alias(f"diff_{k}") for k in range(lags + 1)])


def _lag_sql(k):
    return "mains_w" if k == 0 else f"lag(mains_w, {k}) OVER w"


DIFF_FEATURES_SQL = with_ctes(
    *q.ALIGNED_PAIR,
    "SELECT site_meter_id, ts, " + ", ".join(f"{_lag_sql(k)} - {_lag_sql(k + 1)} AS diff_{k}" for k in range(6))
    + f" FROM pair {W}")


def rolling_stats(spark: SparkSession, base_dir: str, sizes=ft.ROLLING_SIZES) -> DataFrame:
    """Trailing mean and sample deviation of mains over each window size."""
    w = _series_window()
    pair = aligned_pair(spark, base_dir)
    cols = []
    for s in sizes:
        cols += [ft.rolling_mean("mains_w", s, w).alias(f"mean_{s}"),
                 ft.rolling_std("mains_w", s, w).alias(f"std_{s}")]
    return pair.select("site_meter_id", "ts", *cols)


ROLLING_STATS_SQL = with_ctes(
    *q.ALIGNED_PAIR,
    "SELECT site_meter_id, ts, " + ", ".join(
        f"avg(mains_w) OVER (w ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW) AS mean_{s}, "
        f"coalesce(stddev_samp(mains_w) OVER (w ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW), 0) AS std_{s}"
        for s in ft.ROLLING_SIZES) + f" FROM pair {W}")


def recipe_rows(spark: SparkSession, base_dir: str, preset: str, kettle_only: bool = False,
                **kw) -> DataFrame:
    """Recipe features of the aligned pair table, warm-up rows dropped, with ``target_w``."""
    pair = kettle_pair(spark, base_dir, **kw) if kettle_only else aligned_pair(spark, base_dir, **kw)
    return ft.build_features(pair, preset, keep=("target_w",))


def feature_presets(spark: SparkSession, base_dir: str, preset: str = "rolling") -> DataFrame:
    """One named feature recipe per aligned minute, each supply's warm-up rows dropped."""
    return recipe_rows(spark, base_dir, preset).select("site_meter_id", "ts", "features", "target_w")


FEATURE_PRESETS_SQL = with_ctes(*q.ALIGNED_PAIR, features_cte("rolling", "pair"),
                                "SELECT site_meter_id, ts, features, target_w FROM feat")


# ---------------------------------------------------------------- labels

def on_labels(spark: SparkSession, base_dir: str, on_watts: float = 10.0, strict: bool = False) -> DataFrame:
    """ON (1) or OFF (0) of the target appliance per aligned minute."""
    pair = aligned_pair(spark, base_dir)
    return pair.select("site_meter_id", "ts", "target_w",
                       ft.on_label(F.col("target_w"), on_watts, strict).alias("on"))


ON_LABELS_SQL = with_ctes(
    *q.ALIGNED_PAIR,
    "SELECT site_meter_id, ts, target_w, CASE WHEN target_w >= 10 THEN 1 ELSE 0 END AS \"on\" FROM pair")


def label_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ON label per detected appliance per aligned multi-table minute."""
    multi = aligned_multi(spark, base_dir)
    labelled = ft.label_matrix(multi, ON_WATTS, appliances=DETECTED)
    return labelled.select("site_meter_id", "ts", *[f"{appliance_key(a)}_on" for a in DETECTED])


LABEL_MATRIX_SQL = with_ctes(
    *q.ALIGNED_MULTI,
    """SELECT site_meter_id, ts,
       CASE WHEN kettle_w >= 10 THEN 1 ELSE 0 END AS kettle_on,
       CASE WHEN microwave_w >= 30 THEN 1 ELSE 0 END AS microwave_on,
       CASE WHEN fridge_freezer_w >= 60 THEN 1 ELSE 0 END AS fridge_freezer_on,
       CASE WHEN toaster_w >= 25 THEN 1 ELSE 0 END AS toaster_on
    FROM multi""")


def stacked_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of appliance watts and labels for appliances each supply has a meter for."""
    t = _tables(spark, base_dir)
    catalog = appliance_catalog(t.meters)
    multi = aligned_multi(spark, base_dir)
    labelled = ft.label_matrix(multi, ON_WATTS, appliances=DETECTED)
    entries = [F.struct(F.lit(a).alias("appliance"), F.col(f"{appliance_key(a)}_w").alias("watts"),
                        F.col(f"{appliance_key(a)}_on").alias("on")) for a in DETECTED]
    long = labelled.select("site_meter_id", "ts", F.inline(F.array(*entries)))
    present = meter_selection(catalog).select("site_meter_id", "appliance")
    return long.join(present, ["site_meter_id", "appliance"], "left_semi").select(
        "site_meter_id", "ts", "appliance", "watts", "on")


STACKED_LABELS_SQL = with_ctes(
    *q.ALIGNED_MULTI,
    """long AS (
      SELECT site_meter_id, ts, 'kettle' AS appliance, kettle_w AS watts,
             CASE WHEN kettle_w >= 10 THEN 1 ELSE 0 END AS on FROM multi
      UNION ALL SELECT site_meter_id, ts, 'microwave', microwave_w,
             CASE WHEN microwave_w >= 30 THEN 1 ELSE 0 END FROM multi
      UNION ALL SELECT site_meter_id, ts, 'fridge freezer', fridge_freezer_w,
             CASE WHEN fridge_freezer_w >= 60 THEN 1 ELSE 0 END FROM multi
      UNION ALL SELECT site_meter_id, ts, 'toaster', toaster_w,
             CASE WHEN toaster_w >= 25 THEN 1 ELSE 0 END FROM multi
    )""",
    "SELECT l.* FROM long l SEMI JOIN selection s USING (site_meter_id, appliance)")


# ---------------------------------------------------------------- splits

def _split_rows(spark, base_dir, preset="lags", frac=0.8, kettle_only=False):
    rows = recipe_rows(spark, base_dir, preset, kettle_only)
    return sp.chrono_split(rows, frac)


def chrono_split(spark: SparkSession, base_dir: str, train_frac: float = 0.8) -> DataFrame:
    """Chronological train/test assignment of each supply's feature rows."""
    return _split_rows(spark, base_dir, "lags", train_frac).select("site_meter_id", "ts", "row_idx", "split")


CHRONO_SPLIT_SQL = with_ctes(*q.ALIGNED_PAIR, features_cte("lags", "pair"), split_cte("feat"),
                             "SELECT site_meter_id, ts, CAST(row_idx AS BIGINT) AS row_idx, split FROM split")


def adaptive_split(spark: SparkSession, base_dir: str, step: int = 300) -> DataFrame:
    """Per supply: the 80% cut moved earlier in ``step`` rows until test holds both classes."""
    rows = recipe_rows(spark, base_dir, "rolling").withColumn("on", ft.on_label(F.col("target_w")))
    cut = sp.adaptive_split(rows, "on", step)
    return cut.groupBy("site_meter_id").agg(
        F.first("n_rows").alias("n_rows"), F.first("cut").alias("cut"), F.first("moved").alias("moved"))


def _adaptive_ctes(step: int) -> tuple[str, ...]:
    return (f"""
classes AS (
  SELECT site_meter_id, count(*) AS n_rows,
         CAST(floor(count(*) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS s0,
         max(CASE WHEN target_w >= 10 THEN idx END) AS lp,
         max(CASE WHEN target_w >= 10 THEN NULL ELSE idx END) AS ln
  FROM (SELECT *, row_number() OVER (PARTITION BY site_meter_id ORDER BY ts) - 1 AS idx FROM feat)
  GROUP BY site_meter_id
)""", f"""
moved_cut AS (
  SELECT *, s0 - {step} * greatest(0, ceil((s0 - least(lp, ln)) / CAST({step} AS DOUBLE))) AS s FROM classes
)""", """
cuts AS (
  SELECT site_meter_id, n_rows, s0,
         CASE WHEN lp IS NOT NULL AND ln IS NOT NULL AND s > floor(n_rows * CAST(0.6 AS DOUBLE))
              THEN s ELSE s0 END AS cut
  FROM moved_cut
)""")


ADAPTIVE_SPLIT_SQL = with_ctes(*q.ALIGNED_PAIR, features_cte("rolling", "pair"), *_adaptive_ctes(300),
                               "SELECT site_meter_id, n_rows, CAST(cut AS BIGINT) AS cut, cut <> s0 AS moved FROM cuts")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, ON minutes and time bounds of each supply's train and test side."""
    rows = _split_rows(spark, base_dir).withColumn("on", ft.on_label(F.col("target_w")))
    return rows.groupBy("site_meter_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("on").cast("long").alias("positives"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


SPLIT_SUMMARY_SQL = with_ctes(
    *q.ALIGNED_PAIR, features_cte("lags", "pair"), split_cte("feat"),
    """SELECT site_meter_id, split, count(*) AS n_rows,
       CAST(sum(CASE WHEN target_w >= 10 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       min(ts) AS first_ts, max(ts) AS last_ts FROM split GROUP BY site_meter_id, split""")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling-recipe features z-scored with each supply's training-row statistics."""
    rows = _split_rows(spark, base_dir, "rolling")
    z = sp.standardize(rows, ft.PRESETS["rolling"].width)
    return z.select("site_meter_id", "ts", "split", "z")


def _standardize_sql() -> str:
    width = ft.PRESETS["rolling"].width
    parts = []
    for i in range(1, width + 1):
        v = f"features[{i}]"
        mean = f"avg(CASE WHEN split = 'train' THEN {v} END) OVER p"
        dev = f"stddev_pop(CASE WHEN split = 'train' THEN {v} END) OVER p"
        parts.append(f"({v} - {mean}) / (CASE WHEN coalesce({dev}, 0) = 0 THEN 1 ELSE {dev} END)")
    return (f"SELECT site_meter_id, ts, split, [{', '.join(parts)}] AS z FROM split "
            f"WINDOW p AS (PARTITION BY site_meter_id)")


STANDARDIZE_FEATURES_SQL = with_ctes(*q.ALIGNED_PAIR, features_cte("rolling", "pair"), split_cte("feat"),
                                     _standardize_sql())


def balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced weight n / (2 n_class) of every training row."""
    rows = _split_rows(spark, base_dir).withColumn("on", ft.on_label(F.col("target_w")))
    train = rows.where(F.col("split") == "train")
    return train.select("site_meter_id", "ts", "on",
                        sp.balanced_weight("on", rows=F.lit(True)).alias("weight"))


BALANCED_WEIGHTS_SQL = with_ctes(
    *q.ALIGNED_PAIR, features_cte("lags", "pair"), split_cte("feat"),
    """SELECT site_meter_id, ts, "on",
       CAST(count(*) OVER (PARTITION BY site_meter_id) AS DOUBLE)
         / (2.0 * count(*) OVER (PARTITION BY site_meter_id, "on")) AS weight
    FROM (SELECT *, CASE WHEN target_w >= 10 THEN 1 ELSE 0 END AS "on" FROM split WHERE split = 'train')""")


# ---------------------------------------------------------------- previews and stand-in scores

def data_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` aligned rows of each supply in time order."""
    pair = aligned_pair(spark, base_dir)
    first = pair.withColumn("_pos", F.row_number().over(_series_window()))
    return first.where(F.col("_pos") <= n).select("site_meter_id", "ts", "mains_w", "target_w")


DATA_PREVIEW_SQL = with_ctes(
    *q.ALIGNED_PAIR,
    f"SELECT site_meter_id, ts, mains_w, target_w FROM (SELECT *, row_number() OVER w AS rn FROM pair {W}) "
    f"WHERE rn <= 5")


def _kettle_test_rows(spark, base_dir, preset="raw"):
    rows = _split_rows(spark, base_dir, preset, kettle_only=True)
    return rows.where(F.col("split") == "test").withColumn("mains_w", F.col("features")[0])


def prediction_overlay(spark: SparkSession, base_dir: str, n: int = 300) -> DataFrame:
    """Step, actual and stand-in predicted kettle watts of each supply's first test rows."""
    test = _kettle_test_rows(spark, base_dir)
    step = F.row_number().over(_series_window()) - 1
    return (test.withColumn("step", step.cast("int")).where(F.col("step") < n)
            .select("site_meter_id", "step", "ts", F.col("target_w").alias("actual_w"),
                    (F.col("mains_w") * 0.5).alias("pred_w")))


PREDICTION_OVERLAY_SQL = with_ctes(
    *q.ALIGNED_PAIR, q.KETTLE_PAIR, features_cte("raw", "kpair"), split_cte("feat"),
    """SELECT site_meter_id, CAST(step AS INTEGER) AS step, ts, actual_w, pred_w FROM (
      SELECT site_meter_id, ts, target_w AS actual_w, 0.5 * mains_w AS pred_w,
             row_number() OVER (PARTITION BY site_meter_id ORDER BY ts) - 1 AS step
      FROM split WHERE split = 'test') WHERE step < 300""")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R squared and MAE of the stand-in watt prediction 0.5 * mains on kettle test rows."""
    test = _kettle_test_rows(spark, base_dir).withColumn("pred_w", F.col("mains_w") * 0.5)
    return mt.regression_metrics(test, ["site_meter_id"], "target_w", "pred_w")


REGRESSION_METRICS_SQL = with_ctes(
    *q.ALIGNED_PAIR, q.KETTLE_PAIR, features_cte("raw", "kpair"), split_cte("feat"),
    """SELECT site_meter_id, n_test,
       CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2, mae
    FROM (SELECT site_meter_id, count(*) AS n_test, sum((target_w - p) ^ 2) AS sse,
                 sum((target_w - m) ^ 2) AS sst, avg(abs(target_w - p)) AS mae
          FROM (SELECT *, 0.5 * mains_w AS p, avg(target_w) OVER (PARTITION BY site_meter_id) AS m
                FROM split WHERE split = 'test')
          GROUP BY site_meter_id)""")


def quantile_scale_of(pair: DataFrame, q: float = 0.99, approximate: bool = False) -> DataFrame:
    """Per supply: max(1, q(mains) / max(1, q(appliance)))."""
    if approximate:
        qm = F.percentile_approx("mains_w", q, 10000)
        qa = F.percentile_approx("target_w", q, 10000)
    else:
        qm = F.percentile("mains_w", q)
        qa = F.percentile("target_w", q)
    agg = pair.groupBy("site_meter_id").agg(qm.cast("double").alias("q_mains"), qa.cast("double").alias("q_appliance"))
    scale = F.greatest(F.lit(1.0), F.col("q_mains") / F.greatest(F.lit(1.0), F.col("q_appliance")))
    return agg.withColumn("scale", scale)


def quantile_scale(spark: SparkSession, base_dir: str, q: float = 0.99) -> DataFrame:
    """Display factor that scales each kettle supply's mains down to the kettle's range."""
    return quantile_scale_of(kettle_pair(spark, base_dir), q)


QUANTILE_SCALE_SQL = with_ctes(
    *q.ALIGNED_PAIR, q.KETTLE_PAIR,
    """SELECT site_meter_id, qm AS q_mains, qa AS q_appliance, greatest(1.0, qm / greatest(1.0, qa)) AS scale
    FROM (SELECT site_meter_id, quantile_cont(mains_w, 0.99) AS qm, quantile_cont(target_w, 0.99) AS qa
          FROM kpair GROUP BY site_meter_id)""")


def approx_quantile_scale(spark: SparkSession, base_dir: str, q: float = 0.99) -> DataFrame:
    """The display factor from mergeable approximate quantiles (rank error 1e-4 of n)."""
    return quantile_scale_of(kettle_pair(spark, base_dir), q, approximate=True)


STANDIN_GRID = threshold_grid((0.05, 0.9, 36))


def kettle_threshold_standin(spark: SparkSession, base_dir: str, min_recall: float = 0.85) -> DataFrame:
    """Most precise stand-in threshold catching 85% of kettle ON test minutes, per supply.

    The stand-in score mains / (mains + 1000) replaces a model, so the whole
    chain from readings to the chosen threshold is checkable exactly.
    """
    test = _kettle_test_rows(spark, base_dir, "lags")
    scored = test.select("site_meter_id",
                         F.try_divide(F.col("mains_w"), F.col("mains_w") + 1000.0).alias("proba"),
                         ft.on_label(F.col("target_w")).alias("label"))
    sweep = mt.threshold_sweep(scored, ["site_meter_id"], STANDIN_GRID)
    best = th.best_at_recall(sweep, ["site_meter_id"], min_recall)
    return best.select("site_meter_id", "grid_idx", "threshold", "met", "tn", "fp", "fn", "tp")


KETTLE_THRESHOLD_STANDIN_SQL = with_ctes(
    *q.ALIGNED_PAIR, q.KETTLE_PAIR, features_cte("lags", "kpair"), split_cte("feat"),
    """scored AS (SELECT site_meter_id, mains_w / (mains_w + 1000.0) AS proba,
                  CASE WHEN target_w >= 10 THEN 1 ELSE 0 END AS label FROM split WHERE split = 'test')""",
    sweep_cte("scored", ["site_meter_id"], STANDIN_GRID),
    best_at_recall_cte("sweep", ["site_meter_id"], "0.85"),
    "SELECT site_meter_id, grid_idx, threshold, met, tn, fp, fn, tp FROM best")
