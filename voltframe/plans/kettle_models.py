"""Kettle models per supply: least squares, class-balanced logistic regression, neural networks.

Every job builds the same aligned kettle table and feature recipe, splits
each supply chronologically, fits one model per supply with a grouped Spark
job and evaluates on the supply's test rows with Spark aggregates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.grid import threshold_grid
from voltframe.models import per_supply as ps
from voltframe.operators import features as ft
from voltframe.operators import metrics as mt
from voltframe.operators import splits as sp
from voltframe.operators import thresholds as th
from voltframe.operators.detector import decide
from voltframe.plans import shared_sql as q
from voltframe.plans.features_sql import features_cte, split_cte
from voltframe.plans.ingest import kettle_pair, write_ordered
from voltframe.session import materialize, run_dir, store_dir
from voltframe.sources import stores
from voltframe.sql import with_ctes

KEY = "site_meter_id"
COUNTS = ["tn", "fp", "fn", "tp"]
CHOICE = ["threshold", "met", "precision", "recall", "f1", *COUNTS]


def kettle_rows(spark: SparkSession, base_dir: str, preset: str, length_days: float = 14.0,
                on_watts: float = 10.0) -> DataFrame:
    """Kettle supplies' recipe features, warm-up dropped, with the ON label."""
    pair = kettle_pair(spark, base_dir, length_days=length_days)
    rows = ft.build_features(pair, preset, keep=("target_w",))
    return rows.withColumn("label", ft.on_label(F.col("target_w"), on_watts))


# ---------------------------------------------------------------- least squares

def _linear_report(rows: DataFrame, fits: DataFrame) -> DataFrame:
    tr = F.col("split") == "train"
    scored = rows.join(fits, KEY).withColumn("pred_w", F.col("intercept") + ps.dot("features", "coefficients"))
    scored = scored.withColumn("_tmean", F.avg(F.when(~tr, F.col("target_w"))).over(Window.partitionBy(KEY)))
    err = F.col("target_w") - F.col("pred_w")
    dev = F.col("target_w") - F.col("_tmean")
    agg = scored.groupBy(KEY).agg(
        F.first("intercept").alias("intercept"), F.first("coefficients").alias("coefficients"),
        F.count_if(tr).alias("n_train"), F.count_if(~tr).alias("n_test"),
        F.sum(F.when(~tr, err * err)).alias("_sse"), F.sum(F.when(~tr, dev * dev)).alias("_sst"),
        (F.min(F.when(~tr, F.col("target_w"))) == F.max(F.when(~tr, F.col("target_w")))).alias("_constant"),
        F.avg(F.when(~tr, F.abs(err))).alias("mae"))
    r2 = (F.when(F.col("n_test") == 0, F.lit(None).cast("double"))
          .when(F.col("_constant"), F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    return agg.withColumn("r2", r2).drop("_sse", "_sst", "_constant")


def kettle_linear_fit(spark: SparkSession, base_dir: str, train_frac: float = 0.8) -> DataFrame:
    """Per supply: slope and intercept of kettle watts on mains watts, with test R squared and MAE."""
    rows = materialize(sp.chrono_split(kettle_rows(spark, base_dir, "raw"), train_frac))
    fits = ps.linear_fit(rows, 1)
    out = _linear_report(rows, fits)
    return out.select(KEY, F.col("coefficients")[0].alias("slope"), "intercept", "n_train", "n_test", "r2", "mae")


KETTLE_LINEAR_FIT_SQL = with_ctes(
    *q.ALIGNED_PAIR, q.KETTLE_PAIR, features_cte("raw", "kpair"), split_cte("feat"),
    """fit AS (SELECT site_meter_id, regr_slope(target_w, mains_w) AS slope,
                  regr_intercept(target_w, mains_w) AS intercept, count(*) AS n_train
           FROM split WHERE split = 'train' GROUP BY site_meter_id HAVING var_pop(mains_w) > 0)""",
    """SELECT f.site_meter_id, f.slope, f.intercept, f.n_train, t.n_test,
       CASE WHEN t.sst = 0 THEN (CASE WHEN t.sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - t.sse / t.sst END AS r2, t.mae
    FROM fit f JOIN (
      SELECT s.site_meter_id, count(*) AS n_test,
             sum((s.target_w - (f.intercept + f.slope * s.mains_w)) ^ 2) AS sse,
             sum((s.target_w - s.m) ^ 2) AS sst,
             avg(abs(s.target_w - (f.intercept + f.slope * s.mains_w))) AS mae
      FROM (SELECT *, avg(target_w) OVER (PARTITION BY site_meter_id) AS m FROM split WHERE split = 'test') s
      JOIN fit f USING (site_meter_id) GROUP BY s.site_meter_id) t USING (site_meter_id)""")


def kettle_linear_lags_fit(spark: SparkSession, base_dir: str, train_frac: float = 0.8) -> DataFrame:
    """Per supply: least squares of kettle watts on the current and five lagged mains values."""
    rows = materialize(sp.chrono_split(kettle_rows(spark, base_dir, "lags"), train_frac))
    fits = ps.linear_fit(rows, ft.PRESETS["lags"].width)
    return _linear_report(rows, fits).select(KEY, "intercept", "coefficients", "n_train", "n_test", "r2", "mae")


# ---------------------------------------------------------------- logistic

def _weighted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weight", sp.balanced_weight("label", rows=F.col("split") == "train"))


def logistic_test_scores(spark, base_dir, preset, configs=(("l2", 1.0),), split="chrono",
                         scale=False) -> tuple[DataFrame, DataFrame]:
    """Fit per-supply logistic models on train rows; return (test scores, fits)."""
    rows = kettle_rows(spark, base_dir, preset)
    if split == "adaptive":
        rows = sp.adaptive_split(rows, "label", 300)
    else:
        rows = sp.chrono_split(rows, 0.8)
    if scale:
        rows = sp.standardize(rows, ft.PRESETS[preset].width, out="features")
    rows = materialize(_weighted(rows))
    fits = ps.logistic_fits(rows.where(F.col("split") == "train"), configs)
    fits = materialize(fits)
    test = ps.logistic_scores(rows.where(F.col("split") == "test"), fits)
    return materialize(test.select(KEY, "ts", "penalty", "c", "proba", "label")), fits


def _auc(test, by=(KEY,)):
    return mt.roc_auc(test, list(by)).select(*by, "auc")


def kettle_logistic_fixed(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Class-balanced L2 logistic model (C = 1) on lag features; test metrics at 0.5."""
    test, fits = logistic_test_scores(spark, base_dir, "lags")
    decided = test.withColumn("pred_on", decide(F.col("proba"), F.lit(float(threshold))))
    cm = mt.confusion_metrics(decided, [KEY])
    return (fits.join(_auc(test), KEY).join(cm, KEY)
            .select(KEY, "intercept", "coefficients", "auc", "accuracy", "precision", "recall", "f1", *COUNTS))


def _tuned(test, grid, rule, min_recall=0.8, by=(KEY,)):
    sweep = mt.threshold_sweep(test, list(by), grid)
    if rule == "f1":
        return th.best_f1(sweep, list(by))
    return th.best_at_recall(sweep, list(by), min_recall)


def kettle_logistic_f1_tune(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lag-feature logistic model with the best-F1 test threshold on grid (0.1, 0.9, 17)."""
    test, _ = logistic_test_scores(spark, base_dir, "lags")
    best = _tuned(test, threshold_grid((0.1, 0.9, 17)), "f1")
    return best.join(_auc(test), KEY).select(KEY, "auc", "threshold", "precision", "recall", "f1", *COUNTS)


def kettle_logistic_recall_rule(spark: SparkSession, base_dir: str, min_recall: float = 0.85) -> DataFrame:
    """The lag-feature logistic model with the most precise threshold reaching 85% test recall."""
    test, _ = logistic_test_scores(spark, base_dir, "lags")
    best = _tuned(test, threshold_grid((0.05, 0.9, 36)), "recall", min_recall)
    return best.join(_auc(test), KEY).select(KEY, "auc", *CHOICE)


def kettle_logistic_rolling(spark: SparkSession, base_dir: str, threshold: float = 0.61) -> DataFrame:
    """Logistic model on lags and rolling statistics: metrics at 0.61 and a threshold tuned for 80% recall."""
    test, _ = logistic_test_scores(spark, base_dir, "rolling")
    decided = test.withColumn("pred_on", decide(F.col("proba"), F.lit(float(threshold))))
    cm = mt.confusion_metrics(decided, [KEY])
    tuned = _tuned(test, threshold_grid((0.1, 0.9, 33)), "recall", 0.8).select(
        KEY, F.col("threshold").alias("tuned_threshold"))
    return (cm.join(_auc(test), KEY).join(tuned, KEY)
            .select(KEY, "auc", "precision", "recall", "f1", *COUNTS, "tuned_threshold"))


def kettle_logistic_rich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic model on the 40-feature recipe, threshold tuned for 80% recall."""
    test, _ = logistic_test_scores(spark, base_dir, "rich")
    best = _tuned(test, threshold_grid((0.1, 0.9, 33)), "recall", 0.8)
    return best.join(_auc(test), KEY).select(KEY, "auc", *CHOICE)


GRID_CONFIGS = [(p, c) for p in ("l1", "l2") for c in (0.1, 0.5, 1.0, 2.0, 5.0)]


def kettle_logistic_grid_search(spark: SparkSession, base_dir: str, min_recall: float = 0.8) -> DataFrame:
    """Ten scaled fits (L1/L2 x C) per supply; the best configuration by the recall rule."""
    test, _ = logistic_test_scores(spark, base_dir, "rich", GRID_CONFIGS, split="adaptive", scale=True)
    by = [KEY, "penalty", "c"]
    best = _tuned(test, threshold_grid((0.1, 0.9, 33)), "recall", min_recall, by)
    return best_configuration(best.join(_auc(test, by), by))


def best_configuration(cand: DataFrame) -> DataFrame:
    """The best of each supply's fits: the most precise that meets the recall target, else the one with the best F1."""
    order_idx = F.when(F.col("penalty") == "l1", 0).otherwise(1) * 10 + F.array_position(
        F.array(*[F.lit(c) for c in (0.1, 0.5, 1.0, 2.0, 5.0)]), F.col("c"))
    auc_rank = F.coalesce(F.col("auc"), F.lit(-1.0))
    feasible_key = F.struct((-F.col("precision")).alias("a"), (-auc_rank).alias("b"), (-F.col("f1")).alias("c"),
                            (-F.col("tn")).alias("d"), order_idx.alias("e"))
    fallback_key = F.struct((-F.col("f1")).alias("a"), (-F.col("precision")).alias("b"), (-auc_rank).alias("c"),
                            F.lit(0).cast("long").alias("d"), order_idx.alias("e"))
    any_met = F.max(F.col("met").cast("int")).over(Window.partitionBy(KEY))
    ranked = cand.withColumn("_any", any_met).where((F.col("_any") == 0) | F.col("met"))
    ranked = ranked.withColumn("_key", F.when(F.col("_any") == 1, feasible_key).otherwise(fallback_key))
    chosen = ranked.groupBy(KEY).agg(F.min_by(F.struct("penalty", "c", "auc", "threshold", "met", "precision",
                                                       "recall", "f1", "tn"), F.col("_key")).alias("_b"))
    return chosen.select(KEY, *[F.col(f"_b.{c}").alias(c) for c in
                                ("penalty", "c", "auc", "threshold", "met", "precision", "recall", "f1", "tn")])


# ---------------------------------------------------------------- neural networks

def _mlp_rows(spark, base_dir, preset, length_days=14.0, split="adaptive"):
    rows = kettle_rows(spark, base_dir, preset, length_days)
    return sp.adaptive_split(rows, "label", 300) if split == "adaptive" else sp.chrono_split(rows, 0.8)


def _mlp_report(test: DataFrame, grid, min_recall=0.8) -> DataFrame:
    test = materialize(test)
    best = _tuned(test, grid, "recall", min_recall)
    n_test = test.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_test"))
    return best.join(_auc(test), KEY).join(n_test, KEY).select(KEY, "n_test", "auc", *CHOICE)


def kettle_mlp_recall(spark: SparkSession, base_dir: str, length_days: float = 14.0,
                      grid=(0.05, 0.9, 36), max_iter: int = 500) -> DataFrame:
    """Unshuffled (64, 32) network on scaled rolling features; most precise threshold with 80% recall."""
    rows = _mlp_rows(spark, base_dir, "rolling", length_days)
    test = ps.mlp_test_predictions(rows, (64, 32), max_iter)
    return _mlp_report(test, threshold_grid(tuple(grid)))


def kettle_mlp_deltas(spark: SparkSession, base_dir: str, max_iter: int = 600) -> DataFrame:
    """The kettle network on lags, differences and rolling statistics with a low threshold grid."""
    rows = _mlp_rows(spark, base_dir, "deltas")
    test = ps.mlp_test_predictions(rows, (64, 32), max_iter)
    return _mlp_report(test, threshold_grid((0.001, 0.5, 100)))


def kettle_mlp_early_stop(spark: SparkSession, base_dir: str, max_iter: int = 200) -> DataFrame:
    """(32, 16) network with early stopping on a stratified 10% hold-out; metrics at 0.5 and tuned."""
    rows = _mlp_rows(spark, base_dir, "rolling", split="chrono")
    test = materialize(ps.mlp_test_predictions(rows, (32, 16), max_iter, holdout=0.1, shuffle=True))
    half = mt.confusion_metrics(test.withColumn("pred_on", decide(F.col("proba"), F.lit(0.5))), [KEY])
    report = _mlp_report(test, threshold_grid((0.1, 0.9, 33)))
    return report.join(half.select(KEY, F.col("f1").alias("f1_at_half")), KEY).select(
        KEY, "n_test", "auc", "f1_at_half", *CHOICE)


DIAG_GRID = threshold_grid((0.0001, 0.05, 30), (0.05, 0.5, 46))


def kettle_mlp_diagnostics(spark: SparkSession, base_dir: str, length_days: float = 7.0) -> DataFrame:
    """Best-F1 and recall-rule thresholds on a two-segment grid; writes the ranked test ON minutes."""
    rows = _mlp_rows(spark, base_dir, "rolling", length_days)
    test = materialize(ps.mlp_test_predictions(rows, (64, 32), 500))
    sweep = materialize(mt.threshold_sweep(test, [KEY], DIAG_GRID))
    fields = ["threshold", "precision", "recall", "f1", *COUNTS]
    rule = th.best_at_recall(sweep, [KEY], 0.8).select(KEY, F.lit("recall_rule").alias("kind"), *fields)
    best = th.best_f1(sweep, [KEY]).select(KEY, F.lit("best_f1").alias("kind"), *fields)
    ranked = test.where(F.col("label") == 1).withColumn(
        "rank", F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("proba").desc(), F.col("ts"))))
    ranked.write.mode("overwrite").parquet(run_dir(spark, "kettle_mlp_diagnostics") + "/ranked_on_minutes")
    return rule.unionByName(best)


def kettle_store(spark: SparkSession, base_dir: str) -> str:
    return store_dir(spark, "kettle_mlp", base_dir)


def deploy_kettle_mlp(spark: SparkSession, base_dir: str, store: str, threshold: float = 0.06,
                      max_iter: int = 500) -> DataFrame:
    """Fit scaler and network on all rows per supply; store models, threshold and input path.

    They are written to a new version folder and become current together at the
    end: a run stopped earlier leaves the version before it in use.
    """
    rows = kettle_rows(spark, base_dir, "rolling")
    version = f"{store}/{uuid.uuid4().hex}"
    files = {"models": f"{version}/models", "threshold": f"{version}/threshold"}
    ps.mlp_models(rows, (64, 32), max_iter).write.parquet(files["models"])
    stored = spark.read.schema(ps.MLP_MODEL_SCHEMA).parquet(files["models"])
    thr = stored.select(KEY, F.lit(float(threshold)).alias("threshold"))
    stores.save_thresholds(files["threshold"], thr, source=base_dir)
    stores.publish(spark, store, files)
    return stored.select(KEY, "n_rows", F.lit(float(threshold)).alias("threshold"),
                         F.lit(files["models"]).alias("model_path"))


def kettle_mlp_deploy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the kettle network on all rows per supply and store model and threshold (0.06)."""
    return deploy_kettle_mlp(spark, base_dir, kettle_store(spark, base_dir))


def score_with_store(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Probabilities and stored-threshold decisions; fails without a stored model and threshold."""
    files = stores.published(spark, store)
    thresholds = stores.load_thresholds(spark, files["threshold"]).select(KEY, "threshold")
    models = spark.read.schema(ps.MLP_MODEL_SCHEMA).parquet(files["models"])
    scored = ps.mlp_score(rows, models, label="label")
    return scored.join(thresholds, KEY).withColumn("pred_on", decide(F.col("proba"), F.col("threshold")))


def retune_threshold(spark: SparkSession, base_dir: str, store: str, min_recall: float = 0.85) -> DataFrame:
    """Score all rows with the stored model, choose a threshold for ``min_recall`` and store it instead."""
    scored = materialize(score_with_store(spark, kettle_rows(spark, base_dir, "rolling"), store).drop("threshold"))
    best = materialize(_tuned(scored, threshold_grid((0.01, 0.5, 100)), "recall", min_recall))
    path = f"{store}/{uuid.uuid4().hex}/threshold"
    stores.save_thresholds(path, best.select(KEY, "threshold"), source=base_dir)
    stores.publish(spark, store, stores.published(spark, store) | {"threshold": path})
    return best.select(KEY, *CHOICE)


def score_kettle_minutes(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Score every aligned minute with the stored model and threshold; write predictions and a report."""
    scored = materialize(score_with_store(spark, kettle_rows(spark, base_dir, "rolling"), store))
    out_dir = run_dir(spark, "kettle_batch_scoring")
    preds = scored.select(KEY, "ts", "proba", "pred_on")
    write_ordered(preds, f"{out_dir}/predictions")
    mt.class_report(scored, KEY).write.option("header", True).csv(f"{out_dir}/report")
    return preds


def kettle_threshold_retune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy the kettle network, then choose its threshold for 85% recall over all rows."""
    store = kettle_store(spark, base_dir)
    deploy_kettle_mlp(spark, base_dir, store)
    return retune_threshold(spark, base_dir, store)


def kettle_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy the kettle network, then score every aligned minute with it."""
    store = kettle_store(spark, base_dir)
    deploy_kettle_mlp(spark, base_dir, store)
    return score_kettle_minutes(spark, base_dir, store)
