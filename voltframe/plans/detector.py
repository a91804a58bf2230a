"""Jobs over the on-site detector's scores: merge, decide, clean, evaluate, report.

The truth side is each supply's first meter per detected appliance, reduced
to one-minute means; the score side is the current score per supply, minute
and appliance.  Metrics are grouped aggregates with map-side combining; the
pooled AUC uses a two-level prefix sum so no task holds a whole appliance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import (DEFAULT_RECALL_TARGET, DETECTED, RECALL_TARGETS, appliance_key,
                                           appliance_name)
from voltframe.functions.grid import threshold_grid
from voltframe.functions.metrics import ratio, with_prf
from voltframe.functions.timeutil import floor_minute
from voltframe.functions.watts import coerce_watts
from voltframe.operators import detector as dt
from voltframe.operators import features as ft
from voltframe.operators import metrics as mt
from voltframe.operators import runs as rn
from voltframe.operators import thresholds as th
from voltframe.operators.catalog import appliance_catalog, meter_selection, site_meters
from voltframe.operators.readings import dedup_readings, minute_bins
from voltframe.plans import detector_sql as d
from voltframe.plans import shared_sql as q
from voltframe.plans.features_sql import best_at_recall_cte, sweep_cte
from voltframe.plans.ingest import _tables, kettle_pair, write_ordered
from voltframe.plans.features import quantile_scale_of
from voltframe.session import materialize, run_dir, store_dir
from voltframe.sources import stores
from voltframe.sources.tables import require_columns
from voltframe.sql import with_ctes

GROUP = ["site_meter_id", "appliance"]
SWEEP_GRID = threshold_grid((0.05, 0.9, 36))
F1_GRID = threshold_grid((0.1, 0.9, 17))
POOLED_GRID = threshold_grid((0.01, 0.99, 99))


# ---------------------------------------------------------------- building blocks

def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.latest_scores(_tables(spark, base_dir).detector_scores)


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current non-null scores paired with sub-meter truth and ON labels."""
    t = _tables(spark, base_dir)
    truth = dt.truth_minutes(t.readings, appliance_catalog(t.meters))
    return dt.scored_minutes(dt.latest_scores(t.detector_scores), truth)


def cleaned(spark: SparkSession, base_dir: str, threshold: float = 0.5, min_len: int = 2) -> DataFrame:
    decisions = dt.detector_decisions(current_scores(spark, base_dir), default=threshold)
    return rn.suppress_short_runs(decisions, min_len)


# ---------------------------------------------------------------- merge and decide

def latest_detector_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current score per supply, minute and appliance as a table and return it.

    Each input folder has one output table, which a rerun replaces.
    """
    latest = current_scores(spark, base_dir)
    path = store_dir(spark, "latest_detector_scores", base_dir)
    latest.write.mode("overwrite").parquet(path)
    return spark.read.schema(latest.schema).parquet(path)


LATEST_DETECTOR_SCORES_SQL = with_ctes(d.SCORES, d.LATEST, "SELECT * FROM latest")


def detector_decisions(spark: SparkSession, base_dir: str,
                       thresholds: dict[str, float] | None = None) -> DataFrame:
    """ON/OFF per current score; a per-appliance threshold map, 0.5 by default."""
    return dt.detector_decisions(current_scores(spark, base_dir), thresholds)


DETECTOR_DECISIONS_SQL = with_ctes(d.SCORES, d.LATEST, d.DECISIONS, "SELECT * FROM decisions")


def state_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of equal consecutive decisions per supply and appliance, with lengths."""
    decisions = dt.detector_decisions(current_scores(spark, base_dir))
    return rn.state_runs(decisions).select("site_meter_id", "appliance", "ts", "pred_on", "run_id", "run_len")


STATE_RUNS_SQL = with_ctes(d.SCORES, d.LATEST, d.DECISIONS, d.RUNS,
                           "SELECT site_meter_id, appliance, ts, pred_on, run_id, run_len FROM runs")


def short_run_cleaning(spark: SparkSession, base_dir: str, min_len: int = 2) -> DataFrame:
    """Turn ON runs shorter than ``min_len`` OFF, write the cleaned predictions, return them."""
    out = cleaned(spark, base_dir, min_len=min_len).select(
        "site_meter_id", "appliance", "ts", "proba", "pred_on", "pred_on_clean")
    path = run_dir(spark, "short_run_cleaning")
    write_ordered(out, path)
    return spark.read.schema(out.schema).parquet(path)


SHORT_RUN_CLEANING_SQL = with_ctes(d.SCORES, d.LATEST, d.DECISIONS, d.RUNS, d.CLEAN, "SELECT * FROM clean")


# ---------------------------------------------------------------- truth pairing

def scored_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current scores beside sub-meter truth of the same supply, minute and appliance."""
    return scored(spark, base_dir)


SCORED_MINUTES_SQL = with_ctes(*d.SCORED_BASE, "SELECT * FROM scored")


def common_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appliances both metered (truth) and scored, per supply."""
    t = _tables(spark, base_dir)
    truth = meter_selection(appliance_catalog(t.meters)).select("site_meter_id", "appliance")
    scored_apps = t.detector_scores.select("site_meter_id", appliance_name(F.col("appliance")).alias("appliance"))
    return truth.intersect(scored_apps)


COMMON_LABELS_SQL = with_ctes(
    q.CATALOG, q.SELECTION, d.SCORES,
    "SELECT site_meter_id, appliance FROM selection INTERSECT SELECT site_meter_id, appliance FROM s")


def minute_truth_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kettle truth readings and every kettle score row joined on supply and UTC minute."""
    t = _tables(spark, base_dir)
    kettle = meter_selection(appliance_catalog(t.meters), ["kettle"]).select("meter_id", "site_meter_id")
    truth = dedup_readings(t.readings.join(kettle, "meter_id"), carry=("site_meter_id",),
                           fields=("watts", "seq")).select(
        "site_meter_id", floor_minute(F.col("ts")).alias("minute"), F.col("ts").alias("truth_ts"),
        coerce_watts(F.col("watts")).alias("watts"))
    preds = (t.detector_scores.where(appliance_name(F.col("appliance")) == "kettle")
             .select("site_meter_id", floor_minute(F.col("ts")).alias("minute"), "proba", "model_tag"))
    return truth.join(preds, ["site_meter_id", "minute"]).select(
        "site_meter_id", "minute", "truth_ts", "watts", "proba", "model_tag")


MINUTE_TRUTH_JOIN_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.CATALOG, q.SELECTION,
    f"""SELECT sel.site_meter_id, date_trunc('minute', k.ts) AS minute, k.ts AS truth_ts,
           {q.parse_watts('k.watts')} AS watts, p.proba, p.model_tag
    FROM kept k JOIN selection sel ON sel.meter_id = k.meter_id AND sel.appliance = 'kettle'
    JOIN (SELECT site_meter_id, date_trunc('minute', timezone('UTC', ts)) AS minute, proba, model_tag
          FROM detector_scores WHERE {q.appliance_name('appliance')} = 'kettle') p
      ON p.site_meter_id = sel.site_meter_id AND p.minute = date_trunc('minute', k.ts)""")


REQUIRED_TRUTH = ("meter_id", "ts", "watts")
REQUIRED_PREDICTIONS = ("site_meter_id", "ts", "appliance", "proba")


def prediction_input_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scored supply: shared minutes and shared appliances with truth, and whether evaluation may run."""
    t = _tables(spark, base_dir)
    readings, scores = t.readings, t.detector_scores
    require_columns(spark, base_dir, "readings", REQUIRED_TRUTH)
    require_columns(spark, base_dir, "detector_scores", REQUIRED_PREDICTIONS)
    catalog = appliance_catalog(t.meters)
    children = catalog.where(~F.col("is_site")).select("meter_id", "site_meter_id")
    kept = dedup_readings(readings.join(children, "meter_id"), carry=("site_meter_id",),
                          fields=("building_id", "watts", "seq"), unit="meter_id")
    truth_minutes = minute_bins(kept, ["meter_id"], carry=("site_meter_id",)).select("site_meter_id", "ts").distinct()
    score_minutes = scores.select("site_meter_id", "ts").distinct()
    shared = (truth_minutes.join(score_minutes, ["site_meter_id", "ts"])
              .groupBy("site_meter_id").agg(F.count(F.lit(1)).alias("shared_minutes")))
    truth_apps = meter_selection(catalog).select("site_meter_id", "appliance")
    score_apps = scores.select("site_meter_id", appliance_name(F.col("appliance")).alias("appliance"))
    apps = (truth_apps.intersect(score_apps).groupBy("site_meter_id")
            .agg(F.count(F.lit(1)).alias("shared_appliances")))
    sites = scores.select("site_meter_id").distinct()
    out = (sites.join(shared, "site_meter_id", "left").join(apps, "site_meter_id", "left")
           .select("site_meter_id",
                   F.coalesce("shared_minutes", F.lit(0)).cast("long").alias("shared_minutes"),
                   F.coalesce("shared_appliances", F.lit(0)).cast("long").alias("shared_appliances")))
    ok = (F.col("shared_minutes") > 0) & (F.col("shared_appliances") > 0)
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(F.col("shared_minutes") == 0, F.lit("no shared timestamps"))
              .otherwise(F.lit("no shared appliances")))
    return out.withColumn("ok", ok).withColumn("reason", reason)


PREDICTION_INPUT_CHECK_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.MINUTES, q.CATALOG, q.SELECTION, d.SCORES,
    """tm AS (SELECT DISTINCT c.site_meter_id, m.ts FROM minutes m JOIN catalog c USING (meter_id)
           WHERE NOT c.is_site)""",
    """sm AS (SELECT DISTINCT site_meter_id, ts FROM s)""",
    """sh AS (SELECT site_meter_id, count(*) AS n FROM tm JOIN sm USING (site_meter_id, ts) GROUP BY 1)""",
    """ap AS (SELECT site_meter_id, count(*) AS n FROM (SELECT site_meter_id, appliance FROM selection
             INTERSECT SELECT site_meter_id, appliance FROM s) GROUP BY 1)""",
    """SELECT site_meter_id, shared_minutes, shared_appliances,
       shared_minutes > 0 AND shared_appliances > 0 AS ok,
       CASE WHEN shared_minutes > 0 AND shared_appliances > 0 THEN NULL
            WHEN shared_minutes = 0 THEN 'no shared timestamps' ELSE 'no shared appliances' END AS reason
    FROM (SELECT x.site_meter_id, CAST(coalesce(sh.n, 0) AS BIGINT) AS shared_minutes,
                 CAST(coalesce(ap.n, 0) AS BIGINT) AS shared_appliances
          FROM (SELECT DISTINCT site_meter_id FROM detector_scores) x
          LEFT JOIN sh USING (site_meter_id) LEFT JOIN ap USING (site_meter_id))""")


# ---------------------------------------------------------------- per-supply metrics

def class_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether both ON and OFF minutes occur per supply and appliance."""
    agg = scored(spark, base_dir).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.withColumn("both", both).withColumn("skipped", ~both)


CLASS_VARIETY_SQL = with_ctes(
    *d.SCORED_BASE,
    """SELECT site_meter_id, appliance, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 AS both,
       NOT (count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0) AS skipped
    FROM scored GROUP BY site_meter_id, appliance""")


def confusion_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Counts, precision, recall, F1 and accuracy at one threshold per supply and appliance."""
    rows = scored(spark, base_dir).withColumn("pred_on", dt.decide(F.col("proba"), F.lit(float(threshold))))
    return mt.confusion_metrics(rows, GROUP)


CONFUSION_METRICS_SQL = with_ctes(
    *d.SCORED_BASE,
    f"cm AS ({d.counts_select('site_meter_id, appliance', 'CASE WHEN proba >= 0.5 THEN 1 ELSE 0 END')} "
    f"FROM scored GROUP BY site_meter_id, appliance)",
    f"""SELECT site_meter_id, appliance, tn, fp, fn, tp, {d.PRF},
        (tp + tn) / (tn + fp + fn + tp) AS accuracy FROM cm""")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC per supply and appliance, plus pooled rows (null supply) per appliance."""
    rows = materialize(scored(spark, base_dir))
    per_supply = mt.roc_auc(rows, GROUP)
    pooled = mt.pooled_roc_auc(rows, ["appliance"]).select(
        F.lit(None).cast("long").alias("site_meter_id"), "appliance", "auc", "positives", "negatives")
    return per_supply.unionByName(pooled)


ROC_AUC_SQL = with_ctes(
    *d.SCORED_BASE, d.auc_cte("scored", "site_meter_id, appliance", "a1"), d.auc_cte("scored", "appliance", "a2"),
    """SELECT site_meter_id, appliance, auc, positives, negatives FROM a1
    UNION ALL SELECT CAST(NULL AS BIGINT), appliance, auc, positives, negatives FROM a2""")


def approx_pooled_auc(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    """Pooled AUC per appliance from quantile bins of the scores, without a global sort."""
    rows = materialize(scored(spark, base_dir).select("appliance", "proba", "label"))
    return mt.binned_roc_auc(rows, ["appliance"], bins=bins)


def threshold_sweep(spark: SparkSession, base_dir: str, grid: list[float] = SWEEP_GRID) -> DataFrame:
    """Counts and metrics at every grid threshold per supply and appliance."""
    sweep = mt.threshold_sweep(scored(spark, base_dir), GROUP, grid)
    return sweep.select(*GROUP, "grid_idx", "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1")


THRESHOLD_SWEEP_SQL = with_ctes(
    *d.SCORED_BASE, sweep_cte("scored", GROUP, SWEEP_GRID),
    "SELECT site_meter_id, appliance, grid_idx, threshold, tn, fp, fn, tp, precision, recall, f1 FROM sweep")


BEST_FIELDS = ["threshold", "grid_idx", "met", "precision", "recall", "f1", "tn", "fp", "fn", "tp"]


def best_threshold_at_recall(spark: SparkSession, base_dir: str, min_recall: float = 0.8) -> DataFrame:
    """Most precise grid threshold with recall >= ``min_recall`` per supply and appliance."""
    sweep = mt.threshold_sweep(scored(spark, base_dir), GROUP, SWEEP_GRID)
    return th.best_at_recall(sweep, GROUP, min_recall).select(*GROUP, *BEST_FIELDS)


BEST_THRESHOLD_AT_RECALL_SQL = with_ctes(
    *d.SCORED_BASE, sweep_cte("scored", GROUP, SWEEP_GRID), best_at_recall_cte("sweep", GROUP, "0.8"),
    "SELECT site_meter_id, appliance, " + ", ".join(BEST_FIELDS) + " FROM best")


def best_threshold_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid threshold with the highest F1 per supply and appliance."""
    sweep = mt.threshold_sweep(scored(spark, base_dir), GROUP, F1_GRID)
    fields = [f for f in BEST_FIELDS if f != "met"]
    return th.best_f1(sweep, GROUP).select(*GROUP, *fields)


BEST_THRESHOLD_F1_SQL = with_ctes(
    *d.SCORED_BASE, sweep_cte("scored", GROUP, F1_GRID),
    """SELECT site_meter_id, appliance, threshold, grid_idx, precision, recall, f1, tn, fp, fn, tp FROM (
      SELECT *, row_number() OVER (PARTITION BY site_meter_id, appliance ORDER BY f1 DESC, threshold, grid_idx)
        AS rk FROM sweep) WHERE rk = 1""")


def ranked_positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truly-ON minutes ranked by falling probability per supply and appliance."""
    on = scored(spark, base_dir).where(F.col("label") == 1)
    w = Window.partitionBy(*GROUP).orderBy(F.col("proba").desc(), F.col("ts"))
    return on.select(*GROUP, "ts", "proba", F.row_number().over(w).cast("long").alias("rank"))


RANKED_POSITIVES_SQL = with_ctes(
    *d.SCORED_BASE,
    """SELECT site_meter_id, appliance, ts, proba,
       row_number() OVER (PARTITION BY site_meter_id, appliance ORDER BY proba DESC, ts) AS rank
    FROM scored WHERE label = 1""")


# ---------------------------------------------------------------- pooled choices and reports

def pooled_thresholds(rows: DataFrame, targets: dict[str, float] = RECALL_TARGETS,
                      default: float = DEFAULT_RECALL_TARGET, grid: list[float] = POOLED_GRID) -> DataFrame:
    sweep = mt.threshold_sweep(rows, ["appliance"], grid)
    best = th.best_per_label(sweep, targets, default)
    return best.select("appliance", "target_recall", "threshold", "met", "precision", "recall", "f1",
                       "tn", "fp", "fn", "tp")


def per_label_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each appliance's threshold against its own recall target, pooled over supplies; writes a manifest."""
    best = materialize(pooled_thresholds(scored(spark, base_dir)))
    path = run_dir(spark, "per_label_thresholds")
    stores.save_manifest(spark, path, best.select("appliance", "threshold"), source=base_dir)
    return best


def _targets_case(col: str = "appliance") -> str:
    return (f"CASE {col} WHEN 'kettle' THEN 0.85 WHEN 'microwave' THEN 0.70 "
            f"WHEN 'fridge freezer' THEN 0.75 WHEN 'toaster' THEN 0.70 ELSE 0.70 END")


PER_LABEL_THRESHOLDS_SQL = with_ctes(
    *d.SCORED_BASE, sweep_cte("scored", ["appliance"], POOLED_GRID),
    f"""staged AS (SELECT *, CAST({_targets_case()} AS DOUBLE) AS target_recall,
                  recall >= CAST({_targets_case()} AS DOUBLE) AS met FROM sweep)""",
    """flags AS (SELECT *, max(CASE WHEN met THEN 1 ELSE 0 END) OVER (PARTITION BY appliance) = 0
                        AND max(f1) OVER (PARTITION BY appliance) = 0 AS fallback FROM staged)""",
    """SELECT appliance, target_recall, threshold, met, precision, recall, f1, tn, fp, fn, tp FROM (
      SELECT *, row_number() OVER (PARTITION BY appliance ORDER BY met DESC,
        CASE WHEN fallback THEN abs(threshold - 0.5) ELSE -(CASE WHEN met THEN precision ELSE f1 END) END,
        threshold, grid_idx) AS rk FROM flags) WHERE rk = 1""")


def binary_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per appliance: both classes' precision, recall, F1 and support, macro, weighted and accuracy rows."""
    rows = scored(spark, base_dir).withColumn("pred_on", dt.decide(F.col("proba"), F.lit(float(threshold))))
    return mt.class_report(rows, "appliance")


BINARY_REPORT_SQL = with_ctes(
    *d.SCORED_BASE,
    f"cm AS ({d.counts_select('appliance', 'CASE WHEN proba >= 0.5 THEN 1 ELSE 0 END')} FROM scored GROUP BY appliance)",
    """m AS (SELECT appliance, tn, fp, fn, tp, tn + fp + fn + tp AS n, tp + fn AS pos, tn + fp AS neg,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_1,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN 2 * tn + fp + fn = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fp + fn) END AS f1_0 FROM cm)""",
    """SELECT appliance, '0' AS row_kind, p0 AS precision, r0 AS recall, f1_0 AS f1, neg AS support FROM m
    UNION ALL SELECT appliance, '1', p1, r1, f1_1, pos FROM m
    UNION ALL SELECT appliance, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM m
    UNION ALL SELECT appliance, 'weighted', (p0 * neg + p1 * pos) / n, (r0 * neg + r1 * pos) / n,
                     (f1_0 * neg + f1_1 * pos) / n, n FROM m
    UNION ALL SELECT appliance, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM m""")


def multilabel_summary(rows: DataFrame, label: str = "label", pred: str = "pred_on",
                       by_sample=("site_meter_id", "ts")) -> DataFrame:
    """Per-appliance, micro, macro, weighted and per-sample precision, recall and F1."""
    c = mt.confusion_counts(rows, ["appliance"], label, pred)
    per = with_prf(c).withColumn("support", F.col("tp") + F.col("fn"))
    per_rows = per.select(F.col("appliance").alias("row_kind"), "precision", "recall", "f1", "support")
    tot = per.agg(F.sum("tn").alias("tn"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
                  F.sum("tp").alias("tp"), F.sum("support").alias("support"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    micro = with_prf(tot).select(F.lit("micro").alias("row_kind"), "precision", "recall", "f1", "support")
    macro = tot.select(F.lit("macro").alias("row_kind"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    sup = F.col("support")
    weighted = tot.select(F.lit("weighted").alias("row_kind"), ratio(F.col("wp"), sup).alias("precision"),
                          ratio(F.col("wr"), sup).alias("recall"), ratio(F.col("wf"), sup).alias("f1"), "support")
    y, p = F.col(label), F.col(pred)
    per_sample = rows.groupBy(*by_sample).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))
    samples = with_prf(per_sample).agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        F.sum(F.col("tp") + F.col("fn")).alias("support"))
    samples = samples.select(F.lit("samples").alias("row_kind"), "precision", "recall", "f1", "support")
    return (per_rows.unionByName(micro).unionByName(macro).unionByName(weighted).unionByName(samples)
            .withColumn("support", F.col("support").cast("long")))


def multilabel_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 over all appliances' decisions at once."""
    rows = scored(spark, base_dir).withColumn("pred_on", dt.decide(F.col("proba"), F.lit(float(threshold))))
    return multilabel_summary(materialize(rows))


MULTILABEL_REPORT_SQL = with_ctes(
    *d.SCORED_BASE,
    "rows AS (SELECT *, CASE WHEN proba >= 0.5 THEN 1 ELSE 0 END AS pred_on FROM scored)",
    f"cm AS ({d.counts_select('appliance')} FROM rows GROUP BY appliance)",
    f"per AS (SELECT appliance, tn, fp, fn, tp, tp + fn AS support, {d.PRF} FROM cm)",
    """tot AS (SELECT sum(tn) AS tn, sum(fp) AS fp, sum(fn) AS fn, sum(tp) AS tp, sum(support) AS support,
             avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
             sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf FROM per)""",
    f"""smp AS (SELECT avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
                    sum(tp + fn) AS support FROM (
             SELECT tp, fn, {d.PRF} FROM ({d.counts_select('site_meter_id, ts')} FROM rows
                                          GROUP BY site_meter_id, ts)))""",
    f"""SELECT appliance AS row_kind, precision, recall, f1, CAST(support AS BIGINT) AS support FROM per
    UNION ALL SELECT 'micro', {d.PRF}, CAST(support AS BIGINT) FROM tot
    UNION ALL SELECT 'macro', mp, mr, mf, CAST(support AS BIGINT) FROM tot
    UNION ALL SELECT 'weighted', CASE WHEN support = 0 THEN 0.0 ELSE wp / support END,
                     CASE WHEN support = 0 THEN 0.0 ELSE wr / support END,
                     CASE WHEN support = 0 THEN 0.0 ELSE wf / support END, CAST(support AS BIGINT) FROM tot
    UNION ALL SELECT 'samples', precision, recall, f1, CAST(support AS BIGINT) FROM smp""")


def cleaned_scored(spark, base_dir, strict_watts: float | None = None):
    t = _tables(spark, base_dir)
    truth = dt.truth_minutes(t.readings, appliance_catalog(t.meters))
    rows = dt.scored_minutes(cleaned(spark, base_dir), truth, keep=("pred_on_clean",))
    if strict_watts is not None:
        rows = rows.withColumn("label", ft.on_label(F.col("truth_w"), strict_watts, strict=True))
    return rows


def confusion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """2x2 cells and precision, recall and F1 per appliance, truth ON above 10 W, cleaned decisions."""
    rows = cleaned_scored(spark, base_dir, strict_watts=10.0)
    c = with_prf(mt.confusion_counts(rows, ["appliance"], pred="pred_on_clean"))
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("count"))
             for a, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    return c.select("appliance", F.inline(F.array(*cells)), "precision", "recall", "f1")


CLEAN_SCORED = """
cs AS (SELECT sc.*, c.pred_on_clean FROM scored sc JOIN clean c USING (site_meter_id, ts, appliance))"""

CONFUSION_REPORT_SQL = with_ctes(
    *d.SCORED_BASE, d.DECISIONS, d.RUNS, d.CLEAN, CLEAN_SCORED,
    f"""cm AS ({d.counts_select('appliance', 'pred_on_clean', 'CASE WHEN truth_w > 10 THEN 1 ELSE 0 END')}
        FROM cs GROUP BY appliance)""",
    f"m AS (SELECT *, {d.PRF} FROM cm)",
    """SELECT appliance, 0 AS actual, 0 AS predicted, tn AS count, precision, recall, f1 FROM m
    UNION ALL SELECT appliance, 0, 1, fp, precision, recall, f1 FROM m
    UNION ALL SELECT appliance, 1, 0, fn, precision, recall, f1 FROM m
    UNION ALL SELECT appliance, 1, 1, tp, precision, recall, f1 FROM m""")


def evaluation_summary(rows: DataFrame) -> DataFrame:
    auc = mt.pooled_roc_auc(rows, ["appliance"]).select("appliance", "auc")
    counts = with_prf(mt.confusion_counts(rows, ["appliance"], pred="pred_on_clean"))
    counts = counts.withColumn("positives", F.col("tp") + F.col("fn"))
    return counts.join(auc, "appliance").select(
        "appliance", "auc", "precision", "recall", "f1", "tn", "fp", "fn", "tp", "positives")


class UnfitInputError(ValueError):
    """Raised when supplies have scores that no truth can be compared with."""


def require_fit_supplies(check: DataFrame, named: int = 20) -> None:
    """Fail if any supply of a ``prediction_input_check`` isn't ok, naming up to ``named`` of them."""
    unfit = check.where(~F.col("ok")).orderBy("site_meter_id").limit(named).collect()
    if unfit:
        raise UnfitInputError("evaluation stopped: " + ", ".join(f"supply {r['site_meter_id']} has {r['reason']}" for r in unfit))


def detector_evaluation(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Per appliance: AUC from raw scores, counts and metrics from cleaned decisions; writes the summary.

    Supplies that ``prediction_input_check`` finds unfit have no rows to evaluate.
    With ``strict``, one such supply stops the evaluation before it begins.
    """
    if strict:
        require_fit_supplies(prediction_input_check(spark, base_dir))
    summary = materialize(evaluation_summary(materialize(cleaned_scored(spark, base_dir))))
    path = run_dir(spark, "detector_evaluation")
    summary.orderBy("appliance").coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return summary


DETECTOR_EVALUATION_SQL = with_ctes(
    *d.SCORED_BASE, d.DECISIONS, d.RUNS, d.CLEAN, CLEAN_SCORED, d.auc_cte("cs", "appliance"),
    f"cm AS ({d.counts_select('appliance', 'pred_on_clean')} FROM cs GROUP BY appliance)",
    f"""SELECT appliance, auc.auc, {d.PRF}, tn, fp, fn, tp, tp + fn AS positives
    FROM cm JOIN auc USING (appliance)""")


# ---------------------------------------------------------------- exports and plot tables

def _site_mains(t, catalog) -> DataFrame:
    sites = site_meters(catalog).select(F.col("site_meter_id").alias("meter_id"))
    kept = dedup_readings(t.readings.join(sites, "meter_id"), fields=("building_id", "watts", "seq"), unit="meter_id")
    return minute_bins(kept, ["meter_id"]).select(
        F.col("meter_id").alias("site_meter_id"), "ts", F.col("watts").alias("mains_w"))


def wide_predictions(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    t = _tables(spark, base_dir)
    decisions = dt.detector_decisions(dt.latest_scores(t.detector_scores), default=threshold)
    cols = []
    for a in DETECTED:
        k = appliance_key(a)
        hit = F.col("appliance") == a
        cols += [F.max(F.when(hit, F.col("proba"))).alias(f"{k}_proba"),
                 F.max(F.when(hit, F.col("pred_on"))).alias(f"{k}_on")]
    wide = decisions.groupBy("site_meter_id", "ts").agg(*cols)
    mains = _site_mains(t, appliance_catalog(t.meters))
    return wide.join(mains, ["site_meter_id", "ts"], "left")


def wide_prediction_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per supply and scored minute, written as CSV with the timestamp first."""
    wide = wide_predictions(spark, base_dir)
    path = run_dir(spark, "wide_prediction_export")
    first = ["ts"] + [c for c in wide.columns if c != "ts"]
    stores.write_series_csv(wide.select(*first), path)
    back = stores.read_series_csv(spark, path, wide.select(*first).schema)
    return back.select(*wide.columns)


WIDE_PREDICTION_EXPORT_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.MINUTES, q.CATALOG, d.SCORES, d.LATEST, d.DECISIONS,
    """SELECT w.*, m.watts AS mains_w FROM (
      SELECT site_meter_id, ts,
        max(proba) FILTER (WHERE appliance = 'kettle') AS kettle_proba,
        max(pred_on) FILTER (WHERE appliance = 'kettle') AS kettle_on,
        max(proba) FILTER (WHERE appliance = 'microwave') AS microwave_proba,
        max(pred_on) FILTER (WHERE appliance = 'microwave') AS microwave_on,
        max(proba) FILTER (WHERE appliance = 'fridge freezer') AS fridge_freezer_proba,
        max(pred_on) FILTER (WHERE appliance = 'fridge freezer') AS fridge_freezer_on,
        max(proba) FILTER (WHERE appliance = 'toaster') AS toaster_proba,
        max(pred_on) FILTER (WHERE appliance = 'toaster') AS toaster_on
      FROM decisions GROUP BY site_meter_id, ts) w
    LEFT JOIN (SELECT m.meter_id AS site_meter_id, m.ts, m.watts FROM minutes m
               JOIN catalog c ON c.meter_id = m.meter_id AND c.is_site) m USING (site_meter_id, ts)""")


def _kettle_scores(spark, base_dir):
    latest = current_scores(spark, base_dir)
    return latest.where(F.col("appliance") == "kettle").select("site_meter_id", "ts", "proba")


def probability_trace(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Kettle watts, detector probability and the threshold over time per supply."""
    pair = kettle_pair(spark, base_dir)
    joined = pair.join(_kettle_scores(spark, base_dir), ["site_meter_id", "ts"])
    return joined.select("site_meter_id", "ts", F.col("target_w").alias("kettle_w"), "proba",
                         F.lit(float(threshold)).alias("threshold")).orderBy("site_meter_id", "ts")


_PAIR_KETTLE_SCORES = (*q.ALIGNED_PAIR, q.KETTLE_PAIR, d.SCORES, d.LATEST)

PROBABILITY_TRACE_SQL = with_ctes(
    *_PAIR_KETTLE_SCORES,
    """SELECT k.site_meter_id, k.ts, k.target_w AS kettle_w, l.proba, 0.5 AS threshold
    FROM kpair k JOIN latest l ON l.site_meter_id = k.site_meter_id AND l.ts = k.ts AND l.appliance = 'kettle'""")


def decision_timeline(spark: SparkSession, base_dir: str, threshold: float | None = None,
                      threshold_path: str | None = None) -> DataFrame:
    """Scaled mains, kettle watts, probability, true state (> 10 W) and decision over time.

    The threshold is the argument, else the stored one at ``threshold_path``,
    else 0.5.
    """
    if threshold is None:
        threshold = stores.load_threshold(spark, threshold_path, default=0.5) if threshold_path else 0.5
    pair = kettle_pair(spark, base_dir)
    scale = quantile_scale_of(pair).select("site_meter_id", "scale")
    joined = pair.join(_kettle_scores(spark, base_dir), ["site_meter_id", "ts"]).join(scale, "site_meter_id")
    return joined.select("site_meter_id", "ts", (F.col("mains_w") / F.col("scale")).alias("mains_scaled"),
                         F.col("target_w").alias("kettle_w"), "proba",
                         ft.on_label(F.col("target_w"), 10.0, strict=True).alias("true_on"),
                         dt.decide(F.col("proba"), F.lit(float(threshold))).alias("pred_on"))


DECISION_TIMELINE_SQL = with_ctes(
    *_PAIR_KETTLE_SCORES,
    """sc AS (SELECT site_meter_id, greatest(1.0, quantile_cont(mains_w, 0.99)
                                         / greatest(1.0, quantile_cont(target_w, 0.99))) AS scale
             FROM kpair GROUP BY site_meter_id)""",
    """SELECT k.site_meter_id, k.ts, k.mains_w / sc.scale AS mains_scaled, k.target_w AS kettle_w, l.proba,
       CASE WHEN k.target_w > 10 THEN 1 ELSE 0 END AS true_on,
       CASE WHEN l.proba >= 0.5 THEN 1 ELSE 0 END AS pred_on
    FROM kpair k JOIN latest l ON l.site_meter_id = k.site_meter_id AND l.ts = k.ts AND l.appliance = 'kettle'
    JOIN sc ON sc.site_meter_id = k.site_meter_id""")
