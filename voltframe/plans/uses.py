"""Separate uses of appliances: how many the detector catches, misses and invents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.metrics import ratio
from voltframe.plans import detector_sql as d
from voltframe.plans.detector import CLEAN_SCORED, cleaned_scored
from voltframe.sql import with_ctes

GROUP = ["site_meter_id", "appliance"]


def use_number(on: Column, max_gap_minutes: int, w: Window) -> Column:
    """The number of the use a row belongs to, null for OFF rows.

    A use is a run of consecutive ON rows, each at most ``max_gap_minutes``
    after the one before.
    """
    since = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w))
    goes_on = F.coalesce(F.lag(on).over(w) & (since <= 60 * max_gap_minutes), F.lit(False))
    starts = F.sum(F.when(on & ~goes_on, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.when(on, starts)


def compare_uses(rows: DataFrame, max_gap_minutes: int = 3) -> DataFrame:
    """Per appliance: real uses and detections, how many of them meet, and how late a use is noticed.

    ``rows`` are minutes with ``label`` (truth) and ``pred_on_clean``. Each minute
    counts towards its real use and towards its detection in one grouping, which
    keeps the windows' partitioning by supply and appliance.
    """
    w = Window.partitionBy(*GROUP).orderBy("ts")
    real, found = F.col("label") == 1, F.col("pred_on_clean") == 1
    numbered = rows.select(*GROUP, "ts", real.alias("real"), found.alias("found"),
                           use_number(real, max_gap_minutes, w).alias("use"),
                           use_number(found, max_gap_minutes, w).alias("detection"))
    sides = F.array(
        F.struct(F.lit(True).alias("is_use"), F.col("use").alias("number"), F.col("found").alias("met")),
        F.struct(F.lit(False).alias("is_use"), F.col("detection").alias("number"), F.col("real").alias("met")))
    runs = numbered.select(*GROUP, "ts", F.inline(sides)).groupBy(*GROUP, "is_use", "number").agg(
        F.max("met").alias("met"),
        (F.unix_seconds(F.min(F.when(F.col("met"), F.col("ts")))) - F.unix_seconds(F.min("ts"))).alias("delay"))
    use = F.col("is_use") & F.col("number").isNotNull()
    detection = ~F.col("is_use") & F.col("number").isNotNull()
    totals = runs.groupBy("appliance").agg(
        F.count_if(use).alias("uses"), F.count_if(use & F.col("met")).alias("caught"),
        F.count_if(detection).alias("detections"), F.count_if(detection & ~F.col("met")).alias("false_detections"),
        (F.avg(F.when(use & F.col("met"), F.col("delay"))) / 60).alias("mean_delay_minutes"))
    return totals.select(
        "appliance", "uses", "caught", "detections", "false_detections",
        ratio(F.col("caught"), F.col("uses")).alias("event_recall"),
        ratio(F.col("detections") - F.col("false_detections"), F.col("detections")).alias("event_precision"),
        "mean_delay_minutes")


def activation_detection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caught, missed and invented uses of each appliance over all supplies, minutes without truth left out."""
    return compare_uses(cleaned_scored(spark, base_dir).where("truth_w is not null"))


def _uses_cte(name: str, on: str, met: str) -> str:
    return f"""{name} AS (
      SELECT site_meter_id, appliance, number, max({met}) AS met, min(ts) AS first_ts,
             min(ts) FILTER (WHERE {met} = 1) AS met_ts
      FROM (SELECT *, sum(CASE WHEN {on} = 1 AND NOT goes_on THEN 1 ELSE 0 END)
                        OVER (PARTITION BY site_meter_id, appliance ORDER BY ts) AS number
            FROM (SELECT *, coalesce(lag({on}) OVER w = 1 AND ts - lag(ts) OVER w <= INTERVAL 3 MINUTE, false) AS goes_on
                  FROM known WINDOW w AS (PARTITION BY site_meter_id, appliance ORDER BY ts)))
      WHERE {on} = 1 GROUP BY site_meter_id, appliance, number
    )"""


ACTIVATION_DETECTION_REPORT_SQL = with_ctes(
    *d.SCORED_BASE, d.DECISIONS, d.RUNS, d.CLEAN, CLEAN_SCORED,
    "known AS (SELECT * FROM cs WHERE truth_w IS NOT NULL)",
    _uses_cte("real_uses", "label", "pred_on_clean"), _uses_cte("found_uses", "pred_on_clean", "label"),
    """u AS (SELECT appliance, count(*) AS uses, sum(met) AS caught,
                  avg(date_diff('second', first_ts, met_ts) / 60.0) FILTER (WHERE met = 1) AS mean_delay_minutes
           FROM real_uses GROUP BY appliance)""",
    "f AS (SELECT appliance, count(*) AS detections, sum(1 - met) AS false_detections FROM found_uses GROUP BY appliance)",
    """n AS (SELECT appliance, coalesce(uses, 0) AS uses, coalesce(caught, 0) AS caught,
                  coalesce(detections, 0) AS detections, coalesce(false_detections, 0) AS false_detections,
                  mean_delay_minutes
           FROM (SELECT DISTINCT appliance FROM known) LEFT JOIN u USING (appliance) LEFT JOIN f USING (appliance))""",
    """SELECT appliance, uses, CAST(caught AS BIGINT) AS caught, detections,
              CAST(false_detections AS BIGINT) AS false_detections,
              CASE WHEN uses = 0 THEN 0.0 ELSE caught / uses END AS event_recall,
              CASE WHEN detections = 0 THEN 0.0 ELSE (detections - false_detections) / detections END AS event_precision,
              mean_delay_minutes
       FROM n""")
