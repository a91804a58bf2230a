"""Energy and activation reports built on the aligned and cleaned tables.

``supply_energy_breakdown`` turns the aligned multi-appliance minutes into
daily energy per channel, with the part of mains that no sub-meter explains;
``appliance_activation_events`` turns cleaned detector decisions into one row
per ON period; ``appliance_energy_estimate`` attributes mains energy to the
appliances the detector holds ON and sets it beside the sub-meter energy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import DETECTED, appliance_key
from voltframe.operators import runs as rn
from voltframe.plans import detector_sql as d
from voltframe.plans import shared_sql as q
from voltframe.plans.detector import cleaned
from voltframe.plans.ingest import aligned_multi
from voltframe.session import materialize
from voltframe.sql import with_ctes

# Watt-minutes per kilowatt-hour.
WATT_MINUTES_PER_KWH = 60_000.0


def supply_energy_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily kWh per supply for mains, each detected appliance and the unmetered remainder.

    Each aligned row is one minute; missing appliance values count as no
    energy for that appliance and as unexplained energy of mains.
    """
    multi = aligned_multi(spark, base_dir)
    apps = [f"{appliance_key(a)}_w" for a in DETECTED]
    explained = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in apps), F.lit(0.0))
    entries = [F.struct(F.lit("mains").alias("channel"), F.col("mains_w").alias("w"))]
    entries += [F.struct(F.lit(a).alias("channel"), F.col(f"{appliance_key(a)}_w").alias("w")) for a in DETECTED]
    entries += [F.struct(F.lit("unmetered").alias("channel"), (F.col("mains_w") - explained).alias("w"))]
    long = multi.select("site_meter_id", F.to_date("ts").alias("day"), F.inline(F.array(*entries)))
    return long.groupBy("site_meter_id", "day", "channel").agg(
        (F.sum("w") / WATT_MINUTES_PER_KWH).alias("energy_kwh"), F.count("w").alias("minutes"))


SUPPLY_ENERGY_BREAKDOWN_SQL = with_ctes(
    *q.ALIGNED_MULTI,
    """long AS (
      SELECT site_meter_id, CAST(ts AS DATE) AS day, 'mains' AS channel, mains_w AS w FROM multi
      UNION ALL SELECT site_meter_id, CAST(ts AS DATE), 'kettle', kettle_w FROM multi
      UNION ALL SELECT site_meter_id, CAST(ts AS DATE), 'microwave', microwave_w FROM multi
      UNION ALL SELECT site_meter_id, CAST(ts AS DATE), 'fridge freezer', fridge_freezer_w FROM multi
      UNION ALL SELECT site_meter_id, CAST(ts AS DATE), 'toaster', toaster_w FROM multi
      UNION ALL SELECT site_meter_id, CAST(ts AS DATE), 'unmetered',
        mains_w - coalesce(kettle_w, 0) - coalesce(microwave_w, 0) - coalesce(fridge_freezer_w, 0)
                - coalesce(toaster_w, 0) FROM multi
    )""",
    """SELECT site_meter_id, day, channel, sum(w) / 60000.0 AS energy_kwh, count(w) AS minutes
    FROM long GROUP BY site_meter_id, day, channel""")


def appliance_activation_events(spark: SparkSession, base_dir: str, min_len: int = 2) -> DataFrame:
    """One row per cleaned ON period: start, end, minutes and probability summary."""
    clean = cleaned(spark, base_dir, min_len=min_len)
    runs = rn.state_runs(clean, state="pred_on_clean")
    on = runs.where(F.col("pred_on_clean") == 1)
    return on.groupBy("site_meter_id", "appliance", "run_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_minutes"),
        F.avg("proba").alias("mean_proba"), F.max("proba").alias("max_proba"))


APPLIANCE_ACTIVATION_EVENTS_SQL = with_ctes(
    d.SCORES, d.LATEST, d.DECISIONS, d.RUNS, d.CLEAN,
    """cruns AS (
      SELECT *, sum(chg) OVER (PARTITION BY site_meter_id, appliance ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
      FROM (SELECT *, CASE WHEN lag(pred_on_clean) OVER (PARTITION BY site_meter_id, appliance ORDER BY ts)
                               IS NOT DISTINCT FROM pred_on_clean THEN 0 ELSE 1 END AS chg FROM clean)
    )""",
    """SELECT site_meter_id, appliance, CAST(run_id AS BIGINT) AS run_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_minutes, avg(proba) AS mean_proba, max(proba) AS max_proba
    FROM cruns WHERE pred_on_clean = 1 GROUP BY site_meter_id, appliance, run_id""")


def appliance_energy_estimate(spark: SparkSession, base_dir: str, threshold: float = 0.5, min_len: int = 2,
                              base_quantile: float = 0.1) -> DataFrame:
    """Daily energy per supply and appliance as the detector sees it, beside the sub-meter's energy.

    In every aligned minute that the cleaned detector decision holds an
    appliance ON, the mains power above the supply's base load of that day is
    split evenly among the appliances ON in that minute.  The base load is the
    day's ``base_quantile`` of mains power (an exact percentile over at most
    1440 minutes per supply and day).  ON minutes without an aligned mains
    row carry no power to attribute and are not counted.  Metered energy is
    the appliance's own sub-meter power over the day's aligned minutes; it is
    null where the supply has no sub-meter for the appliance.
    """
    # The aligned minutes feed the base load, the attribution and the metered sums.
    multi = materialize(aligned_multi(spark, base_dir).withColumn("day", F.to_date("ts")))
    base = multi.groupBy("site_meter_id", "day").agg(F.percentile("mains_w", base_quantile).alias("base_w"))
    on = (cleaned(spark, base_dir, threshold=threshold, min_len=min_len)
          .where(F.col("pred_on_clean") == 1)
          .select("site_meter_id", F.date_trunc("minute", "ts").alias("ts"), "appliance"))
    on = on.withColumn("n_on", F.count(F.lit(1)).over(Window.partitionBy("site_meter_id", "ts")))
    above = F.greatest(F.coalesce(F.col("mains_w") - F.col("base_w"), F.lit(0.0)), F.lit(0.0))
    estimated = (on.join(multi.select("site_meter_id", "ts", "day", "mains_w"), ["site_meter_id", "ts"])
                 .join(base, ["site_meter_id", "day"])
                 .groupBy("site_meter_id", "day", "appliance")
                 .agg(F.count(F.lit(1)).alias("on_minutes"),
                      (F.sum(above / F.col("n_on")) / WATT_MINUTES_PER_KWH).alias("estimated_kwh")))
    entries = [F.struct(F.lit(a).alias("appliance"), F.col(f"{appliance_key(a)}_w").alias("w")) for a in DETECTED]
    metered = (multi.select("site_meter_id", "day", F.inline(F.array(*entries))).where(F.col("w").isNotNull())
               .groupBy("site_meter_id", "day", "appliance")
               .agg((F.sum("w") / WATT_MINUTES_PER_KWH).alias("metered_kwh")))
    both = estimated.join(metered, ["site_meter_id", "day", "appliance"], "full")
    est = F.coalesce(F.col("estimated_kwh"), F.lit(0.0))
    return both.select("site_meter_id", "day", "appliance",
                       F.coalesce(F.col("on_minutes"), F.lit(0)).cast("long").alias("on_minutes"),
                       est.alias("estimated_kwh"), "metered_kwh",
                       (est - F.col("metered_kwh")).alias("error_kwh"))


APPLIANCE_ENERGY_ESTIMATE_SQL = with_ctes(
    *q.ALIGNED_MULTI, d.SCORES, d.LATEST, d.DECISIONS, d.RUNS, d.CLEAN,
    """m AS (SELECT *, CAST(ts AS DATE) AS day FROM multi)""",
    """base AS (SELECT site_meter_id, day, quantile_cont(mains_w, 0.1) AS base_w FROM m GROUP BY site_meter_id, day)""",
    """onm AS (
      SELECT site_meter_id, date_trunc('minute', ts) AS ts, appliance,
             count(*) OVER (PARTITION BY site_meter_id, date_trunc('minute', ts)) AS n_on
      FROM clean WHERE pred_on_clean = 1
    )""",
    """est AS (
      SELECT o.site_meter_id, m.day, o.appliance, count(*) AS on_minutes,
             sum(greatest(coalesce(m.mains_w - b.base_w, 0.0), 0.0) / o.n_on) / 60000.0 AS estimated_kwh
      FROM onm o JOIN m ON o.site_meter_id = m.site_meter_id AND o.ts = m.ts
      JOIN base b ON b.site_meter_id = m.site_meter_id AND b.day = m.day
      GROUP BY o.site_meter_id, m.day, o.appliance
    )""",
    """met AS (
      SELECT site_meter_id, day, appliance, sum(w) / 60000.0 AS metered_kwh FROM (
        SELECT site_meter_id, day, 'kettle' AS appliance, kettle_w AS w FROM m
        UNION ALL SELECT site_meter_id, day, 'microwave', microwave_w FROM m
        UNION ALL SELECT site_meter_id, day, 'fridge freezer', fridge_freezer_w FROM m
        UNION ALL SELECT site_meter_id, day, 'toaster', toaster_w FROM m
      ) WHERE w IS NOT NULL GROUP BY site_meter_id, day, appliance
    )""",
    """SELECT coalesce(e.site_meter_id, t.site_meter_id) AS site_meter_id, coalesce(e.day, t.day) AS day,
       coalesce(e.appliance, t.appliance) AS appliance, CAST(coalesce(e.on_minutes, 0) AS BIGINT) AS on_minutes,
       coalesce(e.estimated_kwh, 0.0) AS estimated_kwh, t.metered_kwh,
       coalesce(e.estimated_kwh, 0.0) - t.metered_kwh AS error_kwh
    FROM est e FULL OUTER JOIN met t
      ON e.site_meter_id = t.site_meter_id AND e.day = t.day AND e.appliance = t.appliance""")
