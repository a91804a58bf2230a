"""Reports over all buildings: when appliances are used, and when meters fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import DEFAULT_ON_WATTS, ON_WATTS, setting
from voltframe.functions.timeutil import floor_minute
from voltframe.operators import readings as rd
from voltframe.operators.catalog import appliance_catalog
from voltframe.plans import shared_sql as q
from voltframe.plans.detector_sql import LIMIT_CASE
from voltframe.plans.energy import WATT_MINUTES_PER_KWH
from voltframe.plans.ingest import _tables
from voltframe.sql import with_ctes


def local_time(ts: Column, zone: Column) -> Column:
    """The clock time of an instant in a named zone; UTC where the zone is null or unknown."""
    known = (F.trim(zone) != "") & F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull()
    return F.from_utc_timestamp(ts, F.when(known, zone).otherwise(F.lit("UTC")))


def appliance_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes, ON share and energy of each appliance type by hour of the local day."""
    t = _tables(spark, base_dir)
    subs = appliance_catalog(t.meters).where(~F.col("is_site")).select("meter_id", "building_id", "type")
    zones = t.buildings.select("building_id", "timezone")
    subs = subs.join(zones, "building_id", "left").select("meter_id", "type", "timezone")
    kept = rd.dedup_readings(t.readings.join(subs.select("meter_id"), "meter_id", "left_semi"), fields=rd.MINUTE_FIELDS)
    watts = rd.coerce_watts(F.col("watts"))
    minutes = (
        kept.groupBy("meter_id", floor_minute("ts").alias("ts"))
        .agg(F.avg(watts).alias("watts"))
        .where("watts is not null")
    )
    on = F.col("watts") >= setting(ON_WATTS, F.col("type"), DEFAULT_ON_WATTS)
    profile = minutes.join(subs, "meter_id").groupBy("type", F.hour(local_time(F.col("ts"), F.col("timezone"))).alias("local_hour")).agg(
        F.count("*").alias("n_minutes"), F.count_if(on).alias("on_minutes"),
        (F.sum("watts") / WATT_MINUTES_PER_KWH).alias("energy_kwh"))
    return profile.select("type", "local_hour", "n_minutes", "on_minutes",
                          (F.col("on_minutes") / F.col("n_minutes")).alias("on_share"), "energy_kwh")


APPLIANCE_USAGE_PROFILE_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.CATALOG,
    f"""m AS (SELECT type AS appliance, watts,
                  hour(timezone(coalesce(timezone, 'UTC'), timezone('UTC', ts))) AS local_hour
           FROM bins JOIN catalog c USING (meter_id) LEFT JOIN buildings b ON b.building_id = c.building_id
           WHERE NOT is_site AND watts IS NOT NULL)""",
    f"""n AS (SELECT appliance AS type, CAST(local_hour AS INTEGER) AS local_hour, count(*) AS n_minutes,
                  count(*) FILTER (WHERE watts >= {LIMIT_CASE}) AS on_minutes, sum(watts) / 60000.0 AS energy_kwh
           FROM m GROUP BY appliance, local_hour)""",
    "SELECT type, local_hour, n_minutes, on_minutes, on_minutes / n_minutes AS on_share, energy_kwh FROM n")


def meter_outages(spark: SparkSession, base_dir: str, limit: int = 2) -> DataFrame:
    """Stretches of more than ``limit`` minutes without a reading, and how much of each the whole supply was silent.

    Only the minutes in which a meter starts or stops sending are kept, few beside all
    its minutes. Along them, the meters of a supply that send are counted, and its
    silent minutes added up; the sums at both ends of an outage tell how many lie within it.
    """
    t = _tables(spark, base_dir)
    supply = appliance_catalog(t.meters).select("meter_id", "site_meter_id")
    heard = t.readings.select("meter_id", floor_minute("ts").alias("ts"))
    turns = sending_turns(heard).join(supply, "meter_id", "left").withColumn("site_meter_id", F.coalesce("site_meter_id", "meter_id"))
    # Found and dealt out once, for the sums and for the join with them.
    turns = turns.where("site_meter_id is not null and ts is not null").repartition("site_meter_id", "ts")
    started, stopped = (F.count(F.when(F.col("sends") == sends, F.col("meter_id"))) for sends in (True, False))
    along = Window.partitionBy("site_meter_id").orderBy("ts")
    supplies = turns.groupBy("site_meter_id", "ts").agg((started - stopped).alias("change"))
    supplies = supplies.withColumn("sending", F.sum("change").over(along))
    silence = F.when(F.lag("sending").over(along) == 0, minutes_between(F.lag("ts").over(along), F.col("ts"))).otherwise(0)
    supplies = supplies.withColumn("silence", silence).select("site_meter_id", "ts", F.sum("silence").over(along).alias("down"))
    order = Window.partitionBy("meter_id").orderBy("ts")
    outages = turns.join(supplies, ["site_meter_id", "ts"]).select(
        "meter_id", "site_meter_id", "sends", F.lag("ts").over(order).alias("start_ts"), F.col("ts").alias("end_ts"),
        (F.col("down") - F.lag("down").over(order)).alias("supply_down_minutes"))
    n_minutes = minutes_between(F.col("start_ts"), F.col("end_ts"))
    return outages.withColumn("n_minutes", n_minutes).where(F.col("sends") & (F.col("n_minutes") > limit)).select(
        "meter_id", "site_meter_id", "start_ts", "end_ts", "n_minutes", "supply_down_minutes")


def minutes_between(start: Column, end: Column) -> Column:
    return F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / 60)


def sending_turns(heard: DataFrame) -> DataFrame:
    """The minutes in which a meter starts to send (``sends``), and those in which it has just stopped.

    Every minute heard (``meter_id``, ``ts``; repeats are allowed) is put beside the
    one after it. Where both kinds meet, the meter goes on sending.
    """
    following = F.timestamp_seconds(F.unix_seconds("ts") + 60)
    marks = F.array(F.struct("ts", F.lit(True).alias("sends")), F.struct(following.alias("ts"), F.lit(False).alias("sends")))
    marked = heard.select("meter_id", F.inline(marks)).groupBy("meter_id", "ts")
    return marked.agg(F.min("sends").alias("sends"), F.max("sends").alias("any")).where("sends = any").drop("any")


METER_OUTAGES_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.CATALOG,
    "heard AS (SELECT b.meter_id, b.ts, coalesce(c.site_meter_id, b.meter_id) AS site FROM bins b LEFT JOIN catalog c USING (meter_id))",
    """gaps AS (SELECT meter_id, site, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) + INTERVAL 1 MINUTE AS start_ts,
                     ts AS end_ts FROM heard)""",
    "outages AS (SELECT *, date_diff('minute', start_ts, end_ts) AS n FROM gaps WHERE date_diff('minute', start_ts, end_ts) > 2)",
    """SELECT o.meter_id, o.site AS site_meter_id, o.start_ts, o.end_ts, o.n AS n_minutes,
              o.n - (SELECT count(DISTINCT h.ts) FROM heard h
                     WHERE h.site = o.site AND h.ts >= o.start_ts AND h.ts < o.end_ts) AS supply_down_minutes
       FROM outages o""")
