"""Aligned one-minute tables: mains beside appliance channels, per supply.

Readings are restricted to the chosen channels (a join against the small
channel table) and to their supply's time slice before any shuffle.  The slices
come from a first look at the channels' reading times alone; their overall
bounds reach the scan, so files outside them are skipped.  After de-duplication
the rows are partitioned by supply; the supply holds at most a handful of
channels, so its minute rows are bounded by the length of the slice, and the
alignment, the gap filling and all feature windows run in that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import DETECTED, appliance_key
from voltframe.functions.timeutil import add_days, floor_minute
from voltframe.operators.catalog import meter_selection, site_meters, target_appliance
from voltframe.operators.readings import MINUTE_FIELDS, dedup_readings, densify, minute_bins, minute_values
from voltframe.session import materialize

MAINS = "mains"


def channel_minutes(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Dense minute rows of the chosen channel meters, keyed by supply.

    ``channels`` has ``meter_id``, ``site_meter_id`` and ``channel`` (plus any
    per-supply attribute columns, which are carried along).
    """
    extra = tuple(c for c in channels.columns if c not in ("meter_id",))
    chosen = readings.join(channels, "meter_id")
    kept = dedup_readings(chosen, carry=extra, fields=MINUTE_FIELDS, unit="site_meter_id")
    return minute_bins(kept, ["site_meter_id", "meter_id"],
                       carry=tuple(c for c in extra if c != "site_meter_id"))


def supply_slices(readings: DataFrame, channels: DataFrame, offset_days: float = 0.0,
                  length_days: float = 14.0) -> DataFrame:
    """The channels with their supply's slice ``[_start, _end)`` and ``_until``, its last minute there.

    ``_start`` is the first raw reading time of the supply's mains channel plus
    ``offset_days``.  ``_until`` is the latest minute in the slice that lies
    between any channel's first and last reading, whether or not it has one.
    Supplies without mains readings are left out.
    """
    seen = readings.select("meter_id", "ts").join(channels.select("meter_id"), "meter_id")
    times = seen.groupBy("meter_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    supply = Window.partitionBy("site_meter_id")
    mains = F.min(F.when(F.col("channel") == MAINS, F.col("_first"))).over(supply)
    sliced = channels.join(times, "meter_id").select(
        "*", add_days(mains, offset_days).alias("_start"), add_days(mains, offset_days + length_days).alias("_end"))
    first, last = floor_minute(F.col("_first")), floor_minute(F.col("_last"))
    before_end = floor_minute(F.timestamp_micros(F.unix_micros("_end") - 1))
    inside = (last >= F.col("_start")) & (first < F.col("_end"))
    until = F.max(F.when(inside, F.least(last, before_end))).over(supply)
    return sliced.withColumn("_until", until).drop("_first", "_last").where("_start is not null")


def sliced_minutes(readings: DataFrame, channels: DataFrame, offset_days: float = 0.0,
                   length_days: float = 14.0) -> DataFrame:
    """Mean watts per channel and minute within each supply's slice; minutes without readings are left out."""
    slices = materialize(supply_slices(readings, channels, offset_days, length_days))
    low, high = slices.agg(F.unix_micros(F.min("_start")), F.unix_micros(F.max("_end"))).first()
    within = readings.where((F.col("ts") >= F.timestamp_micros(F.lit(low or 0)))
                            & (F.col("ts") < F.timestamp_micros(F.lit((high or 0) + 60_000_000))))
    minute = floor_minute(F.col("ts"))
    chosen = within.join(slices, "meter_id").where((minute >= F.col("_start")) & (minute < F.col("_end")))
    carry = tuple(c for c in slices.columns if c not in ("meter_id", "_start", "_end"))
    kept = dedup_readings(chosen, carry=carry, fields=MINUTE_FIELDS, unit="site_meter_id")
    return minute_values(kept, ["site_meter_id", "meter_id"], carry=carry)


def time_slice(minutes: DataFrame, readings: DataFrame, catalog: DataFrame, offset_days: float = 0.0,
               length_days: float = 14.0) -> DataFrame:
    """Minute rows of every meter of a supply within the supply's span.

    ``minutes`` are per-meter rows (``meter_id``, ``ts``, ``watts``).  The
    per-supply start is a small aggregate over the site meters' ``readings``,
    joined back, so a supply with very many sub-meters is not forced into one
    partition and minutes are made once.
    """
    supply_of = catalog.select("meter_id", "site_meter_id", "is_site")
    rows = minutes.join(supply_of, "meter_id")
    sites = catalog.where(F.col("is_site")).select("meter_id")
    starts = (readings.join(sites, "meter_id").groupBy(F.col("meter_id").alias("site_meter_id"))
              .agg(F.min("ts").alias("_first")))
    return (rows.join(starts, "site_meter_id")
            .where((F.col("ts") >= add_days(F.col("_first"), offset_days))
                   & (F.col("ts") < add_days(F.col("_first"), offset_days + length_days)))
            .select("site_meter_id", "meter_id", "ts", "watts"))


def pair_channels(catalog: DataFrame, preferred: str = "kettle") -> DataFrame:
    """Mains and target channel per supply, with the target type as an attribute."""
    target = target_appliance(catalog, preferred)
    mains = target.select(F.col("site_meter_id").alias("meter_id"), "site_meter_id",
                          F.lit(MAINS).alias("channel"), "target")
    appliance = target.select("meter_id", "site_meter_id", F.lit("target").alias("channel"), "target")
    return mains.unionByName(appliance)


def pair_table(readings: DataFrame, catalog: DataFrame, offset_days: float = 0.0,
               length_days: float = 14.0, preferred: str = "kettle") -> DataFrame:
    """Mains power beside the target appliance's power, minutes where both exist."""
    sliced = sliced_minutes(readings, pair_channels(catalog, preferred), offset_days, length_days)
    aligned = sliced.groupBy("site_meter_id", "building_id", "target", "ts").agg(
        F.max(F.when(F.col("channel") == MAINS, F.col("watts"))).alias("mains_w"),
        F.max(F.when(F.col("channel") == "target", F.col("watts"))).alias("target_w"))
    return (aligned.where(F.col("mains_w").isNotNull() & F.col("target_w").isNotNull())
            .select("site_meter_id", "building_id", "ts", "target", "mains_w", "target_w"))


def multi_channels(catalog: DataFrame, appliances=DETECTED) -> DataFrame:
    """Mains of every supply plus its first meter of each detected appliance."""
    mains = site_meters(catalog).select(F.col("site_meter_id").alias("meter_id"), "site_meter_id",
                                        F.lit(MAINS).alias("channel"))
    chosen = meter_selection(catalog, appliances).select(
        "meter_id", "site_meter_id", F.col("appliance").alias("channel"))
    return mains.unionByName(chosen)


def forward_fill(col: str, limit: int, w: Window) -> F.Column:
    """Carry the last value forward over at most ``limit`` null rows."""
    return F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(-limit, 0))


def multi_table(readings: DataFrame, catalog: DataFrame, appliances=DETECTED,
                offset_days: float = 0.0, length_days: float = 14.0,
                fill_limit: int = 2) -> DataFrame:
    """Mains and one column per detected appliance on a dense minute grid.

    Grid: every minute between the supply's earliest and latest channel
    minute.  Each column is forward filled over at most ``fill_limit`` grid
    rows, then rows still lacking mains are dropped.  An appliance a supply
    has no meter for is an all-null column.
    """
    names = [a.strip().lower() for a in appliances]
    sliced = sliced_minutes(readings, multi_channels(catalog, names), offset_days, length_days)
    cols = {MAINS: "mains_w", **{n: f"{appliance_key(n)}_w" for n in names}}
    wide = sliced.groupBy("site_meter_id", "building_id", "_until", "ts").agg(
        *[F.max(F.when(F.col("channel") == ch, F.col("watts"))).alias(out) for ch, out in cols.items()])
    grid = densify(wide, ["site_meter_id"], values=list(cols.values()), until="_until")
    w = Window.partitionBy("site_meter_id").orderBy("ts")
    filled = grid.select("site_meter_id", "building_id", "ts",
                         *[forward_fill(c, fill_limit, w).alias(c) for c in cols.values()])
    return filled.where(F.col("mains_w").isNotNull())


def missing_appliances(catalog: DataFrame, appliances=DETECTED) -> DataFrame:
    """Per supply, the detected appliances it has no meter for (empty array when none)."""
    names = [a.strip().lower() for a in appliances]
    have = meter_selection(catalog, names).groupBy("site_meter_id").agg(
        F.collect_set("appliance").alias("_have"))
    sites = site_meters(catalog).join(have, "site_meter_id", "left")
    wanted = F.array(*[F.lit(n) for n in names])
    return sites.select("site_meter_id", "building_id",
                        F.array_except(wanted, F.coalesce(F.col("_have"), F.array().cast("array<string>")))
                        .alias("missing"))


def gap_fill(minutes: DataFrame, limit: int = 2) -> DataFrame:
    """Forward fill each site meter's dense minute series over short gaps.

    ``minutes`` are per-meter dense rows restricted to site meters; the window
    is partitioned by meter, matching the minute aggregation's partitioning.
    """
    w = Window.partitionBy("meter_id").orderBy("ts")
    return minutes.select(F.col("meter_id").alias("site_meter_id"), "ts", "watts",
                          forward_fill("watts", limit, w).alias("watts_filled"))
