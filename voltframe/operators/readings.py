"""Raw readings to clean one-minute series.

Plan shape: readings are hash-partitioned once by the unit key (the meter, or
the supply when several channels are aligned).  De-duplication, the minute
aggregate, the dense minute grid and every later window over that key reuse
that partitioning, so all readings are shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.timeutil import floor_minute
from voltframe.functions.watts import coerce_watts

READING_COLUMNS = ["meter_id", "building_id", "ts", "watts", "seq", "received_at"]


MINUTE_FIELDS = ("building_id", "watts", "seq")


def dedup_readings(readings: DataFrame, carry: tuple[str, ...] = (),
                   fields: tuple[str, ...] = ("building_id", "watts", "seq", "received_at"),
                   unit: str | None = None) -> DataFrame:
    """Keep the first-sent reading (smallest ``seq``) per meter and timestamp.

    Exact copies share a ``seq`` and collapse.  De-duplication comes before
    parsing: a junk first value wins over a valid later one.  ``carry`` names
    extra columns that depend on the meter only (such as ``site_meter_id``);
    ``fields`` the reading columns to keep (fewer columns, smaller scan and shuffle).
    With ``unit``, the meter or a column that depends on it, rows are partitioned
    by that column for steps that need all rows of a unit together.
    """
    keys = list(dict.fromkeys([*([unit] if unit else []), "meter_id", "ts"]))
    keep = [c for c in (*fields, *carry) if c not in keys]
    rows = readings.select(*dict.fromkeys([*keys, *keep, "seq"])).repartition(unit) if unit else readings
    kept = rows.groupBy(*keys).agg(F.min_by(F.struct(*keep), F.col("seq")).alias("_r"))
    return kept.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in keep])


def parsed_readings(readings: DataFrame) -> DataFrame:
    """Every raw row with its parsed watts value; repeats are kept."""
    value = coerce_watts(F.col("watts"))
    return readings.select("seq", "meter_id", "ts", value.alias("watts_value"),
                           value.isNotNull().alias("valid"))


def minute_values(kept: DataFrame, unit: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Mean watts per meter and minute of already de-duplicated readings.

    ``unit`` starts with the column that ``kept`` is partitioned by
    (``["meter_id"]`` or ``["site_meter_id", "meter_id"]``; see
    ``dedup_readings``), so neither this nor later windows need a second shuffle.
    """
    keys = list(dict.fromkeys([*unit, "meter_id", "building_id", *carry]))
    return (kept.withColumn("_w", coerce_watts(F.col("watts")))
            .groupBy(*keys, floor_minute(F.col("ts")).alias("ts"))
            .agg(F.avg("_w").alias("watts"), F.count(F.lit(1)).alias("n_readings")))


def minute_bins(kept: DataFrame, unit: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """``minute_values`` and the empty minutes between each meter's first and last one."""
    return densify(minute_values(kept, unit, carry), list(dict.fromkeys([*unit, "meter_id"])),
                   values=["watts"], zero=["n_readings"])


def densify(df: DataFrame, keys: list[str], values: list[str], zero: list[str] = (),
            ts: str = "ts", until: str | None = None) -> DataFrame:
    """Add the empty minutes between each key's first and last row.

    With ``until``, a column with a time fixed per key, they go on up to that minute.

    Each row is expanded into itself plus the empty minutes up to the next
    row of its key (found with ``lead``), so no grid table or join is needed.
    Generated rows have null ``values`` and 0 in ``zero`` columns; other
    columns (keys and attributes fixed per key) are copied.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = F.lead(ts).over(w)
    after = ((F.unix_seconds(F.col(until)) - F.unix_seconds(F.col(ts))) / 60).cast("int") if until else F.lit(0)
    gap = F.when(nxt.isNull(), after).otherwise(
        ((F.unix_seconds(nxt) - F.unix_seconds(F.col(ts))) / 60).cast("int") - 1)
    staged = df.withColumn("_gap", F.greatest(gap, F.lit(0)))
    spread = staged.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_gap"))))
    first = F.col("_k") == 0
    cols = []
    for c in df.columns:
        if c == ts:
            cols.append(F.timestamp_micros(F.unix_micros(F.col(ts)) + F.col("_k").cast("long") * 60_000_000)
                        .alias(ts))
        elif c in values:
            cols.append(F.when(first, F.col(c)).alias(c))
        elif c in zero:
            cols.append(F.when(first, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return spread.select(*cols)


def minute_means(readings: DataFrame) -> DataFrame:
    """One-minute mean power of every meter, empty minutes inside its span included."""
    kept = dedup_readings(readings, fields=MINUTE_FIELDS, unit="meter_id")
    minutes = minute_bins(kept, ["meter_id"])
    return minutes.select("meter_id", "building_id", "ts", "watts", "n_readings")


def series_timeframe(readings: DataFrame) -> DataFrame:
    """First and last reading time, row counts and valid kept rows per meter."""
    per_ts = readings.groupBy("meter_id", "ts").agg(
        F.max("building_id").alias("building_id"),
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.col("watts"), F.col("seq")).alias("watts"))
    return per_ts.groupBy("meter_id").agg(
        F.max("building_id").alias("building_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_ts"),
        F.count(coerce_watts(F.col("watts"))).alias("n_valid"))
