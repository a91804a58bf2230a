"""Jobs that turn raw readings and the catalog into clean, aligned minute tables.

Each job takes the Spark session and the folder holding the metering tables
and returns a DataFrame.  ``*_SQL`` constants state the same results in
DuckDB SQL; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe.functions.timeutil import to_utc, zoned_text
from voltframe.operators import align as al
from voltframe.operators import catalog as cat
from voltframe.operators import readings as rd
from voltframe.plans import shared_sql as q
from voltframe.session import prepare, run_dir
from voltframe.sources.stores import read_series_csv, write_series_csv
from voltframe.sources.tables import Tables
from voltframe.sql import with_ctes

PAIR_SCHEMA = T.StructType([
    T.StructField("site_meter_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("target", T.StringType()),
    T.StructField("mains_w", T.DoubleType()),
    T.StructField("target_w", T.DoubleType()),
])


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- catalog

def appliance_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every meter with its normalized type, instance label and supply; fails on an empty catalog."""
    t = _tables(spark, base_dir)
    meters = t.meters
    cat.require_meters(meters)
    return cat.appliance_catalog(meters).drop("is_site")


APPLIANCE_CATALOG_SQL = with_ctes(
    q.CATALOG,
    "SELECT meter_id, building_id, site_meter_id, catalog_pos, type, instance_label FROM catalog")


def meter_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """First meter of each detected appliance per supply."""
    t = _tables(spark, base_dir)
    return cat.meter_selection(cat.appliance_catalog(t.meters))


METER_SELECTION_SQL = with_ctes(q.CATALOG, q.SELECTION, "SELECT * FROM selection")


def target_appliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The appliance modelled per supply: the kettle if present, else the first listed."""
    t = _tables(spark, base_dir)
    return cat.target_appliance(cat.appliance_catalog(t.meters)).drop("building_id")


TARGET_APPLIANCE_SQL = with_ctes(q.CATALOG, q.TARGET, "SELECT * FROM target")


# ---------------------------------------------------------------- readings

def reading_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-sent reading per meter and timestamp, watts still as text."""
    t = _tables(spark, base_dir)
    return rd.dedup_readings(t.readings).select(*rd.READING_COLUMNS)


READING_DEDUP_SQL = with_ctes(q.READINGS_UTC, q.KEPT_READINGS, "SELECT * FROM kept")


def watts_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw reading with its watts parsed as a number (null when unparseable)."""
    t = _tables(spark, base_dir)
    return rd.parsed_readings(t.readings)


WATTS_COERCION_SQL = with_ctes(
    q.READINGS_UTC,
    f"SELECT seq, meter_id, ts, w AS watts_value, w IS NOT NULL AS valid "
    f"FROM (SELECT *, {q.parse_watts('watts')} AS w FROM r)")


def minute_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute mean power of every meter, empty minutes inside its span included."""
    t = _tables(spark, base_dir)
    return rd.minute_means(t.readings)


MINUTE_MEANS_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.MINUTES,
    "SELECT meter_id, building_id, ts, watts, n_readings FROM minutes")


def series_timeframe(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last reading time and row counts of each meter."""
    t = _tables(spark, base_dir)
    return rd.series_timeframe(t.readings)


SERIES_TIMEFRAME_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS,
    f"""SELECT a.meter_id, a.building_id, a.first_ts, a.last_ts, a.n_rows, a.n_distinct_ts, v.n_valid
    FROM (SELECT meter_id, max(building_id) AS building_id, min(ts) AS first_ts, max(ts) AS last_ts,
                 count(*) AS n_rows, count(DISTINCT ts) AS n_distinct_ts FROM r GROUP BY meter_id) a
    JOIN (SELECT meter_id, count({q.parse_watts('watts')}) AS n_valid FROM kept GROUP BY meter_id) v
    USING (meter_id)""")


def time_slice(spark: SparkSession, base_dir: str, offset_days: float = 0.0,
               length_days: float = 14.0) -> DataFrame:
    """Minute rows of each supply's meters within the span from its first mains reading."""
    t = _tables(spark, base_dir)
    catalog = cat.appliance_catalog(t.meters)
    kept = rd.dedup_readings(t.readings, fields=rd.MINUTE_FIELDS, unit="meter_id")
    minutes = rd.minute_bins(kept, ["meter_id"])
    return al.time_slice(minutes, t.readings, catalog, offset_days, length_days)


TIME_SLICE_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.MINUTES, q.CATALOG, q.SLICED,
    "SELECT site_meter_id, meter_id, ts, watts FROM sliced")


def gap_fill(spark: SparkSession, base_dir: str, limit: int = 2) -> DataFrame:
    """Site meters' dense minute series with gaps of up to ``limit`` minutes filled forward."""
    t = _tables(spark, base_dir)
    sites = cat.site_meters(cat.appliance_catalog(t.meters)).select(F.col("site_meter_id").alias("meter_id"))
    kept = rd.dedup_readings(t.readings.join(sites, "meter_id"), fields=rd.MINUTE_FIELDS, unit="meter_id")
    minutes = rd.minute_bins(kept, ["meter_id"])
    return al.gap_fill(minutes, limit)


GAP_FILL_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.MINUTES, q.CATALOG,
    """SELECT m.meter_id AS site_meter_id, m.ts, m.watts,
       coalesce(m.watts, lag(m.watts, 1) OVER w, lag(m.watts, 2) OVER w) AS watts_filled
    FROM minutes m JOIN catalog c ON c.meter_id = m.meter_id AND c.is_site
    WINDOW w AS (PARTITION BY m.meter_id ORDER BY m.ts)""")


# ---------------------------------------------------------------- aligned tables

def aligned_pair(spark: SparkSession, base_dir: str, offset_days: float = 0.0,
                 length_days: float = 14.0, preferred: str = "kettle") -> DataFrame:
    """The aligned pair table as a lazy DataFrame (no write)."""
    t = _tables(spark, base_dir)
    return al.pair_table(t.readings, cat.appliance_catalog(t.meters), offset_days, length_days, preferred)


def kettle_pair(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Pair rows of supplies whose modelled appliance is a kettle."""
    return aligned_pair(spark, base_dir, **kw).where(F.col("target") == "kettle")


def write_ordered(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write rows ordered by supply and time (range-partitioned, sorted files)."""
    (df.orderBy("site_meter_id", "ts").write.mode("overwrite").format(fmt)
     .options(**options).save(path))


def pair_table(spark: SparkSession, base_dir: str, offset_days: float = 0.0,
               length_days: float = 14.0) -> DataFrame:
    """Build, write (ordered by supply and time) and read back the aligned pair table."""
    df = aligned_pair(spark, base_dir, offset_days, length_days)
    path = run_dir(spark, "pair_table")
    write_ordered(df.select(*PAIR_SCHEMA.fieldNames()), path)
    return spark.read.schema(PAIR_SCHEMA).parquet(path)


PAIR_TABLE_SQL = with_ctes(*q.ALIGNED_PAIR, "SELECT * FROM pair")


def aligned_multi(spark: SparkSession, base_dir: str, offset_days: float = 0.0,
                  length_days: float = 14.0) -> DataFrame:
    t = _tables(spark, base_dir)
    return al.multi_table(t.readings, cat.appliance_catalog(t.meters),
                          offset_days=offset_days, length_days=length_days)


def multi_table(spark: SparkSession, base_dir: str, offset_days: float = 0.0,
                length_days: float = 14.0) -> DataFrame:
    """Build and write the aligned multi-appliance table; appliances missing per supply are logged.

    The missing-appliance report is written beside the table as ``missing``.
    """
    t = _tables(spark, base_dir)
    catalog = cat.appliance_catalog(t.meters)
    df = al.multi_table(t.readings, catalog, offset_days=offset_days, length_days=length_days)
    path = run_dir(spark, "multi_table")
    write_ordered(df, f"{path}/table")
    al.missing_appliances(catalog).write.mode("overwrite").parquet(f"{path}/missing")
    return spark.read.parquet(f"{path}/table")


MULTI_TABLE_SQL = with_ctes(*q.ALIGNED_MULTI, "SELECT * FROM multi")


# ---------------------------------------------------------------- zone-aware text

def utc_timestamp_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render kept readings' times as zone-aware text (junk every 97th seq) and parse back to UTC."""
    t = _tables(spark, base_dir)
    kept = rd.dedup_readings(t.readings, fields=("building_id", "seq")).select("seq", "ts", "building_id")
    zones = t.buildings.select("building_id", "timezone")
    text = F.when(F.col("seq") % 97 == 0, F.lit("junk")).otherwise(zoned_text(F.col("ts"), F.col("timezone")))
    return (kept.join(zones, "building_id").select("seq", "ts", text.alias("text"))
            .withColumn("utc", to_utc(F.col("text"))))


UTC_TIMESTAMP_PARSE_SQL = with_ctes(
    q.READINGS_UTC, q.KEPT_READINGS,
    """SELECT k.seq, k.ts,
       CASE WHEN k.seq % 97 = 0 THEN 'junk' ELSE
         strftime(timezone(b.timezone, timezone('UTC', k.ts)), '%Y-%m-%d %H:%M:%S.%f') ||
         CASE WHEN o < 0 THEN '-' ELSE '+' END ||
         lpad(CAST(abs(o) // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((abs(o) % 3600) // 60 AS VARCHAR), 2, '0') END AS text,
       CASE WHEN k.seq % 97 = 0 THEN NULL ELSE k.ts END AS utc
    FROM (SELECT k.*, b.timezone,
                 CAST(epoch(timezone(b.timezone, timezone('UTC', k.ts))) - epoch(k.ts) AS BIGINT) AS o
          FROM kept k JOIN buildings b USING (building_id)) k
    JOIN buildings b USING (building_id)""")


# ---------------------------------------------------------------- CSV exchange

ROUNDTRIP_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("site_meter_id", T.LongType()),
    T.StructField("mains_w", T.DoubleType()),
    T.StructField("target_w", T.DoubleType()),
])


def series_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the aligned pair table as CSV (timestamp first, header) and read it back by position."""
    df = aligned_pair(spark, base_dir).select(*ROUNDTRIP_SCHEMA.fieldNames())
    path = run_dir(spark, "series_csv")
    write_series_csv(df, path)
    return read_series_csv(spark, path, ROUNDTRIP_SCHEMA)


SERIES_CSV_ROUNDTRIP_SQL = with_ctes(*q.ALIGNED_PAIR, "SELECT ts, site_meter_id, mains_w, target_w FROM pair")
