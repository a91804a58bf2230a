"""Explicit schemas and readers for the metering tables.

Reading with a declared schema keeps the scan stable when files differ in
inferred types and lets Catalyst prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUILDINGS_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("occupants", T.IntegerType()),
    T.StructField("floor_area_m2", T.DoubleType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

METERS_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("parent_meter_id", T.LongType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("instance", T.IntegerType()),
    T.StructField("catalog_pos", T.IntegerType()),
    T.StructField("sample_secs", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("label", T.StringType()),
])

READINGS_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("watts", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

DETECTOR_SCORES_SCHEMA = T.StructType([
    T.StructField("site_meter_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("appliance", T.StringType()),
    T.StructField("proba", T.DoubleType()),
    T.StructField("model_tag", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
])

SCHEMAS = {
    "buildings": BUILDINGS_SCHEMA,
    "meters": METERS_SCHEMA,
    "readings": READINGS_SCHEMA,
    "detector_scores": DETECTOR_SCORES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one metering table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class MissingColumnsError(ValueError):
    """Raised when a stored table lacks columns that a job needs."""


def require_columns(spark: SparkSession, base_dir: str, name: str, needed: tuple[str, ...]) -> None:
    """Fail if the files of a table lack ``needed`` columns, which a declared schema would read as nulls."""
    stored = spark.read.parquet(table_path(base_dir, name)).columns
    if missing := [c for c in needed if c not in stored]:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")


class Tables:
    """The four metering tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def readings(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "readings")

    @property
    def meters(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "meters")

    @property
    def buildings(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "buildings")

    @property
    def detector_scores(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "detector_scores")
