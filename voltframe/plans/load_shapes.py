"""Daily load profiles of supplies, placed in a small space of common shapes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.timeutil import floor_minute
from voltframe.functions.watts import coerce_watts
from voltframe.operators import readings as rd
from voltframe.operators.catalog import appliance_catalog, site_meters
from voltframe.plans.ingest import _tables
from voltframe.plans.usage import local_time
from voltframe.session import materialize

HOURS = 24
#: Distances below this are rounding errors.
NO_DISTANCE = 1e-9


def daily_profiles(readings: DataFrame, sites: DataFrame, min_hours: int = 20) -> DataFrame:
    """Mean mains power by clock hour of every supply's local days, relative to the day's mean.

    ``sites`` has ``site_meter_id`` and ``timezone``. Days with fewer than ``min_hours``
    hours, or without consumption, are left out. Missing hours take the mean of the others.
    """
    sites = sites.withColumnRenamed("site_meter_id", "meter_id")
    kept = rd.dedup_readings(readings.join(sites.select("meter_id"), "meter_id", "left_semi"), fields=rd.MINUTE_FIELDS)
    minutes = kept.groupBy("meter_id", floor_minute("ts").alias("ts")).agg(F.avg(coerce_watts(F.col("watts"))).alias("watts"))
    local = minutes.where("watts is not null").join(sites, "meter_id").select(
        "meter_id", "watts", local_time(F.col("ts"), F.col("timezone")).alias("at"))
    hourly = local.groupBy("meter_id", F.to_date("at").alias("day"), F.hour("at").alias("hour")).agg(F.avg("watts").alias("watts"))
    days = hourly.groupBy("meter_id", "day").agg(
        F.count("*").cast("int").alias("hours"), F.avg("watts").alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("hour", "watts"))).alias("by_hour"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                          lambda h: F.coalesce(F.try_element_at("by_hour", h), F.col("mean")) / F.col("mean"))
    return days.where((F.col("hours") >= min_hours) & (F.col("mean") > 0)).select(
        F.col("meter_id").alias("site_meter_id"), "day", "hours", profile.alias("profile"))


def principal_axes(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean profile, and the axes through it (as columns) by falling variance.

    Each task adds up the products of its profiles; only 24 by 24 sums reach the driver.
    """
    means = profiles.select(F.posexplode("profile").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("v")).collect()
    mean = np.zeros(HOURS)
    for r in means:
        mean[r["i"]] = r["v"]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((HOURS, HOURS))
        for rows in batches:
            if len(rows):
                centred = np.stack(rows["profile"].to_numpy()) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"cell": range(HOURS * HOURS), "value": total.ravel()})

    cells = profiles.select("profile").mapInPandas(products, "cell int, value double")
    spread = np.zeros(HOURS * HOURS)
    for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        spread[r["cell"]] = r["value"]
    _, axes = np.linalg.eigh(spread.reshape(HOURS, HOURS))
    return mean, axes[:, ::-1]


def embed_profiles(profiles: DataFrame, dimensions: int = 3) -> DataFrame:
    """Each profile's place in the flat space nearest to all profiles, and its distance from that space."""
    mean, axes = principal_axes(profiles)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                found = (np.stack(rows["profile"].to_numpy()) - mean) @ axes
                # The other axes' coordinates give the distance without a difference of large sums.
                away = np.linalg.norm(found[:, dimensions:], axis=1)
                yield rows.drop(columns="profile").assign(
                    embedding=list(found[:, :dimensions]), distance=np.where(away < NO_DISTANCE, 0.0, away))

    return profiles.mapInPandas(
        place, "site_meter_id long, day date, hours int, embedding array<double>, distance double")


def daily_load_embedding(spark: SparkSession, base_dir: str, min_hours: int = 20) -> DataFrame:
    """Every supply's days as points of a three-dimensional space of load shapes; unusual days lie far from it."""
    t = _tables(spark, base_dir)
    sites = site_meters(appliance_catalog(t.meters)).join(t.buildings.select("building_id", "timezone"), "building_id", "left")
    return embed_profiles(materialize(daily_profiles(t.readings, sites.select("site_meter_id", "timezone"), min_hours)))
