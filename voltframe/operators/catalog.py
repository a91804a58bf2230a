"""The appliance catalog: meter types, supplies and channel choice.

A *supply* is a site (mains) meter with the sub-meters hanging under it; it is
the unit every per-building job works on.  The catalog is a small dimension
table, so these operators are cheap aggregates over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.appliance import DETECTED, SITE_TYPE, device_type


class EmptyCatalogError(ValueError):
    """Raised when a catalog listing has no meters at all."""


def appliance_catalog(meters: DataFrame) -> DataFrame:
    """Normalized type and instance label of every meter, with its supply."""
    is_site = F.col("parent_meter_id").isNull()
    return meters.select(
        "meter_id", "building_id",
        F.coalesce(F.col("parent_meter_id"), F.col("meter_id")).alias("site_meter_id"),
        "catalog_pos",
        F.when(is_site, F.lit(SITE_TYPE)).otherwise(device_type(F.col("device"))).alias("type"),
        F.coalesce(F.col("instance").cast("string"), F.lit("?")).alias("instance_label"),
        is_site.alias("is_site"))


def require_meters(meters: DataFrame) -> None:
    """Fail on an empty catalog: listing jobs must not report nothing silently."""
    if meters.isEmpty():
        raise EmptyCatalogError("the meter catalog is empty")


def _names(appliances) -> list[str]:
    return [a.strip().lower() for a in appliances]


def meter_selection(catalog: DataFrame, appliances=DETECTED) -> DataFrame:
    """Per supply, the first sub-meter (by catalog position, then id) of each requested type."""
    wanted = _names(appliances)
    children = catalog.where(~F.col("is_site") & F.col("type").isin(wanted))
    first = children.groupBy("site_meter_id", F.col("type").alias("appliance")).agg(
        F.min_by(F.struct("meter_id", "building_id"),
                 F.struct("catalog_pos", "meter_id")).alias("_m"))
    return first.select("site_meter_id", F.col("_m.building_id").alias("building_id"),
                        "appliance", F.col("_m.meter_id").alias("meter_id"))


def target_appliance(catalog: DataFrame, preferred: str = "kettle") -> DataFrame:
    """Per supply with sub-meters: the preferred type if present, else the first listed one."""
    pref = preferred.strip().lower()
    children = catalog.where(~F.col("is_site"))
    best = children.groupBy("site_meter_id").agg(
        F.min_by(F.struct("type", "meter_id", "building_id"),
                 F.struct((F.col("type") != F.lit(pref)).alias("_other"),
                          "catalog_pos", "meter_id")).alias("_m"))
    return best.select("site_meter_id", F.col("_m.type").alias("target"),
                       F.col("_m.meter_id").alias("meter_id"),
                       F.col("_m.building_id").alias("building_id"))


def site_meters(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("is_site")).select(
        F.col("meter_id").alias("site_meter_id"), "building_id")
