"""Detector scores: current score per minute, decisions, truth pairing.

The merge of re-scored minutes is a partial aggregate keyed by supply, minute
and appliance, so exact copies and older versions collapse map-side.  The
result stays hash-partitioned by that key, which the truth join reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.appliance import ON_WATTS, DEFAULT_ON_WATTS, appliance_name, setting
from voltframe.functions.watts import nan_to_null
from voltframe.operators.align import channel_minutes
from voltframe.operators.catalog import meter_selection

SCORE_KEY = ["site_meter_id", "ts", "appliance"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One current score per supply, minute and normalized appliance.

    The latest ``emitted_at`` wins, ties by the larger ``model_tag``; NaN is
    null and a null latest score stays null.
    """
    return newest_scores(clean_scores(scores))


def clean_scores(scores: DataFrame) -> DataFrame:
    """Detector scores with normalized appliance names and null for NaN."""
    return scores.select("site_meter_id", "building_id", "ts",
                         appliance_name(F.col("appliance")).alias("appliance"),
                         nan_to_null(F.col("proba")).alias("proba"), "model_tag", "emitted_at")


def newest_scores(clean: DataFrame) -> DataFrame:
    """The newest of the cleaned scores of each supply, minute and appliance."""
    best = clean.groupBy(*SCORE_KEY).agg(F.max_by(
        F.struct("building_id", "proba", "model_tag", "emitted_at"),
        F.struct("emitted_at", "model_tag", "proba")).alias("_s"))
    return best.select("site_meter_id", F.col("_s.building_id").alias("building_id"), "ts", "appliance",
                       F.col("_s.proba").alias("proba"), F.col("_s.model_tag").alias("model_tag"),
                       F.col("_s.emitted_at").alias("emitted_at"))


def decide(proba: F.Column, threshold: F.Column) -> F.Column:
    """1 when the probability reaches the threshold; a null probability gives 0."""
    return F.when(proba >= threshold, F.lit(1)).otherwise(F.lit(0))


def detector_decisions(latest: DataFrame, thresholds: dict[str, float] | None = None,
                       default: float = 0.5) -> DataFrame:
    """ON/OFF decision per current score with a per-appliance threshold."""
    thr = setting(thresholds or {}, F.col("appliance"), default)
    return latest.select("site_meter_id", "ts", "appliance", "proba",
                         decide(F.col("proba"), thr).alias("pred_on"))


def truth_minutes(readings: DataFrame, catalog: DataFrame, appliances=None) -> DataFrame:
    """Minute rows of each supply's first meter per detected appliance."""
    chosen = meter_selection(catalog, appliances) if appliances else meter_selection(catalog)
    channels = chosen.select("meter_id", "site_meter_id", F.col("appliance").alias("channel"))
    minutes = channel_minutes(readings, channels)
    return minutes.select("site_meter_id", "ts", F.col("channel").alias("appliance"),
                          F.col("watts").alias("truth_w"))


def scored_minutes(latest: DataFrame, truth: DataFrame, limits: dict[str, float] = ON_WATTS,
                   default: float = DEFAULT_ON_WATTS, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current non-null scores, with their columns ``keep``, paired with the sub-meter truth of the same minute."""
    scored = latest.where(F.col("proba").isNotNull()).select(*SCORE_KEY, "proba", *keep)
    joined = scored.join(truth, SCORE_KEY)
    limit = setting(limits, F.col("appliance"), default)
    v = nan_to_null(F.col("truth_w"))
    hit = (v > limit) if strict else (v >= limit)
    return joined.select(*SCORE_KEY, "proba", *keep,
                         F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias("label"), "truth_w")

