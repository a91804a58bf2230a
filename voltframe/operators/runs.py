"""Runs of equal consecutive decisions, and removal of short ON runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("site_meter_id", "appliance")


def state_runs(df: DataFrame, state: str = "pred_on", keys=GROUP) -> DataFrame:
    """Number runs of equal consecutive states from 1 per key and give their length.

    Consecutive means by row position in time order; missing minutes do not
    break a run.  The run length window reuses the key's partitioning.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    prev = F.lag(F.col(state)).over(w)
    change = F.when(prev.isNull() | ~prev.eqNullSafe(F.col(state)), F.lit(1)).otherwise(F.lit(0))
    numbered = df.withColumn("_chg", change).withColumn(
        "run_id", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    return numbered.withColumn(
        "run_len", F.count(F.lit(1)).over(Window.partitionBy(*keys, "run_id")).cast("long")).drop("_chg")


def suppress_short_runs(df: DataFrame, min_len: int = 2, state: str = "pred_on",
                        out: str = "pred_on_clean", keys=GROUP) -> DataFrame:
    """ON runs shorter than ``min_len`` become OFF; OFF runs are untouched."""
    runs = state_runs(df, state, keys)
    short_on = (F.col(state) == 1) & (F.col("run_len") < min_len)
    return runs.withColumn(out, F.when(short_on, F.lit(0)).otherwise(F.col(state))).drop("run_id", "run_len")
