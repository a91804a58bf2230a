"""Choosing a decision threshold from a sweep table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import setting

SWEEP_FIELDS = ["threshold", "grid_idx", "precision", "recall", "f1", "tn", "fp", "fn", "tp"]


def _pick(sweep: DataFrame, by, order: list, hidden=()) -> DataFrame:
    """The sweep row with the smallest ``order`` struct per group."""
    fields = [c for c in sweep.columns if c not in hidden]
    chosen = sweep.groupBy(*by).agg(F.min_by(F.struct(*fields), F.struct(*order)).alias("_c"))
    return chosen.select(*by, *[F.col(f"_c.{c}").alias(c) for c in fields if c not in by])


def best_at_recall(sweep: DataFrame, by, min_recall=0.8) -> DataFrame:
    """Most precise threshold with recall >= target; else the best F1 (``met`` false).

    Ties go to the lowest threshold, then the lowest grid index.
    ``min_recall`` is a number or a column (a per-group target).
    """
    target = min_recall if isinstance(min_recall, F.Column) else F.lit(float(min_recall))
    feasible = F.col("recall") >= target
    staged = sweep.withColumn("met", feasible)
    order = [(~F.col("met")).alias("_o1"),
             (-F.when(F.col("met"), F.col("precision")).otherwise(F.col("f1"))).alias("_o2"),
             F.col("threshold").alias("_o3"), F.col("grid_idx").alias("_o4")]
    return _pick(staged, by, order)


def best_f1(sweep: DataFrame, by) -> DataFrame:
    """Highest F1; ties to the lowest threshold, then the lowest grid index."""
    order = [(-F.col("f1")).alias("_o1"), F.col("threshold").alias("_o2"), F.col("grid_idx").alias("_o3")]
    return _pick(sweep, by, order)


def best_per_label(sweep: DataFrame, targets: dict[str, float], default: float = 0.7,
                   by=("appliance",), fallback_point: float = 0.5) -> DataFrame:
    """Recall-target choice per appliance, each with its own target.

    If no grid point meets the target and every F1 is 0, the grid point
    nearest ``fallback_point`` (lower on ties) is reported with its counts.
    """
    target = setting(targets, F.col("appliance"), default)
    staged = sweep.withColumn("target_recall", target)
    feasible = F.col("recall") >= F.col("target_recall")
    grp = F.max(F.when(feasible, 1).otherwise(0)).over(_window(by))
    top_f1 = F.max(F.col("f1")).over(_window(by))
    staged = staged.withColumn("met", feasible).withColumn(
        "_fallback", (grp == 0) & (top_f1 == 0))
    order = [(~F.col("met")).alias("_o1"),
             F.when(F.col("_fallback"), F.abs(F.col("threshold") - F.lit(fallback_point)))
             .otherwise(-F.when(F.col("met"), F.col("precision")).otherwise(F.col("f1"))).alias("_o2"),
             F.col("threshold").alias("_o3"), F.col("grid_idx").alias("_o4")]
    return _pick(staged, list(by), order, hidden=("_fallback",))


def _window(by):
    return Window.partitionBy(*by)
