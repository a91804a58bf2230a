"""Ratios and confusion-derived metrics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def accuracy(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    return ratio(tp + tn, tn + fp + fn + tp)


def with_prf(df, tn="tn", fp="fp", fn="fn", tp="tp"):
    """Add precision, recall and f1 columns from the four counts."""
    return df.withColumns({
        "precision": precision(F.col(tp), F.col(fp)),
        "recall": recall(F.col(tp), F.col(fn)),
        "f1": f1(F.col(tp), F.col(fp), F.col(fn)),
    })
