"""Classification and regression metrics as grouped aggregates.

Confusion counts, the threshold sweep and the binned AUC read each row once
and aggregate with map-side combining.  The exact pooled AUC needs a global
order of scores; they are sorted into ranges across tasks, so no single task
holds every score of an appliance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.metrics import accuracy, f1, precision, ratio, recall, with_prf
from voltframe.session import materialize


def confusion_counts(df: DataFrame, by, label: str = "label", pred: str = "pred_on") -> DataFrame:
    """TN, FP, FN and TP per group; always all four, zero when absent."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_metrics(df: DataFrame, by, label: str = "label", pred: str = "pred_on") -> DataFrame:
    counts = confusion_counts(df, by, label, pred)
    return with_prf(counts).withColumn(
        "accuracy", accuracy(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")))


def _auc_from(pos, neg, u):
    return F.when((pos > 0) & (neg > 0), u / (pos.cast("double") * neg.cast("double")))


def roc_auc(df: DataFrame, by, score: str = "proba", label: str = "label") -> DataFrame:
    """Exact AUC per group (ties count one half), with class counts.

    Rows are first counted per distinct score, then a running sum of
    negatives in score order gives, for each positive, the negatives below.
    Suited to groups bounded in size (one supply's minutes).
    """
    d = _distinct_scores(df, by, score, label)
    below = F.coalesce(F.sum("neg").over(
        Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    d = d.withColumn("_below", below)
    return _auc_total(d, by)


def _distinct_scores(df, by, score, label):
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"))


def _auc_total(d, by):
    agg = d.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") * 0.5)).alias("_u"))
    return agg.select(*by, _auc_from(F.col("positives"), F.col("negatives"), F.col("_u")).alias("auc"),
                      "positives", "negatives")


def ranked_scores(df: DataFrame, by, score: str = "proba", label: str = "label",
                  buckets: int | None = None) -> DataFrame:
    """Distinct scores of large groups with ``pos`` and ``neg`` rows at each, and ``pos_below`` and ``neg_below``.

    Scores are sorted into ranges across tasks.  Rows below a score = rows of all
    lower ranges of its group (a running sum over range totals) + rows below it
    within its own range.  The number of ranges is that of shuffle partitions
    unless ``buckets`` names another.
    """
    counted = _distinct_scores(df, by, score, label)
    dealt = counted.repartitionByRange(*([buckets] if buckets else []), *by, score)
    # Written once: ranges are drawn from a sample, so another run of the plan could place scores elsewhere.
    ranged = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*by, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, "_range").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    totals = totals.select(*by, "_range", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_before")
                                            for c in ("pos", "neg")))
    inner = {f"_{c}_inner": F.coalesce(F.sum(c).over(lower), F.lit(0)) for c in ("pos", "neg")}
    return ranged.withColumns(inner).join(totals, [*by, "_range"]).select(
        *by, score, "pos", "neg", *((F.col(f"_{c}_before") + F.col(f"_{c}_inner")).alias(f"{c}_below")
                                    for c in ("pos", "neg")))


def pooled_roc_auc(df: DataFrame, by, score: str = "proba", label: str = "label",
                   buckets: int | None = None) -> DataFrame:
    """Exact AUC of large groups, from scores ranked in ranges."""
    return _auc_total(ranked_scores(df, by, score, label, buckets).withColumnRenamed("neg_below", "_below"), by)


def _bucket_of(bounds, value, n_bounds: int):
    """Number of sorted bounds below the value: a bucket index monotone in the value.

    A two-level search: count the coarse bounds (every ``block``-th) below the
    value, then count inside the one block that can still hold smaller bounds.
    About 2 * sqrt(n_bounds) comparisons per row instead of n_bounds.
    """
    block = max(1, int(math.isqrt(max(n_bounds, 1))))
    coarse_idx = list(range(block - 1, n_bounds, block))
    if not coarse_idx:
        return F.size(F.filter(bounds, lambda b: b < value))
    coarse = F.array(*[F.try_element_at(bounds, F.lit(i + 1)) for i in coarse_idx])
    k1 = F.size(F.filter(coarse, lambda b: b < value))
    fine = F.slice(bounds, k1 * block + 1, F.lit(block - 1) if block > 1 else F.lit(1))
    k2 = F.size(F.filter(fine, lambda b: b < value)) if block > 1 else F.lit(0)
    return k1 * block + k2


def binned_roc_auc(df: DataFrame, by, score: str = "proba", label: str = "label",
                   bins: int = 1000, accuracy: int = 10000) -> DataFrame:
    """Approximate AUC from score bins placed at quantiles of the negatives.

    Each bound value gets its own bin and the open ranges between bounds get
    theirs, so exact ties stay exact and only pairs inside one open range
    (about 1/bins of the negatives) count as half: the error is about
    1/(2*bins).  One aggregate pass, no global sort.  The bounds, one row a group,
    are sent to the rows, so no task gets all rows of a group.
    """
    probs = [i / bins for i in range(1, bins)]
    negs = df.where(F.col(label) == 0)
    bounds = negs.groupBy(*by).agg(F.percentile_approx(score, probs, accuracy).alias("_bounds"))
    joined = df.join(F.broadcast(bounds), list(by), "left").withColumn(
        "_bounds", F.coalesce(F.col("_bounds"), F.array().cast("array<double>")))
    k = _bucket_of(F.col("_bounds"), F.col(score), bins - 1)
    at_bound = F.coalesce(F.try_element_at(F.col("_bounds"), k + 1) == F.col(score), F.lit(False))
    binned = joined.withColumn("_bin", k * 2 + F.when(at_bound, 1).otherwise(0))
    d = binned.groupBy(*by, "_bin").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"))
    d = d.withColumn("_below", F.coalesce(F.sum("neg").over(
        Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return _auc_total(d, by)


def threshold_sweep(df: DataFrame, by, grid: list[float], score: str = "proba",
                    label: str = "label") -> DataFrame:
    """Confusion counts and metrics at every grid threshold, in one pass over the rows.

    Each row is counted under k = the number of grid points it reaches
    (grids never decrease, so it is ON exactly at indexes below k).  The
    counts per k (at most len(grid) + 1 per group) are then spread over the
    grid indexes and summed.
    """
    points = F.array(*[F.lit(float(t)) for t in grid])
    reached = F.size(F.filter(points, lambda t: t <= F.col(score)))
    counts = df.groupBy(*by, reached.alias("_k")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_neg"))
    spread = counts.withColumn("grid_idx", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))))
    on = F.col("_k") > F.col("grid_idx")
    swept = spread.groupBy(*by, "grid_idx").agg(
        F.sum(F.when(~on, F.col("_neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(on, F.col("_neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~on, F.col("_pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(on, F.col("_pos")).otherwise(0)).cast("long").alias("tp"))
    swept = swept.withColumn("threshold", points[F.col("grid_idx")]).withColumn(
        "grid_idx", F.col("grid_idx").cast("int"))
    return with_prf(swept)


def regression_metrics(df: DataFrame, by, truth: str, pred: str) -> DataFrame:
    """R squared against the group mean (1 or 0 for constant truth when exact or not) and MAE.

    Truth is constant if its least and greatest value agree; rounding of the mean
    makes the sum of squares around it unfit for that test.
    """
    w_mean = F.avg(F.col(truth)).over(Window.partitionBy(*by))
    staged = df.withColumn("_mean", w_mean)
    err = F.col(truth) - F.col(pred)
    agg = staged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col(truth) - F.col("_mean")) * (F.col(truth) - F.col("_mean"))).alias("_sst"),
        (F.min(truth) == F.max(truth)).alias("_constant"),
        F.avg(F.abs(err)).alias("mae"))
    r2 = (F.when(F.col("_constant"), F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    return agg.select(*by, "n_test", r2.alias("r2"), "mae")


def class_report(df: DataFrame, by: str, label: str = "label", pred: str = "pred_on") -> DataFrame:
    """Per group: both classes' precision, recall, F1 and support, macro, weighted and accuracy rows."""
    c = confusion_counts(df, [by], label, pred)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    pos, neg = tp + fn, tn + fp
    p1, r1, f1_1 = precision(tp, fp), recall(tp, fn), f1(tp, fp, fn)
    p0, r0, f1_0 = precision(tn, fn), recall(tn, fp), f1(tn, fn, fp)

    def row(kind, p, r, f, s):
        return F.struct(F.lit(kind).alias("row_kind"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    def weighted(m0, m1):
        return ratio(m0 * neg + m1 * pos, n)

    entries = [row("0", p0, r0, f1_0, neg), row("1", p1, r1, f1_1, pos),
               row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
               row("weighted", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
               row("accuracy", F.lit(None), F.lit(None), ratio(tp + tn, n), n)]
    return c.select(by, F.inline(F.array(*entries)))
