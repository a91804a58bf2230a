"""Chronological train/test splits, per-supply scaling and class weights.

Everything here is a window over the supply's partition (row numbers, counts
and per-supply statistics), so no aggregate has to be joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(keys):
    return Window.partitionBy(*keys).orderBy("ts")


def _whole(keys):
    return Window.partitionBy(*keys)


def chrono_split(df: DataFrame, train_frac: float = 0.8, keys=("site_meter_id",)) -> DataFrame:
    """First floor(n * frac) rows of each key are train, the rest test."""
    n = F.count(F.lit(1)).over(_whole(keys))
    idx = F.row_number().over(_ordered(keys)) - 1
    cut = F.floor(n * F.lit(float(train_frac)))
    return (df.withColumn("row_idx", idx.cast("long"))
            .withColumn("split", F.when(F.col("row_idx") < cut, F.lit("train")).otherwise(F.lit("test"))))


def adaptive_cut(n: Column, last_pos: Column, last_neg: Column, step: int,
                 frac: float = 0.8, floor_frac: float = 0.6) -> tuple[Column, Column]:
    """Cut index moved earlier in ``step`` rows until test holds both classes.

    Closed form of the stepwise search: with s0 = floor(0.8 n) and L the
    smaller of the last positive and last negative index, the test part from
    s has both classes exactly when s <= L.
    """
    s0 = F.floor(n * F.lit(float(frac))).cast("long")
    both = last_pos.isNotNull() & last_neg.isNotNull()
    low = F.least(last_pos, last_neg)
    moves = F.greatest(F.lit(0), F.ceil((s0 - low) / F.lit(float(step)))).cast("long")
    s = s0 - F.lit(step) * moves
    cut = F.when(both & (s > F.floor(n * F.lit(float(floor_frac)))), s).otherwise(s0)
    return cut.cast("long"), s0


def adaptive_split(df: DataFrame, label: str = "on", step: int = 300, keys=("site_meter_id",)) -> DataFrame:
    """Rows before the adaptive cut are train; adds ``row_idx``, ``split``, ``cut``, ``n_rows``."""
    whole = _whole(keys)
    idx = (F.row_number().over(_ordered(keys)) - 1).cast("long")
    staged = df.withColumn("row_idx", idx)
    n = F.count(F.lit(1)).over(whole)
    last_pos = F.max(F.when(F.col(label) == 1, F.col("row_idx"))).over(whole)
    last_neg = F.max(F.when(F.col(label) == 0, F.col("row_idx"))).over(whole)
    cut, s0 = adaptive_cut(n, last_pos, last_neg, step)
    staged = staged.withColumn("n_rows", n.cast("long")).withColumn("cut", cut).withColumn("_s0", s0)
    return (staged.withColumn("moved", F.col("cut") != F.col("_s0"))
            .withColumn("split", F.when(F.col("row_idx") < F.col("cut"), F.lit("train")).otherwise(F.lit("test")))
            .drop("_s0"))


def standardize(df: DataFrame, width: int, col: str = "features", out: str = "z",
                keys=("site_meter_id",), fit_on: Column | None = None) -> DataFrame:
    """Z-score each array position with mean and population deviation of the fit rows.

    The fit rows default to ``split == 'train'``; a zero deviation scales by 1.
    """
    fit = F.col("split") == "train" if fit_on is None else fit_on
    whole = _whole(keys)
    zs = []
    for i in range(width):
        v = F.col(col)[i]
        mean = F.avg(F.when(fit, v)).over(whole)
        dev = F.stddev_pop(F.when(fit, v)).over(whole)
        scale = F.when(F.coalesce(dev, F.lit(0.0)) == 0, F.lit(1.0)).otherwise(dev)
        zs.append((v - mean) / scale)
    return df.withColumn(out, F.array(*zs))


def balanced_weight(label: str = "on", keys=("site_meter_id",), rows: Column | None = None) -> Column:
    """n / (2 * n_class) over the selected rows of each key (train rows by default); null for a class without any.

    Both classes are counted in one window of the key, so rows aren't sorted again by label.
    """
    pick = F.col("split") == "train" if rows is None else rows
    whole = Window.partitionBy(*keys)
    on = F.col(label) == 1
    n = F.sum(F.when(pick, 1).otherwise(0)).over(whole)
    n_on = F.sum(F.when(pick & on, 1).otherwise(0)).over(whole)
    return F.try_divide(n.cast("double"), F.lit(2.0) * F.when(on, n_on).otherwise(n - n_on))
