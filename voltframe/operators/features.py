"""Features from the mains series by row position, and ON/OFF labels.

Lags, differences and rolling statistics count rows, not elapsed time: a lag
reaches across missing minutes.  All of them share one window specification
(partition by supply, order by time), so Spark sorts each supply once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.appliance import DEFAULT_ON_WATTS, appliance_key
from voltframe.functions.watts import nan_to_null


@dataclass(frozen=True)
class Preset:
    """A feature recipe: lag count, difference count and rolling window sizes."""
    lags: int
    diffs: int
    sizes: tuple[int, ...]

    @property
    def warmup(self) -> int:
        return max(self.lags, self.diffs)

    @property
    def width(self) -> int:
        return 1 + self.lags + self.diffs + 2 * len(self.sizes)

    def names(self) -> list[str]:
        out = ["x"] + [f"lag_{k}" for k in range(1, self.lags + 1)]
        out += [f"diff_{k}" for k in range(self.diffs)]
        for s in self.sizes:
            out += [f"mean_{s}", f"std_{s}"]
        return out


# The named recipes shared by training and scoring.
PRESETS = {
    "raw": Preset(0, 0, ()),
    "lags": Preset(5, 0, ()),
    "rolling": Preset(5, 0, (3, 5)),
    "wide": Preset(5, 0, (3, 5, 9, 15)),
    "deltas": Preset(5, 6, (3, 5, 9, 15)),
    "rich": Preset(15, 16, (3, 5, 9, 15)),
}

ROLLING_SIZES = (3, 5, 9, 15)


def series_window(keys=("site_meter_id",), ts: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def lag_col(x: str, k: int, w: Window) -> Column:
    return F.lag(F.col(x), k).over(w) if k > 0 else F.col(x)


def diff_col(x: str, k: int, w: Window) -> Column:
    """x[t-k] - x[t-k-1]; null when row t-k-1 does not exist."""
    return lag_col(x, k, w) - lag_col(x, k + 1, w)


def rolling_mean(x: str, size: int, w: Window) -> Column:
    return F.avg(F.col(x)).over(w.rowsBetween(1 - size, 0))


def rolling_std(x: str, size: int, w: Window) -> Column:
    """Trailing sample deviation; 0 when the window holds a single row."""
    return F.coalesce(F.stddev_samp(F.col(x)).over(w.rowsBetween(1 - size, 0)), F.lit(0.0))


def feature_columns(preset: Preset, x: str, w: Window) -> list[Column]:
    cols = [F.col(x)]
    cols += [lag_col(x, k, w) for k in range(1, preset.lags + 1)]
    cols += [diff_col(x, k, w) for k in range(preset.diffs)]
    for s in preset.sizes:
        cols += [rolling_mean(x, s, w), rolling_std(x, s, w)]
    return cols


def build_features(df: DataFrame, preset: str | Preset, x: str = "mains_w",
                   keys=("site_meter_id",), keep=()) -> DataFrame:
    """Add a ``features`` array for the recipe, then drop each key's warm-up rows.

    Rolling values are computed before the drop, so early windows are short.
    ``keep`` lists extra columns to carry (for example ``target_w``).
    """
    p = PRESETS[preset] if isinstance(preset, str) else preset
    w = series_window(keys)
    out = df.select(*keys, "ts", *keep,
                    F.array(*feature_columns(p, x, w)).alias("features"),
                    F.row_number().over(w).alias("_pos"))
    return out.where(F.col("_pos") > p.warmup).drop("_pos")


def on_label(col: Column, on_watts: float = DEFAULT_ON_WATTS, strict: bool = False) -> Column:
    """1 when watts reach the limit (exceed it when strict); null or NaN give 0."""
    v = nan_to_null(col)
    hit = v > F.lit(float(on_watts)) if strict else v >= F.lit(float(on_watts))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def label_matrix(df: DataFrame, limits: dict[str, float], default: float = DEFAULT_ON_WATTS,
                 appliances=None) -> DataFrame:
    """One ``<key>_on`` label per appliance column ``<key>_w``; absent columns give 0."""
    names = list(appliances or limits.keys())
    cols = {}
    for name in names:
        key = appliance_key(name)
        src = f"{key}_w"
        limit = limits.get(name, default)
        cols[f"{key}_on"] = on_label(F.col(src), limit) if src in df.columns else F.lit(0)
    return df.withColumns(cols)
