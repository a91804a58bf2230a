"""Reference SQL builders for feature recipes, splits and threshold sweeps (DuckDB)."""

from __future__ import annotations

from voltframe.operators.features import PRESETS


def _lag(k: int, x: str = "mains_w") -> str:
    return x if k == 0 else f"lag({x}, {k}) OVER w"


def feature_list(preset: str, x: str = "mains_w") -> str:
    """DuckDB list expression of a recipe's features, in recipe order."""
    p = PRESETS[preset]
    parts = [x] + [_lag(k, x) for k in range(1, p.lags + 1)]
    parts += [f"({_lag(k, x)} - {_lag(k + 1, x)})" for k in range(p.diffs)]
    for s in p.sizes:
        frame = f"(w ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW)"
        parts += [f"avg({x}) OVER {frame}", f"coalesce(stddev_samp({x}) OVER {frame}, 0)"]
    return "[" + ", ".join(f"CAST({e} AS DOUBLE)" for e in parts) + "]"


def features_cte(preset: str, source: str, name: str = "feat") -> str:
    """Recipe features per supply with the warm-up rows dropped."""
    p = PRESETS[preset]
    return f"""
{name} AS (
  SELECT site_meter_id, ts, features, target_w, mains_w FROM (
    SELECT site_meter_id, ts, target_w, mains_w, {feature_list(preset)} AS features,
           row_number() OVER w AS rn
    FROM {source} WINDOW w AS (PARTITION BY site_meter_id ORDER BY ts)
  ) WHERE rn > {p.warmup}
)"""


def split_cte(source: str, name: str = "split", frac: float = 0.8) -> str:
    """Chronological split: the first floor(n * frac) rows of a supply train."""
    return f"""
{name} AS (
  SELECT *, CASE WHEN row_idx < floor(n * CAST({frac!r} AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY site_meter_id ORDER BY ts) - 1 AS row_idx,
               CAST(count(*) OVER (PARTITION BY site_meter_id) AS DOUBLE) AS n
        FROM {source})
)"""


def grid_literal(grid: list[float]) -> str:
    return "[" + ", ".join(repr(float(t)) for t in grid) + "]::DOUBLE[]"


def sweep_cte(source: str, by: list[str], grid: list[float], score: str = "proba",
              label: str = "label", name: str = "sweep") -> str:
    """Counts and metrics at every grid threshold per group."""
    g = ", ".join(by)
    lit = grid_literal(grid)
    return f"""
{name}_k AS (
  SELECT {g}, len(list_filter({lit}, lambda t: t <= {score})) AS k,
         sum(CASE WHEN {label} = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN {label} = 0 THEN 1 ELSE 0 END) AS neg
  FROM {source} GROUP BY ALL
),
{name}_c AS (
  SELECT {g}, grid_idx,
         CAST(sum(CASE WHEN k <= grid_idx THEN neg ELSE 0 END) AS BIGINT) AS tn,
         CAST(sum(CASE WHEN k > grid_idx THEN neg ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN k <= grid_idx THEN pos ELSE 0 END) AS BIGINT) AS fn,
         CAST(sum(CASE WHEN k > grid_idx THEN pos ELSE 0 END) AS BIGINT) AS tp
  FROM (SELECT *, unnest(range({len(grid)})) AS grid_idx FROM {name}_k)
  GROUP BY ALL
),
{name} AS (
  SELECT {g}, CAST(grid_idx AS INTEGER) AS grid_idx, ({lit})[grid_idx + 1] AS threshold, tn, fp, fn, tp,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM {name}_c
)"""


def best_at_recall_cte(source: str, by: list[str], target: str, name: str = "best") -> str:
    """Most precise point meeting the recall target, else the best F1; ties to low threshold."""
    g = ", ".join(by)
    return f"""
{name} AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY {g} ORDER BY met DESC,
             CASE WHEN met THEN precision ELSE f1 END DESC, threshold, grid_idx) AS rk
    FROM (SELECT *, recall >= {target} AS met FROM {source})
  ) WHERE rk = 1
)"""
