"""Reference SQL fragments (DuckDB) for the detector-score jobs."""

from __future__ import annotations

from voltframe.plans import shared_sql as q

LIMIT_CASE = ("CASE appliance WHEN 'kettle' THEN 10 WHEN 'microwave' THEN 30 "
              "WHEN 'fridge freezer' THEN 60 WHEN 'toaster' THEN 25 ELSE 10 END")

# Detector scores with UTC times, normalized appliance names and NaN as null.
SCORES = f"""
s AS (
  SELECT site_meter_id, building_id, timezone('UTC', ts) AS ts, {q.appliance_name('appliance')} AS appliance,
         CASE WHEN isnan(proba) THEN NULL ELSE proba END AS proba, model_tag,
         timezone('UTC', emitted_at) AS emitted_at
  FROM detector_scores
)"""

# Current score per supply, minute and appliance: the latest emission wins.
LATEST = """
latest AS (
  SELECT site_meter_id, building_id, ts, appliance, proba, model_tag, emitted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_meter_id, ts, appliance
                                 ORDER BY emitted_at DESC, model_tag DESC, proba DESC NULLS LAST) AS rn
    FROM s
  ) WHERE rn = 1
)"""

# Decisions at 0.5, runs of equal decisions, and cleaning of ON runs shorter than 2.
DECISIONS = """
decisions AS (
  SELECT site_meter_id, ts, appliance, proba, CASE WHEN proba >= 0.5 THEN 1 ELSE 0 END AS pred_on FROM latest
)"""

RUNS = """
changes AS (
  SELECT *, CASE WHEN lag(pred_on) OVER (PARTITION BY site_meter_id, appliance ORDER BY ts)
                      IS NOT DISTINCT FROM pred_on THEN 0 ELSE 1 END AS chg
  FROM decisions
),
numbered AS (
  SELECT *, sum(chg) OVER (PARTITION BY site_meter_id, appliance ORDER BY ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM changes
),
runs AS (
  SELECT site_meter_id, appliance, ts, proba, pred_on, CAST(run_id AS BIGINT) AS run_id,
         count(*) OVER (PARTITION BY site_meter_id, appliance, run_id) AS run_len
  FROM numbered
)"""

CLEAN = """
clean AS (
  SELECT site_meter_id, appliance, ts, proba, pred_on,
         CASE WHEN pred_on = 1 AND run_len < 2 THEN 0 ELSE pred_on END AS pred_on_clean
  FROM runs
)"""

# Sub-meter truth minutes of the selected meters, and scores paired with them.
TRUTH = """
truth AS (
  SELECT sel.site_meter_id, m.ts, sel.appliance, m.watts AS truth_w
  FROM selection sel JOIN minutes m USING (meter_id)
)"""

SCORED = f"""
scored AS (
  SELECT l.site_meter_id, l.ts, l.appliance, l.proba,
         CASE WHEN t.truth_w >= {LIMIT_CASE.replace('appliance', 'l.appliance')} THEN 1 ELSE 0 END AS label,
         t.truth_w
  FROM latest l JOIN truth t USING (site_meter_id, ts, appliance)
  WHERE l.proba IS NOT NULL
)"""

TRUTH_BASE = (q.READINGS_UTC, q.KEPT_READINGS, q.MINUTE_BINS, q.MINUTES, q.CATALOG, q.SELECTION)
SCORED_BASE = (*TRUTH_BASE, TRUTH, SCORES, LATEST, SCORED)


def counts_select(by: str, pred: str = "pred_on", label: str = "label") -> str:
    return (f"SELECT {by}, "
            f"count(*) FILTER (WHERE {label} = 0 AND {pred} = 0) AS tn, "
            f"count(*) FILTER (WHERE {label} = 0 AND {pred} = 1) AS fp, "
            f"count(*) FILTER (WHERE {label} = 1 AND {pred} = 0) AS fn, "
            f"count(*) FILTER (WHERE {label} = 1 AND {pred} = 1) AS tp")


PRF = """
CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1"""


def auc_cte(source: str, by: str, name: str = "auc") -> str:
    """Exact AUC with ties counting one half, null when a class is absent."""
    return f"""
{name}_d AS (
  SELECT {by}, proba, sum(label) AS pos, count(*) - sum(label) AS neg FROM {source} GROUP BY {by}, proba
),
{name}_b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY proba
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM {name}_d
),
{name} AS (
  SELECT {by}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (below + neg * 0.5)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc,
         CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
  FROM {name}_b GROUP BY {by}
)"""
