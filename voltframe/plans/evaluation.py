"""Evaluating predictions: of stored models, of files made elsewhere, and of detector versions side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.appliance import DETECTED, ON_WATTS, appliance_key, appliance_name
from voltframe.functions.metrics import f1, with_prf
from voltframe.functions.watts import nan_to_null
from voltframe.operators import detector as dt
from voltframe.operators import features as ft
from voltframe.operators import metrics as mt
from voltframe.operators import runs as rn
from voltframe.operators.catalog import appliance_catalog, meter_selection
from voltframe.plans import detector_sql as d
from voltframe.plans.detector import wide_predictions
from voltframe.plans.ingest import _tables, aligned_multi
from voltframe.plans.pooled_models import (by_appliance, multilabel_store, score_multilabel_minutes, scoring_minutes,
                                           train_multilabel_mlp)
from voltframe.session import materialize, prepare, run_dir
from voltframe.sources import stores
from voltframe.sql import with_ctes

COUNTS = ["tn", "fp", "fn", "tp"]


class NoDecisionsError(ValueError):
    """Raised for a prediction file that has no appliance's decision column."""


def read_wide_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Rows (supply, minute, appliance, probability, decision) of wide CSV files with one header.

    The first column is the time, whatever its name; rows where it can't be read
    are dropped. Appliance columns may have spaces or underscores in their names,
    underscores counting first. Rows without a decision for an appliance are left
    out of it, and columns of anything else are ignored.
    """
    table = spark.read.option("header", True).csv(path)

    def column(name: str, kind: str) -> F.Column | None:
        found = [c for c in (f"{appliance_key(name)}_{kind}", f"{name}_{kind}") if c in table.columns]
        return F.col(f"`{found[0]}`") if found else None

    entries = []
    for name in DETECTED:
        decision, proba = column(name, "on"), column(name, "proba")
        if decision is not None:
            proba = F.lit(None) if proba is None else proba
            entries.append(F.struct(F.lit(name).alias("appliance"), proba.try_cast("double").alias("proba"),
                                    decision.try_cast("double").cast("int").alias("pred_on")))
    if not entries:
        raise NoDecisionsError(f"no appliance's decisions in {path}: {', '.join(table.columns)}")
    ts = F.try_to_timestamp(F.col(f"`{table.columns[0]}`"))
    rows = table.select(
        F.col("site_meter_id").cast("long").alias("site_meter_id"), ts.alias("ts"), F.inline(F.array(*entries))
    )
    return rows.where("ts is not null and pred_on is not null")


def wide_prediction_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the detector's decisions as wide files in both spellings, then read them back."""
    prepare(spark)
    wide = materialize(wide_predictions(spark, base_dir))
    wide = wide.select("ts", *(c for c in wide.columns if c != "ts"))
    spaced = {f"{appliance_key(a)}_{kind}": f"{a}_{kind}" for a in DETECTED for kind in ("proba", "on")}
    path = run_dir(spark, "wide_prediction_import")
    stores.write_series_csv(wide.where("site_meter_id % 2 = 0"), f"{path}/underscores")
    stores.write_series_csv(wide.where("site_meter_id % 2 <> 0").withColumnsRenamed(spaced), f"{path}/spaces")
    found = [read_wide_predictions(spark, f"{path}/{name}") for name in ("underscores", "spaces")]
    return found[0].union(found[1])


WIDE_PREDICTION_IMPORT_SQL = with_ctes(
    d.SCORES, d.LATEST, d.DECISIONS,
    """SELECT site_meter_id, ts, appliance, proba, pred_on FROM decisions
    WHERE appliance IN ('kettle', 'microwave', 'fridge freezer', 'toaster')""")


def evaluate_predictions(predictions: DataFrame, multi: DataFrame, present: DataFrame, path: str,
                         min_len: int = 2) -> DataFrame:
    """Clean predictions and compare them with sub-meter truth, per appliance over all supplies.

    ``multi`` has the aligned watts and ``present`` the appliances (supply,
    appliance) that have a meter; others are left out. The cleaned predictions and
    the summary are written under ``path``.
    """
    labels = [F.struct(F.lit(a).alias("appliance"), ft.on_label(F.col(f"{appliance_key(a)}_w"), ON_WATTS[a]).alias("label"))
              for a in DETECTED]
    truth = (
        multi.select("site_meter_id", "ts", F.inline(F.array(*labels)))
        .join(present, ["site_meter_id", "appliance"], "left_semi")
    )
    return evaluate_labelled(predictions, truth, path, min_len)


def evaluate_labelled(predictions: DataFrame, truth: DataFrame, path: str, min_len: int = 2) -> DataFrame:
    """``evaluate_predictions`` against ``truth``, a ``label`` for each supply, minute and metered appliance."""
    cleaned = rn.suppress_short_runs(predictions, min_len)
    cleaned.orderBy("site_meter_id", "ts").write.parquet(f"{path}/cleaned")
    stored = predictions.sparkSession.read.parquet(f"{path}/cleaned")
    rows = materialize(stored.join(truth, ["site_meter_id", "ts", "appliance"]))
    auc = mt.pooled_roc_auc(rows.where("proba is not null"), ["appliance"]).select("appliance", "auc")
    counts = with_prf(mt.confusion_counts(rows, ["appliance"], pred="pred_on_clean")).join(auc, "appliance", "left")
    summary = counts.select("appliance", sum(F.col(c) for c in COUNTS).alias("n_rows"), (F.col("tp") + F.col("fn")).alias("positives"),
                            "auc", "precision", "recall", "f1", *COUNTS)
    summary = materialize(summary)
    summary.orderBy("appliance").write.option("header", True).csv(f"{path}/summary")
    return summary


def model_prediction_evaluation(spark: SparkSession, base_dir: str, store: str | None = None,
                                predictions: DataFrame | None = None) -> DataFrame:
    """Evaluate the stored appliance networks' cleaned decisions against sub-meter truth.

    A named ``store`` without a manifest is an error; if none is named, the networks
    are trained on the folder's readings and stored first. ``predictions``,
    as from ``read_wide_predictions``, may take the networks' place.
    """
    prepare(spark)
    path = run_dir(spark, "model_prediction_evaluation")
    minutes = None
    if predictions is None:
        if store is not None:
            stores.published(spark, store)
        # The readings are aligned once, for training, scoring and truth.
        minutes = scoring_minutes(spark, base_dir)
        if store is None:
            store = multilabel_store(spark, base_dir)
            train_multilabel_mlp(spark, base_dir, store, minutes=minutes)
        predictions = score_multilabel_minutes(spark, base_dir, store, minutes)
    predictions.orderBy("site_meter_id", "ts").write.parquet(f"{path}/raw")
    raw = spark.read.parquet(f"{path}/raw").select("site_meter_id", "ts", "appliance", "proba", "pred_on")
    if minutes is not None:
        return evaluate_labelled(raw, by_appliance(minutes), path)
    present = meter_selection(appliance_catalog(_tables(spark, base_dir).meters)).select("site_meter_id", "appliance")
    return evaluate_predictions(raw, aligned_multi(spark, base_dir), present, path)


def detector_version_comparison(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each pair of detector versions on the minutes that both scored: AUC, F1 and who alone was right."""
    t = _tables(spark, base_dir)
    key = ["site_meter_id", "ts", "appliance"]
    scores = t.detector_scores.select("site_meter_id", "ts", appliance_name(F.col("appliance")).alias("appliance"), "model_tag",
                                      nan_to_null(F.col("proba")).alias("proba"), "emitted_at")
    latest = scores.groupBy(*key, "model_tag").agg(F.max_by("proba", F.struct("emitted_at", "proba")).alias("proba"))
    truth = dt.truth_minutes(t.readings, appliance_catalog(t.meters))
    label = dt.scored_minutes(latest.groupBy(*key).agg(F.max("proba").alias("proba")), truth).select(*key, "label")
    # One row for each minute, with its few versions beside each other.
    tagged = (
        latest.where("proba is not null")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("model_tag", "proba"))).alias("versions"))
    )
    first = (
        tagged.where(F.size("versions") > 1)
        .join(label, key)
        .select("*", F.posexplode("versions").alias("place", "a"))
    )
    pairs = first.select(
        "appliance", "label", "a", F.explode(F.expr("slice(versions, place + 2, size(versions))")).alias("b")
    )
    rows = materialize(pairs.select("appliance", F.col("a.model_tag").alias("tag_a"), F.col("b.model_tag").alias("tag_b"), "label",
                                    F.col("a.proba").alias("proba_a"), F.col("b.proba").alias("proba_b")))
    by = ["appliance", "tag_a", "tag_b"]
    aucs = [mt.pooled_roc_auc(rows, by, score=f"proba_{x}").select(*by, F.col("auc").alias(f"auc_{x}")) for x in "ab"]
    on = {x: F.col(f"proba_{x}") >= threshold for x in "ab"}
    true = F.col("label") == 1
    right = {x: on[x] == true for x in "ab"}
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("n_shared"), F.count_if(true).alias("positives"),
        *(F.count_if(on[x] & true).alias(f"tp_{x}") for x in "ab"),
        *(F.count_if(on[x] & ~true).alias(f"fp_{x}") for x in "ab"),
        F.count_if(right["a"] & ~right["b"]).alias("only_a_right"),
        F.count_if(right["b"] & ~right["a"]).alias("only_b_right"))
    scored = [
        f1(F.col(f"tp_{x}"), F.col(f"fp_{x}"), F.col("positives") - F.col(f"tp_{x}")).alias(f"f1_{x}") for x in "ab"
    ]
    return counts.join(aucs[0], by).join(aucs[1], by).select(
        *by, "n_shared", "positives", "auc_a", "auc_b", *scored, "only_a_right", "only_b_right")


def _auc_of(version: str) -> tuple[str, str]:
    source = f"SELECT *, proba_{version} AS proba FROM pairs"
    return f"p{version} AS ({source})", d.auc_cte(f"p{version}", "appliance, tag_a, tag_b", f"auc{version}")


_LIMIT = d.LIMIT_CASE.replace("appliance", "a.appliance")

DETECTOR_VERSION_COMPARISON_SQL = with_ctes(
    *d.TRUTH_BASE, d.TRUTH, d.SCORES,
    """versions AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_meter_id, ts, appliance, model_tag
                                         ORDER BY emitted_at DESC, proba DESC NULLS LAST) AS rn FROM s)
                 WHERE rn = 1 AND proba IS NOT NULL)""",
    f"""pairs AS (SELECT a.appliance, a.model_tag AS tag_a, b.model_tag AS tag_b, a.proba AS proba_a, b.proba AS proba_b,
                     CASE WHEN t.truth_w >= {_LIMIT} THEN 1 ELSE 0 END AS label
              FROM versions a JOIN versions b USING (site_meter_id, ts, appliance) JOIN truth t USING (site_meter_id, ts, appliance)
              WHERE a.model_tag < b.model_tag)""",
    *_auc_of("a"), *_auc_of("b"),
    """n AS (SELECT appliance, tag_a, tag_b, count(*) AS n_shared, CAST(sum(label) AS BIGINT) AS positives,
                  sum(label * CAST(proba_a >= 0.5 AS INT)) AS tpa, sum(CAST(proba_a >= 0.5 AS INT)) AS pa,
                  sum(label * CAST(proba_b >= 0.5 AS INT)) AS tpb, sum(CAST(proba_b >= 0.5 AS INT)) AS pb,
                  count(*) FILTER (WHERE (proba_a >= 0.5) = (label = 1) AND (proba_b >= 0.5) <> (label = 1)) AS only_a_right,
                  count(*) FILTER (WHERE (proba_b >= 0.5) = (label = 1) AND (proba_a >= 0.5) <> (label = 1)) AS only_b_right
           FROM pairs GROUP BY ALL)""",
    """SELECT appliance, tag_a, tag_b, n_shared, n.positives, auca.auc AS auc_a, aucb.auc AS auc_b,
       CASE WHEN pa + n.positives = 0 THEN 0.0 ELSE 2 * tpa / (pa + n.positives) END AS f1_a,
       CASE WHEN pb + n.positives = 0 THEN 0.0 ELSE 2 * tpb / (pb + n.positives) END AS f1_b, only_a_right, only_b_right
    FROM n JOIN auca USING (appliance, tag_a, tag_b) JOIN aucb USING (appliance, tag_a, tag_b)""")
