"""Incremental and streaming jobs over arriving readings and detector scores.

``readings_incremental_merge`` replays the readings table in arrival
(``received_at``) batches through the merge; the streaming jobs read their
table folders with Structured Streaming and merge each micro-batch with
``foreachBatch``, checkpointing the stream so a restart resumes after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.plans import detector_sql as _d
from voltframe.plans import shared_sql as _q
from voltframe.session import prepare, store_dir
from voltframe.sources.tables import DETECTOR_SCORES_SCHEMA, READINGS_SCHEMA, read_table, table_path
from voltframe.sql import with_ctes as _with
from voltframe.streaming import merge as mg


def arrival_batches(readings: DataFrame, batch_hours: float = 1.0) -> dict[int, int]:
    """Number of rows by start time (epoch seconds) of the arrival windows of ``batch_hours``, in order."""
    secs = int(batch_hours * 3600)
    start = (F.floor(F.unix_seconds("received_at") / secs) * secs).alias("b")
    return {r["b"]: r["count"] for r in readings.groupBy(start).count().orderBy("b").collect()}


def merge_readings_in_batches(spark: SparkSession, readings: DataFrame, state_dir: str,
                              batch_hours: float = 1.0, batches_per_merge: int = 1) -> DataFrame:
    """Merge readings in arrival order, resuming after what is already merged.

    The marker keeps the number of rows of every merged arrival window; a window
    that has gained rows since is merged again, so rows that come late within an
    hour aren't lost.  Merging a row twice changes nothing.  A catch-up run may
    merge ``batches_per_merge`` windows at a time; the table is the same whatever
    the batch length or grouping.

    Late readings reach back into most hours, so in a run of several merges they wait
    and are merged together at its end, which rewrites those hours once.  The marker
    names the arrival spans whose late readings wait; a stopped run's are merged by the next.
    """
    secs = int(batch_hours * 3600)
    marker = mg.read_marker(spark, state_dir)
    done, waiting = marker.get("windows", {}), marker.get("waiting", [])
    pending = [(b, n) for b, n in arrival_batches(readings, batch_hours).items() if done.get(f"{b}+{secs}") != n]
    step = max(1, int(batches_per_merge))
    for i in range(0, len(pending), step):
        group = pending[i:i + step]
        spans = _spans([b for b, _ in group], secs)
        windows = {f"{b}+{secs}": n for b, n in group}
        if len(pending) <= step and not waiting:
            mg.merge_readings(readings.where(_arrived(spans)), state_dir, windows=windows)
            break
        # Measured over an hour before the group's first window.
        recent = (spans[0][0] // 3600 - 1) * 3600
        waiting = waiting + [[lo, hi, recent] for lo, hi in spans]
        on_time = _arrived(spans) & (F.col("ts") >= F.timestamp_seconds(F.lit(recent)))
        mg.merge_readings(readings.where(on_time), state_dir, windows=windows, waiting=waiting)
    if waiting:
        late = F.lit(False)
        for lo, hi, recent in waiting:
            late |= _arrived([(lo, hi)]) & (F.col("ts") < F.timestamp_seconds(F.lit(recent)))
        mg.merge_readings(readings.where(late), state_dir, waiting=[])
    return mg.minute_table(spark, state_dir)


def _arrived(spans: list[tuple[int, int]]) -> Column:
    """Whether a reading arrived in one of the spans, in comparisons that Parquet's statistics can answer."""
    found = F.lit(False)
    for lo, hi in spans:
        start, end = (F.timestamp_seconds(F.lit(t)) for t in (lo, hi))
        found |= (F.col("received_at") >= start) & (F.col("received_at") < end)
    return found


def _spans(starts: list[int], secs: int) -> list[tuple[int, int]]:
    """Windows that follow each other, joined into spans."""
    spans: list[tuple[int, int]] = []
    for start in starts:
        if spans and spans[-1][1] == start:
            spans[-1] = (spans[-1][0], start + secs)
        else:
            spans.append((start, start + secs))
    return spans


def readings_incremental_merge(spark: SparkSession, base_dir: str, batch_hours: float = 1.0,
                               batches_per_merge: int = 24) -> DataFrame:
    """Keep the minute table current as hourly reading batches arrive (late and repeated rows merged)."""
    prepare(spark)
    readings = read_table(spark, base_dir, "readings")
    return merge_readings_in_batches(spark, readings, store_dir(spark, "readings_incremental_merge", base_dir),
                                     batch_hours, batches_per_merge)


def _stream(spark: SparkSession, base_dir: str, name: str, schema):
    """Stream the table's files, whether it is a folder of part files or a single file.

    A micro-batch takes all files that have arrived since the last one: each batch
    rewrites the periods it touches, so a batch for every file would rewrite the
    whole table as often as there are files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    reader = spark.readStream.schema(schema)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", path.getName()).parquet(base_dir)


def _run(stream_df: DataFrame, sink, checkpoint: str) -> None:
    query = (stream_df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_minute_means(spark: SparkSession, base_dir: str, state_dir: str,
                        lateness_days: float | None = None) -> DataFrame:
    """Minute means of readings streamed from the table folder, merged per micro-batch."""
    stream = _stream(spark, base_dir, "readings", READINGS_SCHEMA)
    _run(stream, lambda df, _id: mg.merge_readings(df, state_dir, lateness_days), f"{state_dir}/_checkpoint")
    return mg.minute_table(spark, state_dir)


def streaming_minute_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute mean power from the readings stream; late rows update their minute."""
    prepare(spark)
    return stream_minute_means(spark, base_dir, store_dir(spark, "streaming_minute_means", base_dir))


def stream_score_merge(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    stream = _stream(spark, base_dir, "detector_scores", DETECTOR_SCORES_SCHEMA)
    _run(stream, lambda df, _id: mg.merge_scores(df, state_dir), f"{state_dir}/_checkpoint")
    return mg.current_scores(spark, state_dir)


def streaming_score_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current detector scores maintained from the score stream, newer emissions replacing older ones."""
    prepare(spark)
    out = stream_score_merge(spark, base_dir, store_dir(spark, "streaming_score_merge", base_dir))
    return out.select("site_meter_id", "ts", "appliance", "proba", "model_tag")


def stream_run_cleaning(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    def sink(df, _id):
        mg.refresh_cleaning(spark, state_dir, mg.merge_scores(df, state_dir))

    _run(_stream(spark, base_dir, "detector_scores", DETECTOR_SCORES_SCHEMA), sink, f"{state_dir}/_checkpoint")
    return mg.cleaned_table(spark, state_dir)


def streaming_run_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ON/OFF decisions maintained from the score stream."""
    prepare(spark)
    return stream_run_cleaning(spark, base_dir, store_dir(spark, "streaming_run_cleaning", base_dir))


# Reference SQL (DuckDB): the final tables after every batch has been merged.

READINGS_INCREMENTAL_MERGE_SQL = _with(_q.READINGS_UTC, _q.KEPT_READINGS, _q.MINUTE_BINS,
                                       "SELECT meter_id, ts, watts, n_readings FROM bins")
STREAMING_MINUTE_MEANS_SQL = READINGS_INCREMENTAL_MERGE_SQL
STREAMING_SCORE_MERGE_SQL = _with(_d.SCORES, _d.LATEST,
                                  "SELECT site_meter_id, ts, appliance, proba, model_tag FROM latest")
STREAMING_RUN_CLEANING_SQL = _with(_d.SCORES, _d.LATEST, _d.DECISIONS, _d.RUNS, _d.CLEAN,
                                   "SELECT site_meter_id, appliance, ts, pred_on, pred_on_clean FROM clean")
