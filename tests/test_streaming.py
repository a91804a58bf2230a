"""Merges of arriving rows: nothing is lost or counted twice, however the rows are cut into batches."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from tests.helpers import assert_same_rows, data_dir, run_sql
from voltframe.session import run_dir
from voltframe.sources.tables import READINGS_SCHEMA
from voltframe.streaming import jobs

DAY = dt.datetime(2024, 5, 10)


def reading(seq, minutes, received, watts="100"):
    return (1, 10, DAY + dt.timedelta(minutes=minutes), watts, seq, DAY + dt.timedelta(minutes=received))


def score(minutes, proba, site=1):
    ts = DAY + dt.timedelta(minutes=minutes)
    return (site, 10, ts, "kettle", proba, "v1", ts)


def test_score_stream_restart_is_idempotent(spark):
    base = data_dir("sf0.001")
    state = run_dir(spark, "test_stream")
    first = jobs.stream_score_merge(spark, base, state).toPandas()
    second = jobs.stream_score_merge(spark, base, state).toPandas()
    assert_same_rows(second, first)
    expected = run_sql(base, jobs.STREAMING_SCORE_MERGE_SQL)
    assert_same_rows(second[["site_meter_id", "ts", "appliance", "proba", "model_tag"]], expected)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    path = os.path.join(tmp_path, "readings.parquet")
    rows = [reading(i, i, i) for i in range(30)]
    for start in range(0, 30, 10):
        spark.createDataFrame(rows[start:start + 10], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    state = run_dir(spark, "test_folder")
    assert jobs.stream_minute_means(spark, str(tmp_path), state).count() == 30
    spark.createDataFrame([reading(40, 40, 40)], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    assert jobs.stream_minute_means(spark, str(tmp_path), state).count() == 31
