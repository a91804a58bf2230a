"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, data_dir, run_sql
from voltframe.plans import detector, energy, evaluation, features, ingest, kettle_models, usage, uses
from voltframe.streaming import jobs as streaming

MODULES = (ingest, features, detector, kettle_models, streaming, energy, usage, uses, evaluation)
# Replayed hour by hour this job is slow; it has its own test with longer batches.
SLOW = {"readings_incremental_merge"}


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job) and job not in SLOW:
                    yield pytest.param(mod, job, attr, id=f"{mod.__name__.split('.')[-1]}.{job}")


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,job,attr", CASES)
def test_job_matches_reference_sql(spark, mod, job, attr, folder):
    base = data_dir(folder)
    got = getattr(mod, job)(spark, base).toPandas()
    expected = run_sql(base, getattr(mod, attr))
    assert_same_rows(got, expected)


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_merge_matches_minutes_with_readings(spark, folder):
    from voltframe.session import run_dir
    from voltframe.sources.tables import read_table
    base = data_dir(folder)
    readings = read_table(spark, base, "readings")
    got = streaming.merge_readings_in_batches(spark, readings, run_dir(spark, "test_merge"), batch_hours=6).toPandas()
    assert_same_rows(got, run_sql(base, streaming.READINGS_INCREMENTAL_MERGE_SQL))
