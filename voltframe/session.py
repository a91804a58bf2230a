"""Session settings and shared output folders.

Every job works in UTC: minute bins, day offsets and the spring clock change
all assume it.  Jobs that write tables put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Applications that have the library's code.
_SHARED_WITH: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a runtime setting another value for the time of a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def share_code(spark: SparkSession) -> None:
    """Let executors import this library where it isn't installed on them."""
    context = spark.sparkContext
    if context.applicationId not in _SHARED_WITH:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHARED_WITH.add(context.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, as ``spark.checkpoint.dir`` names it.

    A session on one machine that names none gets a folder under its warehouse
    directory; on a cluster that is an error, since executors might not see it.
    """
    context = spark.sparkContext
    path = context.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/voltframe-shared"
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for state that later runs read back (models, manifests)."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in key).strip("_")
    return f"{shared_dir(spark)}/{job}/{safe}"


def materialize(df):
    """Cut lineage once for a result several branches read.

    A reliable checkpoint into the shared checkpoint folder: later branches
    read the written rows instead of recomputing the shuffles beneath, and
    a lost executor does not force the upstream plan to rerun.
    """
    spark = df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)
