"""Concurrent Spark ML fits, one per label.

Pooled models are fitted per appliance with Spark ML.  Each fit is an
iterative job chain whose passes are short, so fitting the appliances one
after another leaves most of the cluster idle between passes.  Submitting
the fits from a small driver thread pool (as Spark ML's own
``CrossValidator(parallelism=...)`` does) lets the scheduler interleave their
tasks; every fit stays a distributed Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

K = TypeVar("K")
R = TypeVar("R")


def fit_each(spark: SparkSession, keys: Sequence[K], fit: Callable[[K], R], parallelism: int = 4) -> list[R]:
    """``[fit(k) for k in keys]``, with up to ``parallelism`` fits running at once.

    Results keep the order of ``keys``; the first failure is raised.
    """
    if len(keys) <= 1 or parallelism <= 1:
        return [fit(k) for k in keys]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(keys))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(fit), k) for k in keys]
        return [f.result() for f in futures]
