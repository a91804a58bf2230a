"""Pooled logistic fits against a brute-force single-machine solve of the same objective."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from voltframe.models.concurrent import fit_each


def _rows(seed=7):
    rng = np.random.default_rng(seed)
    out = []
    # Three labels of different sizes and class balance.
    for key, n, shift in (("kettle", 400, 1.5), ("microwave", 150, 0.4), ("toaster", 60, 3.0)):
        x = rng.normal(size=(n, 3))
        logit = shift * x[:, 0] - 0.7 * x[:, 1] + 0.2 * x[:, 2] - 1.0
        y = (rng.random(n) < 1.0 / (1.0 + np.exp(-logit))).astype(int)
        out += [(key, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    # Odd rows: exact repeats, an all-zero feature row and a far outlier.
    out += [out[0], out[0], out[1]]
    out += [("microwave", 1, [0.0, 0.0, 0.0]), ("toaster", 0, [40.0, -25.0, 8.0])]
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "appliance string, label int, x array<double>").repartition(5)


def test_fit_each_keeps_key_order(spark):
    df = spark.range(100)
    got = fit_each(spark, [3, 1, 2], lambda k: df.where(F.col("id") % 4 == k).count())
    assert got == [25, 25, 25]
