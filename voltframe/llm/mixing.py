"""Mixing sources to target weights by repeating and leaving out documents.

Every document of a source gets the same fractional number of copies. Pivotal
rounding makes it whole: of two documents with fractional copies, one hands
words to the other until one of them is a whole number, by a draw that leaves
both expectations as they were. The source's words stay the same at every step,
so only the last document left over shifts them. Leaves of a reduction tree do
this for some thousand documents each, and the one document each leaves open
goes up to the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.tables import doc_key, keep, keyed, word_count

#: About so many documents are rounded by one task at a time, and so many leftovers at the next level.
LEAF_ROWS, FAN_IN = 16_384, 256


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``share`` times all words by them. No target is above ``most`` times
    its source's words; what is over is shared anew among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in names if s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ -= set(full)
    return targets


def pivotal(part: np.ndarray, words: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``part`` (fractions) to 0 or 1, all but one at most, keeping the sum of ``part * words``."""
    part, held = part.astype(float).tolist(), -1
    for i, (w, draw) in enumerate(zip(words.tolist(), draws.tolist())):
        if held < 0:
            held = i
            continue
        v = words[held].item()
        take = min(part[held] * v, (1 - part[i]) * w)  # words that the held document can hand over
        give = min((1 - part[held]) * v, part[i] * w)
        if draw * (take + give) < give:
            empties = part[held] * v <= (1 - part[i]) * w
            part[i] = part[i] + take / w if empties else 1.0
            part[held] = 0.0 if empties else part[held] - take / v
            held = i if empties else held
        else:
            fills = (1 - part[held]) * v <= part[i] * w
            part[i] = part[i] - give / w if fills else 0.0
            part[held] = 1.0 if fills else part[held] + give / v
            held = i if fills else held
        if not 1e-12 < part[held] < 1 - 1e-12:
            part[held], held = float(round(part[held])), -1
    return np.array(part)


def _round_group(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("order")
    draws = np.random.default_rng(abs(rows["order"][0].as_py())).random(len(rows))
    part = pivotal(rows["part"].to_numpy(), rows["words"].to_numpy(), draws)
    return rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(part))


def copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``key`` (see ``doc_key``), ``repeats`` (rows of that key), ``size``
    (words), ``source_size``, ``target`` (words to take from its source) and
    ``copies`` (0 to ``most``). Rows that repeat both id and text are decided
    together. Documents without words are drawn one by one. The same table gives
    the same result. One row for each source reaches the driver: sources are the
    mix's settings, each with a weight.
    """
    spark = docs.sparkSession
    rows = docs.select(doc_key().alias("key"), "source", word_count(F.col("text")).alias("size"))
    rows = keep(rows.groupBy("key", "source", "size").agg(F.count("*").alias("repeats")), "mix-sizes")
    found = (
        rows.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("repeats")).alias("size"), F.count("*").alias("n"))
        .collect()
    )
    sizes = {r["source"]: r["size"] for r in found}
    targets = source_targets(sizes, weights, share, most)
    each = [
        (s, sizes[s], targets[s], min(most, targets[s] / sizes[s]) if sizes[s] else 0.0, -(-r["n"] // LEAF_ROWS))
        for r in found
        for s in [r["source"]]
    ]
    each = spark.createDataFrame(each, "source string, source_size long, target double, rate double, leaves long")
    joined = rows.join(F.broadcast(each), rows["source"].eqNullSafe(each["source"])).drop(each["source"])

    order = F.xxhash64("key", "source")
    fraction = F.col("rate") - F.floor("rate")
    drawn = F.when(F.pmod(F.xxhash64(order), F.lit(1 << 30)) < fraction * (1 << 30), 1.0).otherwise(0.0)
    level = joined.select(
        "*", order.alias("order"), (F.col("size") * F.col("repeats")).alias("words"), F.pmod(order, "leaves").alias("leaf"),
        F.when(F.col("size") == 0, drawn).otherwise(fraction).alias("part"),
    )
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    done, leaves = level.where(~is_open), max([1, *(-(-r["n"] // LEAF_ROWS) for r in found)])
    level = level.where(is_open)
    while True:
        level = keep(level.groupBy("source", "leaf").applyInArrow(_round_group, level.schema), "mix-level")
        if leaves == 1:
            break
        done = done.union(level.where(~is_open))
        level, leaves = level.where(is_open).withColumn("leaf", F.floor(F.col("leaf") / FAN_IN)), -(-leaves // FAN_IN)
    drawn = F.when(F.pmod(F.xxhash64("order"), F.lit(1 << 30)) < F.col("part") * (1 << 30), 1.0).otherwise(0.0)
    last = F.when(is_open, drawn).otherwise(F.col("part"))
    done = done.union(level.withColumn("part", last))
    return done.select(
        "key",
        "repeats",
        "size",
        "source_size",
        "target",
        "source",
        (F.floor("rate") + F.col("part")).cast("int").alias("copies"),
    )


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, all columns as they were."""
    taken = copies(docs, weights, share, most).where("copies > 0")
    rows = (
        keyed(docs).join(taken.select("key", "source", "copies"), "key")
        .where(F.col("row.source").eqNullSafe(F.col("source")))
    )
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
