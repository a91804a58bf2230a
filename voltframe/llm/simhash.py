"""Near-duplicate documents by SimHash fingerprints within a bit distance.

A fingerprint has 64 bits, one for each bit position that is set in over half
of the hashes of the text's word shingles. Distinct fingerprints are dealt into
tiles by the population counts of their two halves. Those counts differ by no
more than the fingerprints do, so tile pairs whose counts differ beyond the
radius are never built; all others are compared exactly, with exclusive-or and
bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.components import components
from voltframe.llm.tables import doc_key, keep, keyed

#: About so many fingerprints make a tile.
TILE_ROWS = 16_384
#: Bytes of the exclusive-or of one strip of a tile with another tile.
_STRIP_BYTES = 8 << 20
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text, as a signed 64-bit number; 0 without words.

    A text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=np.uint64)
    # Eight counters share a word: 255 hashes can be added before one overflows.
    padded = np.zeros((-(-len(hashes) // 255), 255), dtype=np.uint64)
    padded.ravel()[: len(hashes)] = hashes
    counts = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        sums = ((padded >> np.uint64(bit)) & _LOW_BITS).sum(axis=1)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a long column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links between the fingerprints of two tiles that differ in ``radius`` bits or fewer.

    Of the links within one group only as many are returned as connect it, so a
    large group of near copies yields rows in proportion to its members.
    """
    n, found = len(left), []
    root = np.arange(n + len(right))
    if np.array_equal(left, right):  # a tile with itself: one node for each fingerprint
        root[n:] = root[:n]
    strip = max(1, _STRIP_BYTES // 8 // max(1, len(right)))
    for start in range(0, n, strip):
        part = left[start : start + strip]
        near = np.flatnonzero(np.bitwise_count(part[:, None] ^ right[None, :]) <= radius)
        a, b = near // len(right) + start, near % len(right) + n
        while len(a):
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            for i in np.unique(root[b], return_index=True)[1]:
                x, y = _top(root, a[i]), _top(root, b[i])
                if x != y:
                    root[max(x, y)] = min(x, y)
                    found.append((a[i], b[i] - n))
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return np.stack((left[a], right[b]), axis=1).view(np.int64)


def _top(root: np.ndarray, node: int) -> int:
    while root[node] != node:
        node = root[node]
    return node


def linked_fingerprints(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect every two fingerprints within ``radius`` bits.

    ``distinct`` has one row for each fingerprint, in a long column of that name.
    """
    high, low = F.bit_count(F.shiftrightunsigned("fingerprint", 32)), F.bit_count(F.expr("fingerprint & 4294967295"))
    cells = distinct.select("fingerprint", high.alias("high"), low.alias("low"))
    parts = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = keep(
        cells.join(F.broadcast(parts), ["high", "low"])  # 33 x 33 rows at most
        .groupBy("high", "low", F.expr("pmod(xxhash64(fingerprint), parts)").alias("part"))
        .agg(F.collect_list("fingerprint").alias("prints")),
        "simhash-tiles",
    )
    steps = [
        (i, j) for i in range(-radius, radius + 1) for j in range(-radius, radius + 1) if abs(i) + abs(j) <= radius
    ]
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps if (i, j) >= (0, 0)))
    left = tiles.withColumn("step", F.explode(steps)).select(
        (F.col("high") + F.col("step.i")).alias("high"), (F.col("low") + F.col("step.j")).alias("low"),
        F.col("part").alias("left_part"), F.col("prints").alias("left"),
        ((F.col("step.i") == 0) & (F.col("step.j") == 0)).alias("same"),
    )
    pairs = left.join(tiles, ["high", "low"]).where("not same or left_part <= part")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["left"], batch["prints"]):
                links = near_links(
                    np.asarray(a, np.int64).view(np.uint64), np.asarray(b, np.int64).view(np.uint64), radius
                )
                yield pd.DataFrame(links, columns=["a", "b"])

    return pairs.select("left", "prints").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Each document with its fingerprint and group.

    Columns: ``key`` (see ``doc_key``), ``doc_id``, ``fingerprint`` (long),
    ``component_id`` (smallest doc_id of the group) and ``first`` (smallest key of
    the group). Documents belong to one group if fingerprints lead from one to the
    other in steps of ``radius`` bits or fewer. Null and empty texts have
    fingerprint 0. A null id is never the smallest unless the group has no other.
    """
    prints = keep(
        docs.select(
            doc_key().alias("key"), "doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    smallest = [
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(F.col("key.id").isNull().alias("none"), "key")).alias("first"),
    ]
    distinct = keep(prints.groupBy("fingerprint").agg(*smallest), "simhash-distinct")
    roots = components(linked_fingerprints(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "component_id", "first"
    )
    rooted = keep(rooted, "simhash-rooted")
    groups = rooted.groupBy("root").agg(F.min("component_id").alias("component_id"), F.min("first").alias("first"))
    named = (
        rooted.select("fingerprint", "root")
        .join(groups, "root")
        .select("fingerprint", "component_id", F.col("first.key").alias("first"))
    )
    return prints.join(named, "fingerprint").select("key", "doc_id", "fingerprint", "component_id", "first")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest id of each group; all columns stay."""
    firsts = near_duplicates(docs, shingle_words, radius).where("key = first").select("key").distinct()
    return keyed(docs).join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
