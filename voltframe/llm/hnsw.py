"""Approximate nearest neighbours with a small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's graph has levels: all
vectors on the lowest, a sixteenth of a level's on the next. On every level a
vector links to near vectors that came before it, first to some in different
directions, then to the nearest of the others, and they link back. Those that no
full vector links back to hang in a tree from their nearest. A search starts at the first vector of the top
level and keeps the best few it has met; every shard answers every query, and the
answers are merged by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.tables import keep

#: About so many vectors make a shard, and so many queries a block.
SHARD_ROWS, QUERY_ROWS = 8_192, 1_024
#: Links that a vector makes, links it holds at most, vectors a search keeps.
LINKS, WIDTH, BEAM = 16, 48, 96
_BLOCK = 1_024


def levels(count: int) -> list[int]:
    """How many vectors, counted from the first, each level has, lowest first."""
    sizes = [count]
    while sizes[-1] > 2 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def link(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, as rows of ``WIDTH`` places; free places hold -1."""
    count = len(vectors)
    graph = np.full((count, WIDTH), -1, dtype=np.int32)
    near = np.full((count, WIDTH), -np.inf, dtype=np.float32)
    for start in range(0, count, _BLOCK):
        block = vectors[start : start + _BLOCK]
        places = np.arange(start, start + len(block))
        sims = block @ vectors[: start + len(block)].T
        sims[np.arange(sims.shape[1])[None, :] >= places[:, None]] = -np.inf  # only those that came before
        most = min(3 * LINKS, sims.shape[1])
        close = np.argpartition(-sims, most - 1, axis=1)[:, :most]
        close = np.take_along_axis(close, np.argsort(-np.take_along_axis(sims, close, 1), axis=1), 1)
        sims = np.take_along_axis(sims, close, 1)
        chosen = _spread(vectors, close, sims)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        keep_ = np.isfinite(np.take_along_axis(sims, order, 1))  # the nearest passed over fill free places
        graph[places, : order.shape[1]] = np.where(keep_, np.take_along_axis(close, order, 1), -1)
        near[places, : order.shape[1]] = np.where(keep_, np.take_along_axis(sims, order, 1), -np.inf)
    _link_back(graph, near)
    return graph


def _spread(vectors: np.ndarray, close: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """Which candidates, nearest first, are nearer to the vector than to any chosen before them."""
    chosen = np.zeros(close.shape, dtype=bool)
    for start in range(0, len(close), 128):
        part, near = close[start : start + 128], sims[start : start + 128]
        found = vectors[part]
        among = np.einsum("nid,njd->nij", found, found, optimize=True)
        picked = np.zeros(part.shape, dtype=bool)
        for i in range(part.shape[1]):
            nearer = np.where(picked, among[:, i], -np.inf).max(axis=1) < near[:, i]
            picked[:, i] = nearer & np.isfinite(near[:, i]) & (picked.sum(axis=1) < LINKS)
        chosen[start : start + 128] = picked
    return chosen


def _link_back(graph: np.ndarray, near: np.ndarray) -> None:
    """Fill each vector's free places with the nearest of those that link to it.

    The last three places are for trees of vectors that got no such link: a vector's
    first one, and two below each. So every vector is reached from the first.
    """
    source, slot = np.nonzero(graph[:, :LINKS] >= 0)
    target, sims = graph[source, slot], near[source, slot]
    order = np.lexsort((-sims, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    free = (graph >= 0).sum(axis=1)
    fits = free[target] + rank < WIDTH - 3
    graph[target[fits], (free[target] + rank)[fits]] = source[fits]
    left = np.setdiff1d(np.arange(1, len(graph)), source[fits])
    left = left[np.lexsort((-near[left, 0], graph[left, 0]))]
    nearest_ = graph[left, 0]
    first = np.searchsorted(nearest_, nearest_)
    rank = np.arange(len(left)) - first
    above = np.where(rank == 0, nearest_, left[first + np.maximum(rank - 1, 0) // 2])
    place = np.where(rank == 0, WIDTH - 3, WIDTH - 2 + (rank - 1) % 2)
    new = ~(graph[above] == left[:, None]).any(axis=1)
    graph[above[new], place[new]] = left[new]


def search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best vectors met for each query, best first, and their similarities; all queries step together."""
    count = len(queries)
    rows = np.arange(count)
    found = np.full((count, beam), -1, dtype=np.int64)
    sims = np.full((count, beam), -np.inf, dtype=np.float32)
    open_ = np.zeros((count, beam), dtype=bool)
    seen = np.zeros((count, len(vectors) + 1), dtype=bool)
    seen[:, -1] = True  # stands for free places
    found[:, 0], open_[:, 0] = starts, True
    sims[:, 0] = np.einsum("qd,qd->q", queries, vectors[starts])
    seen[rows, starts] = True
    while len(rows):
        best = open_[rows].argmax(axis=1)
        rows, best = rows[open_[rows, best]], best[open_[rows, best]]
        open_[rows, best] = False
        near = graph[found[rows, best]]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        new = np.where(fresh, np.einsum("qd,qnd->qn", queries[rows], vectors[near]), -np.inf)
        all_sims = np.concatenate((sims[rows], new), axis=1)
        order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
        sims[rows] = np.take_along_axis(all_sims, order, 1)
        found[rows] = np.take_along_axis(np.concatenate((found[rows], near), axis=1), order, 1)
        still_open = np.take_along_axis(np.concatenate((open_[rows], fresh), axis=1), order, 1)
        open_[rows] = still_open & np.isfinite(sims[rows])
    return found, sims


def nearest(vectors: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Places of up to ``BEAM`` near vectors for each query; -1 where there are fewer."""
    starts = np.zeros(len(queries), dtype=np.int64)
    for graph in reversed(graphs[1:]):
        starts = search(vectors[: len(graph)], graph, queries, starts, 4)[0][:, 0]
    found, sims = search(vectors, graphs[0], queries, starts, BEAM)
    return np.where(np.isfinite(sims), found, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def usable(table: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null or zero, and all components finite."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))


def index(table: DataFrame, copies: int) -> DataFrame:
    """A row for each shard: its number, distinct vectors, graphs and the ids of each vector.

    Of rows with the same vector only the ``copies`` smallest ids are kept: no
    search that returns fewer can tell them from the rest.
    """
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    rows = (
        table.select("vec_id", "embedding")
        .distinct()
        .withColumn("copy", F.row_number().over(alike))
        .where(F.col("copy") <= copies)
    )
    rows = rows.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    rows = keep(rows, "distinct-vectors")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        vectors = np.array(shard["embedding"].to_pylist(), dtype=np.float32)
        order = np.random.default_rng(7).permutation(np.lexsort(vectors.T))
        vectors, unit = vectors[order], _unit(vectors[order].astype(float))
        graphs = [link(unit[:size]) for size in levels(len(unit))]
        ids = shard["ids"].to_pylist()
        return pa.table(
            {
                "shard": pa.array([shard["shard"][0].as_py()], pa.int32()),
                "vectors": pa.array([vectors.tobytes()], pa.binary()),
                "graphs": pa.array([[g.tobytes() for g in graphs]], pa.list_(pa.binary())),
                "ids": pa.array([[ids[i] for i in order]], pa.list_(pa.list_(pa.int64()))),
            }
        )

    schema = "shard int, vectors binary, graphs array<binary>, ids array<array<long>>"
    return keep(rows.groupBy("shard").applyInArrow(build, schema), "vector-graphs")


def neighbours(table: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``, its own id left out.

    Both have ``vec_id`` and ``embedding`` of one length. Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller
    id. Rows without a usable vector take no part, repeated rows count once. All
    others of ``table`` are in the index.
    """
    graphs = index(usable(table), k + 1)
    shards = graphs.agg(F.max("shard")).first()[0]
    asked = keep(usable(queries).select("vec_id", "embedding").distinct(), "vector-queries")
    blocks = -(-asked.count() // QUERY_ROWS)
    blocked = (
        asked.groupBy(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(1, blocks))).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    )
    # Each shard's task gets its graph once, then all blocks of queries. A join would repeat the
    # graph for every block, or broadcast a copy of the queries for every shard.
    sent = blocked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards or 0))))
    rows = graphs.withColumn("block", F.lit(-1).cast("long")).unionByName(sent, allowMissingColumns=True)
    rows = rows.repartition((shards or 0) + 1, "shard").sortWithinPartitions("shard", "block")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = None
        for batch in batches:
            for row in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                if row["vectors"] is not None:
                    levels_ = [np.frombuffer(g, np.int32).reshape(-1, WIDTH) for g in row["graphs"]]
                    vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(levels_[0]), -1)
                    unit, ids_of = _unit(vectors.astype(float)), row["ids"]
                elif vectors is not None:  # an empty table has queries only
                    yield ranked_in(vectors, unit, levels_, ids_of, row["queries"])

    def ranked_in(vectors, unit, levels_, ids_of, queries) -> pa.RecordBatch:
        asked = np.array([q["embedding"] for q in queries], dtype=np.float32).astype(float)
        rows = []
        for query, own, found in zip(queries, asked, nearest(unit, levels_, _unit(asked))):
            found = found[found >= 0]
            near = vectors[found].astype(float)
            scores = (near * own).sum(axis=1) / np.sqrt((near * near).sum(axis=1)) / np.sqrt((own * own).sum())
            hits = (
                (-s, i)
                for s, place in zip(scores.tolist(), found)
                for i in ids_of[place]
                if i != query["vec_id"]
            )
            rows += [(query["vec_id"], i, -s) for s, i in sorted(hits)[:k]]
        ids, found, scores = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(found, pa.int64()), pa.array(scores, pa.float64())],
            ["query_id", "vec_id", "score"],
        )

    answers = (
        rows.select("queries", "vectors", "graphs", "ids")
        .mapInArrow(answer, "query_id long, vec_id long, score double")
    )
    best = answers.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    )
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
