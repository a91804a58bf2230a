"""Exact BM25 top-k search with block-max pruning.

Each shard of the index holds the postings of some thousand documents. Words
that few documents have are scored through their postings. The most frequent
words, whose postings make up most of an index, are scored last and block by
block: the largest weight each has in a block bounds what the block's documents
can still reach, and blocks below a query's k-th best score are passed over.
Document counts, word counts and lengths cover all shards, so the merged result
is that of one large index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.tables import keep
from voltframe.session import run_dir

SHARD_DOCS = 4_096
#: Shards that a task searches one after the other, once there are enough to keep all cores busy.
TASK_SHARDS = 16
#: Documents in a block, words scored by blocks, queries sent out and scored together.
BLOCK_DOCS, FREQUENT, QUERY_BLOCK, QUERY_STEP = 256, 768, 4_096, 64
_WORD = re.compile(r"[^\W_]+")
_KNOWN_WORDS = 400_000
#: Share of a score that single precision may be off by; what it finds is scored again in double.
_SLACK = 1e-4

_SHARD = "ids array<long>, lengths binary, words array<long>, counts array<int>, docs binary, times binary"


class Words:
    """Hashes of a text's lower-case words, remembering those of words seen before."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        known = self.known
        for word in {w for w in words if w not in known}:
            known[word] = xxhash.xxh64_intdigest(word) - (1 << 63)
        return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))


def index(docs: DataFrame) -> DataFrame:
    """A row for each shard of ``docs`` (``doc_id``, ``text``), made where the texts are read."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, ids, found = Words(), [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc_id)
                found.append(split(text))
                if len(ids) == SHARD_DOCS:
                    yield shard(ids, found)
                    ids, found = [], []
        if ids:
            yield shard(ids, found)

    def shard(ids: list, found: list[np.ndarray]) -> pa.RecordBatch:
        each = [np.unique(words, return_counts=True) for words in found]
        words = np.concatenate([w for w, _ in each])
        docs = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(w) for w, _ in each])
        times = np.concatenate([t for _, t in each]).astype(np.uint32)
        order = np.argsort(words, kind="stable")
        distinct, counts = np.unique(words, return_counts=True)
        lengths = np.array([len(w) for w in found], dtype=np.uint32)
        columns = [
            ids, lengths.tobytes(), distinct, counts.astype(np.int32), docs[order].tobytes(), times[order].tobytes()
        ]
        types = [
            pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()
        ]
        names = [f.split()[0] for f in _SHARD.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names)

    return keep(docs.select("doc_id", "text").mapInArrow(build, _SHARD), "bm25-shards")


def _query_words(queries: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            found = [np.unique(words(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["query_id", "words"]
            )

    rows = queries.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return (
        rows.mapInArrow(split, "query_id long, words array<long>")
        .select("query_id", F.explode("words").alias("word"))
        .distinct()
    )


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best documents for each query text, a document of the query's own id left out.

    Both tables have ``doc_id`` and ``text``; each of a query's words counts once.
    Columns: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``; ties go to the
    smaller id. Documents that share no word with a query aren't found, nor are
    those without an id. Rows that repeat an id are ranked each by itself.
    """
    shards = index(docs.where("doc_id is not null"))
    lengths = shards.select(F.size("ids").alias("docs"))
    total = lengths.agg(F.sum("docs"), F.count("*")).first()
    count = total[0] or 0
    words = (
        shards.select(F.explode(F.arrays_zip("words", "counts")).alias("at"))
        .groupBy("at.words")
        .agg(F.sum("at.counts").alias("found"))
    )
    weight = F.log(1 + (count - F.col("found") + 0.5) / (F.col("found") + 0.5))
    words = keep(words.select(F.col("words").alias("word"), "found", weight.alias("weight")), "bm25-words")
    frequent = np.array(
        [r["word"] for r in words.orderBy(F.desc("found"), "word").limit(FREQUENT).collect()], dtype=np.int64
    )
    average = _average_length(shards)

    asked = (
        _query_words(queries)
        .join(words, "word")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("words"))
    )
    asked = keep(asked.select("query_id", "words.word", "words.weight"), "bm25-queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    # A task searches its shards one after the other and returns the best of all of them.
    shards = shards.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, total[1] // TASK_SHARDS))
    schema = "query_id long, doc_id long, score double"
    path = run_dir(docs.sparkSession, "bm25-found")
    for block in range(blocks):  # each block of queries goes to all shards; the driver holds one at a time
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        search = _searcher(part, frequent, average, k, k1, b)
        shards.mapInArrow(search, schema).write.mode("append").parquet(path)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    found = docs.sparkSession.read.schema(schema).parquet(path)
    ranked = found.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    )
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _average_length(shards: DataFrame) -> float:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["lengths"]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(x.sum()) for x in lengths], pa.int64()),
                    pa.array([len(x) for x in lengths], pa.int64()),
                ],
                ["words", "docs"],
            )

    sums = shards.select("lengths").mapInArrow(add, "words long, docs long").agg(F.sum("words"), F.sum("docs")).first()
    return max(1.0, (sums[0] or 0) / (sums[1] or 1))


def _searcher(queries: pa.Table, frequent: np.ndarray, average: float, k: int, k1: float, b: float):
    """A function that finds the best ``k`` documents of a task's shards for each of ``queries``."""
    query_ids = queries["query_id"].to_numpy()
    sizes = np.array([len(w) for w in queries["word"]], dtype=np.int64)
    words, weights = (
        np.concatenate([c.values.to_numpy() for c in queries[name].chunks]) for name in ("word", "weight")
    )
    ends = np.concatenate(([0], np.cumsum(sizes)))
    frequent = np.sort(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(query_ids), k))  # each query's best scores so far, which later shards must reach
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for batch in batches:
            for i in range(len(batch)):
                shard = Shard({name: batch[name][i] for name in batch.schema.names}, frequent, average, k1, b)
                for start in range(0, len(query_ids), QUERY_STEP):
                    stop = min(start + QUERY_STEP, len(query_ids))
                    part = slice(ends[start], ends[stop])
                    rows = np.repeat(np.arange(stop - start), sizes[start:stop])
                    query, doc, score = shard.search(
                        query_ids[start:stop], rows, words[part], weights[part], best[start:stop]
                    )
                    found.append((query + start, doc, score))
                found = [_top(*(np.concatenate(c) for c in zip(*found)), k)]
                del shard  # before the next one is made
        query, doc, score = found[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(doc), pa.array(score)], ["query_id", "doc_id", "score"]
        )

    return run


def _top(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query; ties go to the smaller document id."""
    order = np.lexsort((doc, -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return query[order], doc[order], score[order]


class Shard:
    """A shard's postings, with the frequent words' weights as a table of documents by words.

    The table is kept in single precision to find candidates, and in double to score them.
    """

    def __init__(self, row: dict, frequent: np.ndarray, average: float, k1: float, b: float):
        read = {
            name: np.frombuffer(row[name].as_buffer(), kind)
            for name, kind in (("lengths", np.uint32), ("docs", np.uint16), ("times", np.uint32))
        }
        self.ids, self.words = row["ids"].values.to_numpy(), row["words"].values.to_numpy()
        self.ends = np.concatenate(([0], np.cumsum(row["counts"].values.to_numpy(), dtype=np.int64)))
        times = read["times"].astype(float)
        self.docs = read["docs"]
        self.weights = times * (k1 + 1) / (times + k1 * (1 - b + b * read["lengths"][self.docs] / average))
        self.frequent = frequent
        size = -(-len(self.ids) // BLOCK_DOCS) * BLOCK_DOCS
        table = np.zeros((size, len(frequent)))
        for column, word in enumerate(frequent):
            at = np.searchsorted(self.words, word)
            if at < len(self.words) and self.words[at] == word:
                part = slice(self.ends[at], self.ends[at + 1])
                table[self.docs[part], column] = self.weights[part]
        # Documents with the same frequent words lie together, so that blocks differ.
        common = np.argsort(-(table > 0).sum(axis=0), kind="stable")[:12]
        order = np.lexsort((table[: len(self.ids), common] > 0).T) if len(common) else np.arange(len(self.ids))
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        self.docs, self.ids = place[self.docs], self.ids[order]
        table[: len(order)] = table[order]
        self.exact = table
        self.table = self.exact.astype(np.float32)
        self.most = self.table.reshape(-1, BLOCK_DOCS, len(frequent)).max(axis=1)

    def search(
        self, ids: np.ndarray, rows: np.ndarray, words: np.ndarray, weights: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Places of queries, document ids and scores of documents that may be among the best of a query.

        ``rows`` tells whose word is whose. ``best`` has each query's best scores of
        earlier shards, the lowest first, and is brought up to date.
        """
        k = best.shape[1]
        at = np.searchsorted(self.frequent, words)
        common = self.frequent[np.minimum(at, len(self.frequent) - 1)] == words
        exact = np.zeros((len(ids), len(self.frequent)))
        exact[rows[common], at[common]] = weights[common]
        asked = exact.astype(np.float32)
        scores = self._rare(len(ids), rows[~common], words[~common], weights[~common])

        bounds = scores.reshape(len(ids), -1, BLOCK_DOCS).max(axis=2) + asked @ self.most.T
        bounds *= 1 + _SLACK
        hits = []
        for block in np.argsort(-bounds.sum(axis=0)):
            open_ = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] >= best[:, 0]))
            start = block * BLOCK_DOCS
            docs = self.ids[start : start + BLOCK_DOCS]
            found = scores[open_, start : start + len(docs)] + asked[open_] @ self.table[start : start + len(docs)].T
            found[ids[open_][:, None] == docs[None, :]] = 0
            query, doc = np.nonzero((found > 0) & (found * (1 + _SLACK) >= best[open_, :1]))
            if len(query):
                hits.append((open_[query], doc + start, found[query, doc]))
                some = np.unique(query)
                best[open_[some]] = np.partition(
                    np.concatenate((best[open_[some]], found[some]), axis=1), -k, axis=1
                )[:, -k:]
                best[open_[some]] = np.sort(best[open_[some]], axis=1)
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query, doc, score = (np.concatenate(c) for c in zip(*hits))
        close = score * (1 + _SLACK) >= best[query, 0]
        query, doc = query[close], doc[close]
        score = np.empty(len(query))
        for start in range(0, len(query), 2048):
            part = slice(start, start + 2048)
            common = np.einsum("hw,hw->h", exact[query[part]], self.exact[doc[part]])
            score[part] = (scores[query[part], doc[part]] + common).round(9)
        return query, self.ids[doc], score

    def _rare(self, count: int, rows: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores (queries by documents) that come from words outside the table."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        at, rows, weights = at[known], rows[known], weights[known]
        sizes = self.ends[at + 1] - self.ends[at]
        spots = np.repeat(self.ends[at] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        cells = np.repeat(rows, sizes) * len(self.table) + self.docs[spots]
        parts = np.repeat(weights, sizes) * self.weights[spots]
        return np.bincount(cells, parts, count * len(self.table)).reshape(count, -1)
