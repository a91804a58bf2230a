import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import bm25, hnsw


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(30, 24))
    return (centers[draw.integers(0, 30, 3000)] + 0.5 * draw.normal(size=(3000, 24))).astype(np.float32)


def nearest(vectors, query, k):
    wide = vectors.astype(float)
    scores = wide @ wide[query] / np.linalg.norm(wide, axis=1) / np.linalg.norm(wide[query])
    scores[query] = -2
    return sorted(zip(-scores.round(12), range(len(wide))))[:k]


def test_vector_search_finds_the_nearest(spark, monkeypatch, vectors):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 1000)
    monkeypatch.setattr(hnsw, "QUERY_ROWS", 20)
    table = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"
    )
    found = hnsw.neighbours(table, table.where("vec_id % 50 = 0"))
    # Queries go to every shard: joined with the graphs, all their copies could be broadcast.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    found = found.collect()
    hits = 0
    for query in range(0, 3000, 50):
        rows = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        want = nearest(vectors, query, 5)
        hits += len({i for _, i in want} & {r[1] for r in rows})
    assert hits / 300 > 0.95


def test_noisy_copies_of_a_vector_are_found():
    draw = np.random.default_rng(3)
    wide = draw.normal(size=(2000, 64))
    wide[1:2000:2] = wide[0] + 0.05 * draw.normal(size=(1000, 64))
    unit = (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)
    graphs = [hnsw.link(unit[:size]) for size in hnsw.levels(len(unit))]
    reached, todo = {0}, [0]
    while todo:
        new = set(graphs[0][todo.pop()].tolist()) - reached - {-1}
        reached |= new
        todo += new
    assert len(reached) == 2000
    copies = unit[1:2000:2]
    want = np.argsort(-(copies @ unit.T), axis=1)[:, :6].tolist()
    hits = sum(len(set(a) & set(b)) for a, b in zip(hnsw.nearest(unit, graphs, copies).tolist(), want))
    assert hits / 6000 > 0.95


def test_equal_vectors_go_by_id_and_unusable_ones_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(100)] + [
        (100, None),
        (101, [0.0, 0.0]),
        (102, [nan, 1.0]),
        (103, [inf, 1.0]),
        (104, [None, 1.0]),
        (105, [2.0, 1.0]),
        (0, [1.0, 2.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hnsw.neighbours(table, table.where("vec_id % 50 = 0"), 5).collect()
    ids = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 50, 100)}
    assert ids == {0: [1, 2, 3, 4, 5], 50: [0, 1, 2, 3, 4], 100: []}
    few = table.where("vec_id in (3, 105)")
    assert [(r["query_id"], r["vec_id"]) for r in hnsw.neighbours(few, few.where("vec_id = 3")).collect()] == [(3, 105)]
    assert hnsw.neighbours(table.limit(0), table).count() == 0


def best_documents(texts, query, k):
    words = [Counter((t or "").lower().split()) for t in texts]
    average = sum(sum(w.values()) for w in words) / len(words)
    found = []
    for i, own in enumerate(words):
        score = 0.0
        for word in words[query]:
            n = sum(word in w for w in words)
            weight = math.log(1 + (len(words) - n + 0.5) / (n + 0.5))
            score += weight * own[word] * 2.2 / (own[word] + 1.2 * (0.25 + 0.75 * sum(own.values()) / average))
        if i != query and score > 0:
            found.append((-round(score, 7), i))
    return [i for _, i in sorted(found)[:k]]


def test_document_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(bm25, "FREQUENT", 5)
    monkeypatch.setattr(bm25, "BLOCK_DOCS", 8)
    monkeypatch.setattr(bm25, "QUERY_BLOCK", 4)
    draw = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in draw.zipf(1.3, draw.integers(1, 60)) if x < 500) for _ in range(150)]
    texts += [texts[3], texts[3], *ODD_TEXTS]
    docs = documents(spark, texts).repartition(3)
    found = bm25.top_documents(docs, docs.where("doc_id % 10 = 0"), 7).collect()
    for query in range(0, len(texts), 10):
        ids = [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert ids == best_documents(texts, query, 7)
    assert bm25.top_documents(empty(spark), docs).count() == 0
    assert bm25.top_documents(docs, docs.limit(0)).count() == 0
