import numpy as np
import pytest

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import mixing


def test_targets_share_out_what_full_sources_leave():
    targets = mixing.source_targets({"b": 100, "a": 1000, None: 100, "c": 1000}, (3, 1, 2), 1.5, 2.0)
    assert sum(targets.values()) == pytest.approx(1.5 * 2200)
    assert targets[None] == 200
    assert targets["a"] / 3 == pytest.approx(targets["c"] / 2)
    assert targets["b"] == 200
    assert mixing.source_targets({"a": 0}, (3, 1, 2), 1.5, 2.0) == {"a": 0}


def test_rounding_keeps_the_words_and_the_expectation():
    draw = np.random.default_rng(1)
    words = draw.integers(1, 50, 40)
    rounded = np.array(
        [mixing.pivotal(np.full(40, 0.3), words, np.random.default_rng(i).random(40)) for i in range(4000)]
    )
    assert np.allclose(rounded @ words, 0.3 * words.sum())
    assert (((rounded > 1e-9) & (rounded < 1 - 1e-9)).sum(axis=1) <= 1).all()
    assert np.abs(rounded.mean(axis=0) - 0.3).max() < 0.04


def test_sources_meet_their_targets_through_several_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAF_ROWS", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    texts = [prose(i, 1 + i % 37) for i in range(600)]
    sources = ["hot" if i % 3 else "abc"[i % 2] if i % 5 else None for i in range(600)]
    docs = documents(spark, [*texts, *ODD_TEXTS[:4]], [*sources, "a", "a", "hot", None])
    found = mixing.copies(docs).collect()
    assert len(found) == 604
    for source in {r["source"] for r in found}:
        rows = [r for r in found if r["source"] == source]
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in rows) - rows[0]["target"]) <= 37
    assert all(r["copies"] in (0, 1, 2) for r in found)
    assert sorted(mixing.copies(docs).collect(), key=str) == sorted(found, key=str)


def test_mixed_rows_are_whole_and_repeat(spark):
    docs = documents(spark, [prose(i) for i in range(30)] + ODD_TEXTS, ["a"] * 20 + [None] * 15)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert all(r == rows[r["doc_id"]] for r in mixed.collect())
    copies = {r["key"]["id"]: r["copies"] for r in mixing.copies(docs).collect()}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        i: n for i, n in copies.items() if n
    }
    assert mixing.mix(empty(spark)).count() == 0
