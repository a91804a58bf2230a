import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import simhash
from voltframe.llm.components import components


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in [*ODD_TEXTS, prose(1), prose(2, 700), "A b  C\x0bd é ü"]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_links_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(3)
    centers = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array(
        [np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, 3, dtype=np.uint64)) for _ in range(900)]
    )
    prints = np.unique(
        np.concatenate((centers[draw.integers(0, 40, 900)] ^ flips, draw.integers(0, 1 << 63, 300, dtype=np.uint64)))
    )
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    roots = {r["node"]: r["root"] for r in components(simhash.linked_fingerprints(table, 4, tile_rows=50)).collect()}

    expected = {int(x): int(x) for x in prints.view(np.int64)}
    todo = set(expected)
    while todo:
        group, edge = set(), [min(todo)]
        while edge:
            x = edge.pop()
            group.add(x)
            near = prints[np.bitwise_count(prints ^ np.array([x]).view(np.uint64)[0]) <= 4].view(np.int64).tolist()
            edge += set(near) - group - set(edge)
        expected |= {x: min(group) for x in group}
        todo -= group
    assert {x: roots.get(x, x) for x in expected} == expected


def test_a_large_group_of_near_copies_needs_few_links():
    tile = np.uint64(7) ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    assert len(simhash.near_links(tile, tile, 4)) == 63


def test_groups_and_kept_documents(spark):
    copy = prose(5, 300)
    texts = [copy, prose(6), copy, copy.upper(), *ODD_TEXTS, prose(7)]
    docs = documents(spark, texts).union(documents(spark, texts).where("doc_id = 9"))  # one row comes twice
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 7, 8, 9]


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, [prose(1), prose(1), prose(2)]).withColumn(
        "doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id"))
    )
    assert {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()} == {
        (None, 1), (1, 1), (2, 2)
    }
    assert simhash.drop_near_duplicates(docs).count() == 2
    assert simhash.drop_near_duplicates(empty(spark)).count() == 0
