import numpy as np
from tokenizers import Tokenizer

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import packing
from voltframe.llm.queries import tokenizer_path

TRICKY = [
    "don't I'LL we've 'tis", "a.b,c ., ,, .. x.. x., <|endoftext|>", "ΣΑΣ J̌ İx \xc7A", "a\x1cb\x85c\xa0d",
    "日本語 テスト。 мир", "① \xbd x\xb2 12,5 é", "\U0001f600 ok \xdf ẞ",
    "হয় হয়, पड़", "한 豈見.",  # letters that NFC rewrites
]


def test_word_ids_are_those_of_the_whole_text():
    texts = [*TRICKY, *(t or "" for t in ODD_TEXTS), prose(1, 500)]
    expected = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    for ids, whole in zip(packing.WordEncoder(tokenizer_path())(texts, 1), expected):
        assert ids.tolist() == [*whole.ids, 1]


def test_levels_follow_the_sum_of_squares():
    draw = np.random.default_rng(2)
    packer = packing.Packer(16)
    for rest in draw.integers(1, 16, 400).tolist():
        options = {}
        for level in range(16 - rest + 1):
            if level == 0 or packer.count[level]:
                after = packer.count.copy()
                after[level] -= level > 0
                after[level + rest] += level + rest < 16
                options[level] = int((after**2).sum())
        assert options[packer.best_level(rest)] == min(options.values())
        list(packer.add(0, np.zeros(rest, np.uint32)))


def test_every_token_lies_in_one_place_and_nothing_is_padded(spark):
    texts = [*TRICKY, *ODD_TEXTS, *(prose(i, 20 + 7 * i) for i in range(120))]
    docs = documents(spark, texts).repartition(3, "doc_id")
    pieces = packing.pack(docs, tokenizer_path(), size=256).collect()
    expected = packing.WordEncoder(tokenizer_path())([t or "" for t in texts], 1)
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert (len(ids), p["start"], p["doc_tokens"]) == (
            p["length"], len(found.get(p["doc_id"], [])), len(expected[p["doc_id"]])
        )
        found.setdefault(p["doc_id"], []).extend(ids)
    assert found == {i: ids.tolist() for i, ids in enumerate(expected)}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())


def test_large_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([((1 << 60) + 1, "a"), (None, "a")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.pack(docs, tokenizer_path()).collect()} == {(1 << 60) + 1, None}
    assert packing.pack(empty(spark), tokenizer_path()).count() == 0
