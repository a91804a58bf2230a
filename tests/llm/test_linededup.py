import random

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import linededup


def test_patience_finds_increasing_equal_lines():
    draw = random.Random(4)
    for _ in range(200):
        a, b = ([draw.randrange(12) for _ in range(draw.randrange(15))] for _ in range(2))
        pairs = linededup.patience(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert bool(pairs) == bool(set(a) & set(b))


def test_passages_in_another_order_are_found():
    assert sorted(linededup.shared_places([5, 6, 7, 1, 2, 3], [1, 2, 3, 9, 5, 6, 7])) == [0, 1, 2, 3, 4, 5]
    assert sorted(linededup.shared_places([1, 1, 1, 4], [1, 1, 8])) == [0, 1]


def test_the_later_document_loses_shared_blocks(spark):
    passage = f"{prose(1, 20)}\n{prose(2, 4)}\n{prose(3, 30)}"
    texts = [
        f"{prose(10)}\n{passage}\n{prose(11)}",
        f"{passage}\n{prose(12)}\nBye",
        f"{prose(13)}\nBye",  # too short a block
        f"{prose(14)}\n{prose(3, 30)} \n{prose(15)}\n{prose(2, 4)}\n{prose(1, 20)}",
        f"{prose(10)}\n{passage}\n{prose(11)}",
        *ODD_TEXTS,
    ]
    docs = documents(spark, texts)
    left = {r["row"]["doc_id"]: (r["text"], r["removed_lines"]) for r in linededup.without_blocks(docs).collect()}
    assert left[0] == (texts[0], 0)
    assert left[1] == (f"{prose(12)}\nBye", 3)
    assert left[2] == (texts[2], 0)
    assert left[3] == (f"{prose(14)}\n{prose(15)}", 3)
    assert left[4] == ("", 5)
    assert all(left[i] == (texts[i], 0) for i in range(5, 10))
    kept = linededup.drop_repeated_blocks(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9]


def test_a_line_of_many_documents_stays_in_the_first(spark):
    docs = documents(spark, [f"{prose(1, 12)}\n{prose(100 + i)}" for i in range(50)])
    left = {r["row"]["doc_id"]: r["removed_lines"] for r in linededup.without_blocks(docs).collect()}
    assert left == {i: int(i > 0) for i in range(50)}
    assert linededup.drop_repeated_blocks(empty(spark)).count() == 0


def test_blank_lines_do_not_part_a_block(spark):
    verse = "\n\n".join(prose(20 + i, 6) for i in range(8))
    docs = documents(spark, [f"{prose(1)}\n{verse}", f"{prose(2)}\n\n{verse}\n \n{prose(3)}"])
    left = {r["row"]["doc_id"]: (r["text"], r["removed_lines"]) for r in linededup.without_blocks(docs).collect()}
    assert left == {0: (f"{prose(1)}\n{verse}", 0), 1: (f"{prose(2)}\n\n \n{prose(3)}", 15)}


def test_parts_cover_every_shared_run():
    draw = random.Random(6)
    for _ in range(200):
        words = [draw.randrange(1, 15) for _ in range(12)]
        found = linededup.parts(list(range(12)), words, 10)
        for a in range(12):
            for b in range(a, 12):
                if sum(words[a : b + 1]) >= 10:
                    inside = [range(c, d + 1) for c, d in found if a <= c and d <= b]
                    assert {i for part in inside for i in part} == set(range(a, b + 1))
        assert all(sum(words[c : d + 1]) >= 10 for c, d in found)


def test_only_blocks_that_one_earlier_document_has_are_removed(spark):
    short = [prose(40 + i, 6) for i in range(4)]
    texts = [
        f"{short[0]}\n{prose(1)}\n{short[1]}",
        f"{short[2]}\n{prose(2)}",
        f"{short[0]}\n{short[1]}\n{prose(3)}",  # one document has both lines, but apart
        f"{short[1]}\n{short[2]}\n{prose(4)}",  # two documents have a line each
        f"{short[2]}\n{short[0]}\n{short[1]}\n{prose(5)}",  # the third document has the last two
    ]
    left = {r["row"]["doc_id"]: r["text"] for r in linededup.without_blocks(documents(spark, texts)).collect()}
    assert left == {**dict(enumerate(texts)), 4: f"{short[2]}\n{prose(5)}"}


def test_every_further_copy_is_removed(spark):
    passage = f"{prose(50, 12)}\n{prose(51, 5)}\n{prose(52, 6)}"
    twice = [f"{prose(60 + i)}\n{passage}\n{prose(70 + i)}\n{passage}" for i in range(2)]
    docs = documents(spark, [passage, *twice])
    left = {r["row"]["doc_id"]: r["text"] for r in linededup.without_blocks(docs).collect()}
    assert left == {0: passage, 1: f"{prose(60)}\n{prose(70)}", 2: f"{prose(61)}\n{prose(71)}"}


def test_all_shared_runs_are_removed(spark):
    draw = random.Random(8)
    lines = [prose(80 + i, n) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 12])]
    texts = [[draw.choice(lines) for _ in range(draw.randrange(1, 14))] for _ in range(90)]
    docs = documents(spark, ["\n".join(t) for t in texts])
    removed = {r["key"]["id"]: r["blocks"] for r in linededup.repeated_blocks(docs).collect()}
    for d, text in enumerate(texts):
        runs = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1)]
        known = {tuple(t[a:b]) for t in texts[:d] for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        long = [(a, b) for a, b in runs if len(" ".join(text[a:b]).split()) >= 10]
        wanted = {i for a, b in long if tuple(text[a:b]) in known for i in range(a, b)}
        gone = {i for b in removed.get(d, []) for i in range(b["first"], b["last"] + 1)}
        assert gone >= wanted
        for i in gone - wanted:  # a short line beside a block, next to the same line in an earlier document
            near = [text[k] for k in (i - 1, i + 1) if k in gone]
            assert any((text[i], n) in known or (n, text[i]) in known for n in near)


def test_blocks_come_from_the_alignment(monkeypatch):
    later = {"hash": [1, 2, 3, 9, 4], "nth": [0, 1, 2, 3, 4], "words": [5] * 5}
    earlier = {"hash": [7, 1, 2, 3, 4], "nth": [0, 1, 2, 3, 4], "words": [5] * 5}
    assert sorted(linededup.aligned_blocks(later, earlier, [(0, 1, 1)], 10)) == [0, 1, 2]
    monkeypatch.setattr(linededup, "patience", lambda *_: [])
    monkeypatch.setattr(linededup, "shared_places", lambda *_: {})
    assert linededup.aligned_blocks(later, earlier, [(0, 1, 1)], 10) == []


def test_partners_are_found_through_rare_parts():
    assert linededup.rarest_cover([900, 2, 5], [(0, 1), (1, 2), (0, 1)]) == [1, 2]
