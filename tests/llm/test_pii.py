import re

import pytest

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import pii

# All addresses and numbers here are made up for the test.
TEXTS = [
    "é mail a.b@c-d.example.com_e@f.org, a@b, x@@y.z @q.r +@s.t.",
    "1.2.3.4 256.1.1.1 1.2.3.4.5 001.2.3.255 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 12 4111111111111111 0000000000000",
    "+1 (988) 555-2485 x +1 +44 20 7946 0958. +1 (269) 555-3296 4524132264652876 ++49 (30) 1234567-",
    "1 " * 30_000,
    "1.2." * 9_000,
    "a" * 60_000 + "@" + "b." * 5_000 + "c",
    *ODD_TEXTS,
]


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    numbers = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits(text)))]
    return 13 <= len(numbers) <= 19 and sum(n - 9 * (n > 9) for n in numbers) % 10 == 0


PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", luhn),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
)


def expected(text):
    if text and len(text) > 50_000 and text[0] == "a":  # the plain expression takes the square of the length
        return [(0, 0, len(text))]
    return [
        (rank, m.start(), m.end())
        for rank, (pattern, valid) in enumerate(PLAIN) for m in re.finditer(pattern, text or "") if valid(m[0])
    ]


@pytest.fixture(scope="module")
def found(spark):
    more = [
        f"{prose(i, 9)} call +1 555 010 {1000 + i} or write to {prose(i, 1)}@example.org, order {i}-{i}-{10**7 + i}"
        for i in range(60)
    ]
    more += [f"{prose(i, 9)} phone 1 555 010 {1000 + i}" for i in range(3)]
    return {r["doc_id"]: r["spans"] for r in pii.detect(documents(spark, TEXTS + more)).collect()}


def test_strict_spans_are_those_of_plain_expressions(found):
    for i, text in enumerate(TEXTS):
        strict = sorted((s["rank"], s["start"], s["end"]) for s in found[i] if s["rank"] < len(pii.STRICT))
        assert strict == expected(text), i


def test_trees_only_add_spans_that_no_strict_one_touches(found):
    for spans in found.values():
        strict = [s for s in spans if s["rank"] < len(pii.STRICT)]
        assert all(s in strict or all(s["end"] <= t["start"] or t["end"] <= s["start"] for t in strict) for s in spans)


def test_loose_forms_are_found_and_order_numbers_left(spark):
    # Made-up contacts; the first 200 texts have the strict forms that there is to learn from.
    def number(i, form):
        return form.format(a=100 + i * 7 % 900, b=100 + i * 13 % 900, c=1000 + i * 37 % 9000)

    texts = [f"{prose(i, 9)} tel {number(i, '+1 ({a}) {b}-{c}')} or {prose(i, 1)}.x@mail.example.org" for i in range(200)]
    loose = {
        "email": "{0} (at) mail (dot) example (dot) org",
        "short": "{0}[at]example.com",
        "phone": "1 ({a}) {b}-{c}",
        "dashed": "1-{a}-{b}-{c}",
    }
    wrong = {"order": "order no. {a}-{b}-{c}", "isbn": "isbn 978-{a}-{b}-{c}", "version": "version {a}.{b}.{c}"}
    kinds = [kind for kind in [*loose, *wrong] for _ in range(40)]
    for i, kind in enumerate(kinds):
        form = (loose | wrong)[kind].replace("{0}", prose(900 + i, 1))
        texts.append(f"{prose(400 + i, 9)} {'call ' if kind in ('phone', 'dashed') else ''}{number(i, form)} {prose(i, 3)}")
    found = {r["doc_id"]: r["spans"] for r in pii.detect(documents(spark, texts)).collect()}
    hits = {kind: 0 for kind in kinds}
    for i, kind in enumerate(kinds):
        hits[kind] += any(s["rank"] == len(pii.STRICT) for s in found[200 + i])
    assert all(hits[kind] >= 36 for kind in loose), hits
    assert all(hits[kind] <= 2 for kind in wrong), hits


def test_texts_without_proposals(spark):
    assert [r["spans"] for r in pii.detect(documents(spark, [None, "", "a"])).collect()] == [[], [], []]
    assert pii.detect(empty(spark)).count() == 0
