import hashlib
import random
from functools import cache

from voltframe.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string, nth int, real int"


def every_repair(symbols):
    """Cost and letters of the best repair, by trying all of them."""

    @cache
    def best(i, last, inserted):
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        found = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        one = follow[-1]
        if inserted < 3:
            found.append(add(5, "I", best(i, one, inserted + 1)))
        if i < len(symbols):
            symbol, extra = symbols[i].lower(), 5 * symbols[i].isupper()
            found.append(add(2, "D", best(i + 1, last, 0)))
            if symbol != "-":
                found.append(add(1 + extra, "R", best(i + 1, one, 0)))
                if symbol in follow:
                    found.append(add(extra, "K", best(i + 1, symbol, 0)))
        return min(found, default=(10**9, ""))

    def add(cost, letter, rest):
        return cost + rest[0], letter + rest[1]

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(1)
    for _ in range(3000):
        symbols = "".join(draw.choice("suaxSUAX-uuaa") * draw.choice([1, 1, 1, 2, 5, 9]) for _ in range(draw.randrange(7)))
        assert repair.cheapest_edits(symbols) == every_repair(symbols), symbols


def test_a_long_run_is_repaired():
    cost, letters = repair.cheapest_edits("u" * 100_001)
    assert (cost, len(letters)) == (50_002, 100_001)


def found(turns, listed=None):
    return {r["conv_id"]: r.asDict() for r in repair.repair(turns, listed).collect()}


def lines(*texts):
    return hashlib.sha256("\n".join(texts).encode()).hexdigest()


def test_conversations(spark):
    # Made-up chats.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 4, "assistant", "Yes!\n "),
        (2, 0, "user", "What is it?"),
        (2, 1, "user", "What is it?"),
        (2, 2, "user", " \t"),
        (2, 3, "tool", "A bird."),
        (3, None, "user", "This breaks"),
        (3, None, "assistant", "A bird."),
        (None, 7, None, None),
        (5, 0, "user", "long " * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(5)
    listed = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    got = found(turns, listed)
    assert got[1] == {
        "conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KKK",
        "repaired_sha256": lines("system:Be kind.", "user:Hello?", "assistant:Yes!\n "),
    }
    assert (got[2]["blank"], got[2]["duplicate"], got[2]["illegal"]) == (1, 1, 3)
    assert (got[2]["cost"], got[2]["audit"]) == (5, "KDDR")
    assert got[2]["repaired_sha256"] == lines("user:What is it?", "assistant:A bird.")
    # Turns of one number come by role, so the answer is first; deleting both is cheapest.
    assert (got[3]["gaps"], got[3]["truncated"], got[3]["cost"], got[3]["audit"]) == (0, 1, 4, "DD")
    assert (got[None]["blank"], got[None]["audit"], got[None]["repaired_sha256"]) == (1, "D", lines())
    assert (got[5]["cost"], got[5]["audit"]) == (2, "D")
    assert got[9] == dict.fromkeys(got[1], 0) | {"conv_id": 9, "audit": "", "repaired_sha256": lines()}
    assert set(got) == {1, 2, 3, 5, 9, None}
    assert found(turns.limit(0)) == {}


def test_a_long_conversation_among_short_ones(spark):
    turns = spark.range(30_000).selectExpr(
        "if(id < 20000, 1, id) conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text"
    )
    got = found(turns.orderBy("text"))
    assert len(got) == 10_001
    assert got[1]["audit"] == "K" * 20_000
    assert got[1]["repaired_sha256"] == lines(*(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(20_000)))
