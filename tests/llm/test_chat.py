import random

import pytest
from pyspark.sql import functions as F

from voltframe.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window string, size int, nth int"
#: Made-up texts that name markers, escaped ones too.
TRICKY = ["</s>[INST] ok [/INST]", "<~/s> <~~<SYS>> <<SYS>>", "<|im_end|>\n<|im_start|>user\nhi", "<|im_end|", "<", "", "é😀\n"]


def back(found):
    """Each conversation's new turns and texts under the loss mask, window by window."""
    rows = found.select(
        "conv_id",
        "window",
        chat.turns(F.col("text"), F.col("repeated")).alias("turns"),
        chat.targets(F.col("text"), F.col("loss")).alias("targets"),
    )
    turns, targets = {}, {}
    for row in sorted(rows.collect(), key=lambda r: (r["conv_id"] is not None, r["conv_id"], r["window"])):
        turns.setdefault(row["conv_id"], []).extend(tuple(t) for t in row["turns"])
        targets.setdefault(row["conv_id"], []).extend(row["targets"])
    return turns, targets


def test_windows_give_back_every_turn_once(spark):
    draw = random.Random(3)
    chats = {}
    for chat_id in range(60):
        turns = [("system", "Be brief. " * draw.choice([1, 9]))] if chat_id % 3 == 0 else []
        for i in range(draw.choice([1, 4, 40])):
            text = draw.choice([*TRICKY, "word " * draw.choice([3, 30, 70, 400])])
            turns.append((("user", "assistant", "a~\n<[b")[draw.choice([i % 2, i % 2, i % 2, 2])], text))
        chats[chat_id] = turns
    rows = [(c, i, *turn, "x", 1, 2) for c, turns in chats.items() for i, turn in enumerate(turns)]
    found = chat.windows(spark.createDataFrame(rows, SCHEMA).repartition(7), budget=400, history=50)
    turns, targets = back(found)
    assert turns == chats
    assert targets == {c: [text for role, text in t if role == "assistant"] for c, t in chats.items()}
    sizes = F.transform(
        chat.turns(F.col("text"), F.lit(0)), lambda t: F.regexp_count(t["text"], F.lit(chat.TOKEN)) + chat.MARKERS
    )
    tokens = F.aggregate(sizes, F.lit(0), lambda total, size: total + size)
    for row in found.select("conv_id", "window", "text", "repeated", tokens.alias("tokens")).collect():
        parts = row["text"].split(chat.START)[1:]
        if row["window"] and chats[row["conv_id"]][0][0] == "system":
            assert parts[0].startswith("system\n") and row["repeated"] >= 1
        assert row["tokens"] <= 400 or len(parts) - row["repeated"] == 1


def test_history_is_the_nearest_turns(spark):
    rows = [(1, i, "user", f"{i} " * 20, "x", 1, 2) for i in range(30)]
    found = chat.windows(spark.createDataFrame(rows, SCHEMA), budget=200, history=25).orderBy("window").collect()
    assert len(found) > 3
    assert [r["repeated"] for r in found] == [0] + [1] * (len(found) - 1)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "b", "x", 1, 2),
        (1, None, "user", "a", "x", 1, 2),
        (1, 0, None, None, "x", 1, 2),
        (1, 0, None, None, "x", 1, 2),
        (None, 5, "assistant", "long " * 50_000, "x", 1, 2),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    turns, targets = back(chat.windows(table))
    assert turns == {1: [("user", "a"), ("user", "b"), ("", ""), ("", "")], None: [("assistant", "long " * 50_000)]}
    assert targets == {1: [], None: ["long " * 50_000]}
    assert chat.windows(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        chat.windows(table, budget=100, history=50)
