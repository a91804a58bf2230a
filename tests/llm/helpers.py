"""Small made-up document tables, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, words int"


def documents(spark, texts, sources=None):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else "a", len(t or ""), "k", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, count=60):
    """Words that only texts of the same seed share."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(count))


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


#: A null, an empty, a blank, a very short and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "One", "long " * 20_000]
