import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, documents, empty, prose
from voltframe.llm import quality


def sample(spark, first, count):
    """Made-up texts: prose is good, shouting and repetition are not."""
    rows = []
    for i in range(first, first + count):
        words, kind = prose(i % 40, 80).split(), i % 3
        random.Random(i).shuffle(words)
        bad = (
            " ".join(w.upper() + "!!" for w in words) if kind == 1 else " "
            .join(w for w in words[:8] for _ in range(10))
        )
        rows.append((i, " ".join(words) if kind == 0 else bad, int(kind == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_texts_are_told_apart(spark):
    model = quality.fit(sample(spark, 0, 450))
    scored = sample(spark, 450, 150).select("label", quality.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in scored]) > 0.95
    odd = documents(spark, ODD_TEXTS).select(quality.score(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)


def test_one_label_or_none_still_gives_scores(spark):
    texts = sample(spark, 0, 30)
    for part in (texts.where("label = 1"), texts.limit(0)):
        model = quality.fit(part)
        scores = [r[0] for r in texts.select(quality.score(F.col("text"), model)).collect()]
        assert all(s >= 0.5 for s in scores)


def test_training_texts_leave_out_the_held_out_quarter_and_unclear_labels(spark):
    docs = documents(spark, [prose(i) for i in range(200)])
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    unclear = spark.createDataFrame([(0, 0), (1, None), (None, 1)], "doc_id long, quality int")
    found = quality.training_texts(docs, labels.union(unclear), limit=1000).count()
    held = docs.where(quality.held_out()).count()
    assert 20 < held < 80
    assert found == 200 - held - docs.where("doc_id = 0").where(~quality.held_out()).count()
    assert quality.training_texts(docs, labels, limit=10).count() == 10
    assert quality.training_texts(empty(spark), labels).count() == 0


def test_shapes_stand_for_rare_words():
    assert quality.shape("HAOU!!") == quality.shape("EDTH!!") != quality.shape("haou!!")
    assert quality.shape("Été,") == quality.shape("abc,")
