"""A text quality classifier on random-indexing word vectors.

Each word has a sparse random vector, part of which its shape gives. A word's context vector is the sum of its
neighbours' random vectors over the training texts. A document is described by
the mean and spread of its words' context vectors and by how far they move from
word to word. A two-layer network scores that, and a temperature fitted on texts
it wasn't trained on turns scores into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Training texts at most, words with vectors of their own at most, and numbers in a vector.
SAMPLE_TEXTS, WORDS, DIMS = 20_000, 8_192, 64
HIDDEN, PASSES, LEAST_STEPS, BATCH, RATE = 32, 60, 1_500, 128, 2e-3
#: Words need so many texts for a vector of their own, or else texts seen in training would look unlike others.
LEAST_TEXTS = 3
_RUNS = re.compile(r"([^\W\d_]+)|\d+")
_KNOWN_WORDS = 300_000


def shape(word: str) -> str:
    """A rare word's stand-in: its letter and digit runs as one sign each, other signs as they are, 24 at most."""

    def sign(run: re.Match) -> str:
        return "0" if not run[1] else "A" if run[1].isupper() else "a"

    return "\0" + _RUNS.sub(sign, word)[:24]


@dataclass
class Vocabulary:
    """Rows of the vector table by word; the last row is for words without one."""

    rows: dict[str, int]
    known: dict[str, int] = field(default_factory=dict)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        known = self.known
        for word in {w for w in words if w not in known}:
            known[word] = self.rows.get(word, self.rows.get(shape(word), len(self.rows)))
        return np.fromiter(map(known.__getitem__, words), dtype=np.int32, count=len(words))


def random_vectors(words: list[str]) -> np.ndarray:
    """A sparse vector from each word's hash plus one from its shape's, so that words of a shape are somewhat alike."""
    table = np.zeros((len(words) + 1, DIMS), dtype=np.float32)
    for row, word in enumerate([*words, ""]):
        for text in {word, word if word[:1] == "\0" else shape(word)}:
            draw = np.random.default_rng(zlib.crc32(text.encode()))
            table[row, draw.choice(DIMS, 8, replace=False)] += draw.choice([-1, 1], 8)
    return table


def describe(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean step of the vectors of a text's words; zeros without words."""
    if not len(rows):
        return np.zeros(3 * DIMS, dtype=np.float32)
    total, square, step, last = np.zeros(DIMS), np.zeros(DIMS), np.zeros(DIMS), None
    for start in range(0, len(rows), 4096):
        part = vectors[rows[start : start + 4096]]
        total += part.sum(axis=0)
        square += np.einsum("ij,ij->j", part, part)
        step += np.abs(np.diff(part, axis=0)).sum(axis=0) + (np.abs(part[0] - last) if last is not None else 0)
        last = part[-1]
    mean = total / len(rows)
    return (
        np.concatenate((mean, np.sqrt(np.maximum(square / len(rows) - mean**2, 0)), step / len(rows)))
        .astype(np.float32)
    )


@dataclass
class Model:
    """Everything that scoring needs; a few megabytes, whatever the corpus."""

    words: list[str]
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, described: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((described - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(described) / self.temperature, -30, 30)))


def word_table(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The most frequent words and shapes of ``texts`` with their context vectors, each of length one."""
    raw = (
        texts.select(F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"))
        .where("word <> ''")
        .groupBy("word")
        .count()
    )
    # Shapes are counted over distinct words, so that each word is looked at once.
    shapes = (
        raw.select(F.pandas_udf(lambda w: w.map(shape), "string")("word").alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    top = lambda counted: counted.orderBy(F.desc("count"), "word").limit(WORDS // 2)
    words = [r["word"] for r in top(raw.where(F.col("count") >= LEAST_TEXTS)).union(top(shapes)).collect()]
    own, rows = random_vectors(words), {w: i for i, w in enumerate(words)}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, sums = Vocabulary(rows), np.zeros_like(own)
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = vocabulary(text)
                if len(found) > 1:
                    near = np.zeros((len(found), DIMS), dtype=np.float32)
                    for away in (1, 2):
                        near[away:] += own[found[:-away]]
                        near[:-away] += own[found[away:]]
                    np.add.at(sums, found, near)
        for start in range(0, len(sums), 512):
            part = sums[start : start + 512].astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([part], pa.binary())], ["start", "sums"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, "<f4").astype(float) for p in parts["sums"])
        return pd.DataFrame({"start": parts["start"].iloc[:1], "sums": [total.astype("<f4").tobytes()]})

    schema = "start long, sums binary"
    parts = texts.mapInArrow(contexts, schema).groupBy("start").applyInPandas(add, schema).orderBy("start").collect()
    vectors = np.frombuffer(b"".join(bytes(p["sums"]) for p in parts), "<f4").reshape(-1, DIMS).copy() if parts else own
    # A shape stands in for words not seen here, so it also gets the contexts of those that were.
    listed = [(i, rows[form]) for i, w in enumerate(words) if w[0] != "\0" and (form := shape(w)) in rows]
    for word, form in listed:
        vectors[form] += vectors[word]
    return words, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(texts: DataFrame) -> Model:
    """Train on ``texts`` (columns ``text`` and ``label``, 0 or 1), meant to be ``SAMPLE_TEXTS`` rows or fewer.

    The descriptions of the texts reach the driver, 768 bytes each, not the texts.
    With a single label in ``texts``, or none, scores are near that label, or 0.5.
    """
    words, vectors = word_table(texts)
    described = texts.select(
        "label", _described(words, vectors)(F.col("text")).alias("x"), F.xxhash64("text").alias("order")
    )
    rows = described.toPandas().sort_values(["order", "label"], ignore_index=True)
    x = np.frombuffer(b"".join(rows["x"]), "<f4").reshape(-1, 3 * DIMS)
    y = rows["label"].to_numpy(dtype=np.float32)
    held = np.arange(len(y)) % 5 == 4
    center, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(3 * DIMS), np.ones(3 * DIMS))
    layers = _train((x[~held] - center) / scale, y[~held])
    model = Model(words, vectors, center.astype(np.float32), scale.astype(np.float32), layers, 1.0)
    if held.any():
        logits, choices = model.logits(x[held]), np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def _train(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Weights of the two layers, by Adam on the log loss; the same rows give the same weights."""
    draw = np.random.default_rng(7)
    layers = [
        draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)
    ]
    layers = [w.astype(np.float32) for w in layers]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(max(PASSES, LEAST_STEPS // max(1, -(-len(y) // BATCH)))):
        order = draw.permutation(len(y))
        for start in range(0, len(y), BATCH):
            step += 1
            a, b = x[order[start : start + BATCH]], y[order[start : start + BATCH]]
            hidden = np.maximum(a @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - b) / len(b)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [
                a.T @ back + 1e-4 * layers[0],
                back.sum(axis=0),
                hidden.T @ error + 1e-4 * layers[2],
                error.sum(keepdims=True),
            ]
            for w, g, (m, v) in zip(layers, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def _described(words: list[str], vectors: np.ndarray):
    rows = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(rows)
        for texts in batches:
            yield pd.Series([describe(vocabulary(t), vectors).tobytes() for t in texts], dtype=object)

    return described


def score(text: Column, model: Model) -> Column:
    """Probability that a text has label 1; null and empty texts get a score too."""
    rows = {w: i for i, w in enumerate(model.words)}

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(rows)
        for texts in batches:
            described = np.array([describe(vocabulary(t), model.vectors) for t in texts]).reshape(-1, 3 * DIMS)
            yield pd.Series(model.probabilities(described).astype(float))

    return scored(text)


def held_out() -> Column:
    """Documents whose labels are kept for measuring: a quarter of them, by a hash of the id; a null id never is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_TEXTS) -> DataFrame:
    """Up to ``limit`` labelled texts that aren't held out, chosen by a hash of their ids.

    An id with several labels is left out if they differ; rows without a label are too.
    """
    usable = (
        labels.where(~held_out() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    )
    chosen = (
        usable.where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", "label")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
