"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of
the input tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm import linededup, mixing, packing, quality, simhash
from voltframe.llm.queries import fitted_quality, tokenizer_path
from voltframe.llm.tables import keep, keyed, read


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fitted_quality(docs, read(spark, folder, "labels"))
    return keyed(docs).where(quality.score(F.col("row.text"), model) >= 0.7).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return linededup.drop_repeated_blocks(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenized documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
