"""Jobs of (session, table folder) that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm import bm25, hnsw, linededup, mixing, packing, pii, quality, secrets, simhash, urlfilter
from voltframe.llm.spans import listing
from voltframe.llm.tables import keep, read
from voltframe.llm.urlfilter import Rule


def tokenizer_path() -> str:
    """The tokenizer that packing uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the whole text of every fiftieth one."""
    docs = read(spark, folder, "documents")
    return bm25.top_documents(docs, docs.where("doc_id % 50 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    found = mixing.copies(read(spark, folder, "documents"))
    return found.select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int"))).alias("copy"),
    ).drop("copy")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without blocks of lines that an earlier document has."""
    return linededup.without_blocks(read(spark, folder, "documents")).select("row.doc_id", "text", "removed_lines")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from labels that exclude the held-out quarter."""
    docs = read(spark, folder, "documents")
    model = fitted_quality(docs, read(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", quality.held_out().alias("held_out"), quality.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def fitted_quality(docs: DataFrame, labels: DataFrame) -> quality.Model:
    return quality.fit(keep(quality.training_texts(docs, labels), "quality-sample"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of at most 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _counts(spans: Column, kinds: list[str]) -> list[Column]:
    """How many spans of each rank there are, named after the rank's kind."""
    ranks = F.transform(spans, lambda s: s["rank"])
    return [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(kinds)
    ]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts, places and a digest of those found by the base rules."""
    kinds, by = [rule.kind for rule in secrets.BASE_RULES], ("start", "rank")
    found = secrets.scan(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(kinds))
    return found.select(
        "row.doc_id",
        *_counts(F.col("spans"), kinds),
        F.sha2(listing(base, by), 256).alias("base_sha256"),
        listing(F.col("spans"), by).alias("spans"),
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts, places and a digest of those of strict formats."""
    kinds, by = [kind for kind, _, _ in pii.STRICT], ("rank", "start")
    found = pii.detect(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(kinds))
    return found.select(
        "doc_id",
        *_counts(F.col("spans"), kinds),
        F.sha2(listing(base, by), 256).alias("base_sha256"),
        listing(F.col("spans"), by).alias("spans"),
    )


#: Which parts of the crawl to take or leave.
URL_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, and the listed rule that says so."""
    judged = urlfilter.judge(read(spark, folder, "pages"), URL_RULES + urlfilter.PATTERN_RULES)
    return judged.select(
        "row.page_id", "host", "path", F.when(F.col("tier") == 1, F.col("rule")).alias("rule"), "verdict"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = read(spark, folder, "embeddings")
    return hnsw.neighbours(table, table.where("vec_id % 50 = 0"))
