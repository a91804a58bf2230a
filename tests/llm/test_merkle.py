import hashlib

from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, documents, empty
from voltframe.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaf_of(row):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def check(docs, found):
    """Leaves, subroots and root against trees built from sorted lists; every path leads to the root."""
    trees = {}
    for row in docs.collect():
        trees.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)))
    subroots = {lang: root_of([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = root_of([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    rows = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r["lang"] or "", r["leaf"]) for r in rows) == sorted(
        (lang or "", leaf) for lang, leaves in trees.items() for *_, leaf in leaves
    )
    assert {r["lang"]: r["subroot"] for r in rows} == subroots
    assert {r["root"] for r in rows} == {r["folded"] for r in rows} == {root}


def test_odd_documents(spark):
    docs = documents(spark, ["a", "é", *ODD_TEXTS]).withColumns(
        {
            "doc_id": F.expr("case doc_id when 0 then -70 when 1 then 9223372036854775807 when 2 then null else doc_id end"),
            "lang": F.expr("case when doc_id < 2 then 'é' when doc_id < 5 then null else 'z' end"),
            "tree": F.lit("x"),
        }
    )
    again = docs.where("doc_id > 2").withColumn("n_chars", F.lit(None).cast("long"))
    docs = docs.union(docs).union(docs.where("doc_id is null")).union(again)
    check(docs, merkle.manifest(docs))
    assert merkle.manifest(empty(spark)).count() == 0


def test_one_document(spark):
    row = merkle.manifest(documents(spark, ["a"])).first()
    assert row["leaf"] == row["subroot"] == row["root"]
    assert row["path"] == ""


def test_trees_of_several_arrays(spark):
    docs = spark.range(9_300).selectExpr(
        "id * if(id % 3 = 0, 1, 1000003) doc_id", "concat('text ', id) text", "if(id < 9000, 'en', 'de') lang",
        "'a' source", "id n_chars",
    )
    found = merkle.manifest(docs, claim=merkle.leaf(F.col("doc_id")))
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "path", "claim"]
    check(docs, found.drop("claim"))
    wrong = found.where(merkle.fold(F.col("claim"), F.col("path")) == F.col("root"))
    assert wrong.count() == 0
