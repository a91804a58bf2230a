"""A Merkle tree over a dataset's documents, to prove what a copy holds.

Each document is a leaf. The leaves of a language, by document id, form a tree, and
the roots of the languages form another one above. A leaf's place comes from a
compressed bitmap of the language's ids: its non-empty words of 64 ids, a row each, with
a directory of how many ids lie before each word. So a place is a lookup and a bit
count, and the leaves are never sorted. Digests then go to the slots their places name
in arrays of ``WIDTH``, each of which is reduced in one go to a node of a level above.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from voltframe.llm.tables import keep

#: Nodes in a slot array; a power of two.
WIDTH = 4096
_BITS = WIDTH.bit_length() - 1
#: Directory levels: each has an entry for up to ``2**_FAN`` entries of the one below.
_LEVELS, _FAN = 2, 20
#: The word of null ids, before that of the smallest id.
_NULLS = -(2**57) - 1
_NODES = "tree struct<lang:string>, place long, size long, node string"


def leaf(*values: Column) -> Column:
    """The hash of a document's values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = (v.cast("string") for v in values)
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*parts), 256)


def document_leaf(document: Column | None = None) -> Column:
    """The leaf of a row of ``documents``, or of a struct column like one."""
    names = ("doc_id", "source", "lang", "n_chars", "text")
    return leaf(*(F.col(c) if document is None else document[c] for c in names))


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf and its path give."""
    steps = F.filter(F.split(path, ","), lambda step: step != "")
    return F.aggregate(steps, node, lambda below, step: F.sha2(F.replace(step, F.lit("_"), below), 256))


def siblings(path: Column) -> Column:
    """The digests in a path, one after the other."""
    return F.translate(path, "_,", "")


def manifest(docs: DataFrame, claim: Column | None = None) -> DataFrame:
    """Every document's leaf and its way up to the dataset's root.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``. The result
    has ``doc_id``, ``lang``, ``leaf``, ``subroot`` (of the language), ``root`` and
    ``path``: for each level the text to hash, with ``_`` for the node below, joined by
    commas. ``fold`` follows it. Nodes are paired; a last one without a partner is
    hashed alone. ``claim``, if given, is a further column of ``docs`` to carry along,
    such as the leaf of a received copy.

    Null languages and ids come first. Rows that repeat an id within a language are
    leaves of their own, by their hashes; equal rows thus make equal leaves.
    """
    also = [] if claim is None else [claim.alias("claim")]
    leaves = keep(
        docs.select(
            F.struct(F.col("lang").cast("string").alias("lang")).alias("tree"),
            F.col("doc_id").cast("long").alias("id"),
            document_leaf().alias("node"),
            *also,
        ),
        "manifest-leaves",
    )
    levels = _levels(keep(_placed(leaves), "manifest-places"))
    # One row for each language from here; there are only so many languages.
    subroots = levels[-1].select(
        F.struct(F.lit(None).cast("string").alias("lang")).alias("tree"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("size"),
        "node",
        F.col("tree").alias("language"),
    )
    upper = _levels(keep(subroots, "manifest-subroots"))
    languages = _down(upper, upper[-1].withColumns({"root": F.col("node"), "path": F.lit("")}))
    tops = languages.select(F.col("language").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    found = _down(levels, levels[-1].join(tops, "tree"))
    return found.select(
        F.col("id").alias("doc_id"),
        "tree.lang",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "path",
        *(["claim"] if also else []),
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Nodes of the lowest level: each leaf's rank among those of its tree, by id."""
    word, bit = F.coalesce(F.shiftright("id", 6), F.lit(_NULLS)), F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0))
    coded = leaves.withColumns({"word": word, "bit": bit.cast("int")})
    ids = coded.groupBy("tree", "word", "bit").agg(F.count("*").alias("n"))
    more = F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("n")))
    bitmap = keep(
        ids.groupBy("tree", "word").agg(
            F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"),
            F.collect_list(more).alias("repeated"),  # ids of several rows: 64 at most
            F.sum("n").alias("n"),
        ),
        "manifest-bitmap",
    )
    sizes = bitmap.groupBy("tree").agg(F.sum("n").alias("size"))
    words = bitmap.drop("n").join(_directory(bitmap.select("tree", "word", "n")), ["tree", "word"]).join(sizes, "tree")
    found = coded.join(words, ["tree", "word"])
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    lower_copies = F.aggregate(
        "repeated", F.lit(0).cast("long"), lambda n, r: n + F.when(r["bit"] < F.col("bit"), r["n"]).otherwise(0)
    )
    again = F.exists("repeated", lambda r: r["bit"] == F.col("bit"))
    among_copies = F.row_number().over(Window.partitionBy("tree", "word", "bit").orderBy("node")) - 1
    ranked = found.withColumn("place", F.col("before") + lower + lower_copies)
    nodes = ranked.where(~again).unionByName(ranked.where(again).withColumn("place", F.col("place") + among_copies))
    return nodes.drop("word", "bit", "bits", "repeated", "before")


def _directory(counts: DataFrame, levels: int = _LEVELS) -> DataFrame:
    """``before`` for each ``word`` of a tree: the sum of ``n`` over smaller ones.

    Words are counted by groups of ``2**_FAN``, those groups likewise, so no task adds
    up more than that many.
    """
    if not levels:
        group, known = ["tree"], counts
    else:
        group = ["tree", "parent"]
        known = counts.withColumn("parent", F.shiftright("word", _FAN))
        parents = known.groupBy("tree", F.col("parent").alias("word")).agg(F.sum("n").alias("n"))
        start = _directory(parents, levels - 1).select("tree", F.col("word").alias("parent"), F.col("before").alias("start"))
    earlier = Window.partitionBy(*group).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    summed = known.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if levels:
        summed = summed.join(start, group).withColumn("before", F.col("before") + F.col("start"))
    return summed.select("tree", "word", "before")


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _array(nodes: pa.Table) -> list[list[str]]:
    """The levels over the nodes of one slot array, from its slots up to a single node."""
    size = min(WIDTH, nodes["size"][0].as_py())
    slots = np.empty(nodes.num_rows, dtype=object)
    slots[nodes["place"].to_numpy() % WIDTH] = nodes["node"].to_pylist()
    levels = [slots.tolist()]
    while size > 1:  # the last array of a tree has as many levels as its others
        below = levels[-1]
        levels.append([_hash(*below[i : i + 2]) for i in range(0, len(below), 2)])
        size = -(-size // 2)
    return levels


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Nodes of all trees, then of each level that slot arrays reduce them to, until each tree has one."""

    def reduced(array: pa.Table) -> pa.Table:
        place, size = array["place"][0].as_py() // WIDTH, -(-array["size"][0].as_py() // WIDTH)
        row = {"tree": array["tree"][0].as_py(), "place": place, "size": size, "node": _array(array)[-1][0]}
        return pa.Table.from_pylist([row], array.select(list(row)).schema)

    found, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        arrays = found[-1].select("tree", "place", "size", "node").groupBy("tree", F.shiftright("place", _BITS))
        found.append(keep(arrays.applyInArrow(reduced, _NODES), "manifest-level"))
        size = -(-size // WIDTH)
    return found


def _down(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with paths and what else ``top``, the highest, has."""
    names = [c for c in top.columns if c in ("subroot", "root", "path")]

    def extended(array: pa.Table, above: pa.Table) -> pa.Table:
        levels, paths = _array(array), [above["path"][0].as_py()]
        for nodes in reversed(levels[:-1]):
            paths = [
                (f"{nodes[i - 1]}_," if i % 2 else f"_{nodes[i + 1]}," if i + 1 < len(nodes) else "_,") + paths[i // 2]
                for i in range(len(nodes))
            ]
        for name in names:
            if name == "path":
                values = pa.array([paths[i] for i in array["place"].to_numpy() % WIDTH], pa.string())
            else:
                values = pa.repeat(above[name][0], array.num_rows)
            array = array.append_column(name, values)
        return array

    found = top
    for nodes in reversed(levels[:-1]):
        schema = StructType([*nodes.schema, *(StructField(c, StringType()) for c in names)])
        arrays = nodes.groupBy("tree", F.shiftright("place", _BITS))
        found = arrays.cogroup(found.select("tree", "place", *names).groupBy("tree", "place")).applyInArrow(
            extended, schema
        )
    return found
