"""Removing passages that an earlier document already has, by pairwise alignment.

A passage is a run of lines with a least number of words. Its shortest parts of that size
are hashed, and each document's rarest shared parts that between them reach all of its
shared lines name its partners: the first documents that have them. So a passage in a
thousand documents makes a thousand pairs, not their square. The lines of a pair are
aligned by patience diff: lines that both documents have once are put in order by a
longest increasing sequence, and the gaps between them are aligned likewise. Aligned
blocks that are long enough go from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.tables import doc_key, keep, keyed, word_count


def patience(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Places (in later, in earlier) of equal lines, increasing in both."""
    found, todo = [], [(0, len(later), 0, len(earlier))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and later[a] == earlier[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and later[b - 1] == earlier[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        anchors = _anchors(later, earlier, a, b, c, d)
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:]) if i + 1 < j and k + 1 < m]
    return sorted(found)


def _anchors(later: list[int], earlier: list[int], a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    """The longest increasing sequence of lines unique on both sides; else of the n-th copies of repeated lines."""
    mine, theirs = Counter(later[a:b]), Counter(earlier[c:d])
    once = {x for x, n in mine.items() if n == 1 == theirs.get(x)}
    copies: Counter = Counter()
    places = {}
    for j in range(c, d):
        x = earlier[j]
        if x in once or not once and x in mine:
            places[x, copies[x]] = j
            copies[x] += 1
    copies.clear()
    ends: list[int] = []  # last place in ``earlier`` of the best sequence of each length
    links: list[tuple] = []  # that sequence's last step and the one before it
    for i in range(a, b):
        x = later[i]
        j = places.get((x, copies[x]))
        copies[x] += 1
        if j is not None:
            at = bisect_left(ends, j)
            step = (i, j, links[at - 1] if at else None)
            ends[at : at + 1], links[at : at + 1] = [j], [step]
    found, step = [], links[-1] if links else None
    while step:
        found.append(step[:2])
        step = step[2]
    return found[::-1]


def shared_places(later: list[int], earlier: list[int]) -> dict[int, int]:
    """Places in ``later`` of lines that align with ``earlier``, and theirs there, passages in another order included."""
    places, others, found = list(range(len(later))), list(range(len(earlier))), {}
    common = set(later) & set(earlier)
    while common:
        places = [i for i in places if later[i] in common]
        others = [j for j in others if earlier[j] in common]
        pairs = patience([later[i] for i in places], [earlier[j] for j in others])
        found |= {places[i]: others[j] for i, j in pairs}
        places = [i for i in places if i not in found]
        taken = {j for _, j in pairs}
        others = [p for j, p in enumerate(others) if j not in taken]
        common = {later[i] for i in places} & {earlier[j] for j in others}
    return found


def parts(nth: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """First and last places of the shortest runs of ``min_words`` words from each line on and up to each line.

    Documents that share a longer run share parts that cover all of it. ``nth``
    numbers the lines; a run has no gaps there.
    """
    found, begin, first, total = [], 0, 0, 0
    for last, count in enumerate(words):
        if last and nth[last] != nth[last - 1] + 1:
            begin, first, total = last, last, 0
        total += count
        if total < min_words and first > begin:  # the shortest up to this line began a line before
            found.append((first - 1, last))
        while total >= min_words:
            found.append((first, last))
            total -= words[first]
            first += 1
    return found


def rarest_cover(counts: list[int], spans: list[tuple[int, int]]) -> list[int]:
    """Which of the parts ``spans`` reach all places that any of them has, taking parts of few documents first."""
    found, reached = [], set()
    for k in sorted(range(len(spans)), key=lambda k: (counts[k], spans[k])):
        places = range(spans[k][0], spans[k][1] + 1)
        if not reached.issuperset(places):
            reached.update(places)
            found.append(k)
    return found


def aligned_blocks(later: dict, earlier: dict, held: list[tuple[int, int, int]], min_words: int) -> list[int]:
    """Places in ``later`` of blocks of ``min_words`` words or more that align with ``earlier`` line by line.

    Both have lists ``hash``, ``nth`` and ``words`` of their lines. ``held`` are the parts that made
    them a pair: first and last place in ``later``, and the first in ``earlier``. Those that
    aligned in pieces, such as a passage's further copies, are aligned by themselves. Short lines
    beside a block go with it where they align next to the same neighbour, in whichever order.
    """
    found: set[int] = set()
    block: list[int] = []

    def close() -> None:
        if sum(later["words"][i] for i in block) >= min_words:
            found.update(block)
        block.clear()

    before = None
    aligned = shared_places(later["hash"], earlier["hash"])
    for i, j in sorted(aligned.items()):
        at = later["nth"][i], earlier["nth"][j]
        if before and at != (before[0] + 1, before[1] + 1):
            close()
        block.append(i)
        before = at
    close()
    for first, last, there in held:
        if not found.issuperset(range(first, last + 1)):
            here = patience(later["hash"][first : last + 1], earlier["hash"][there : there + last - first + 1])
            found.update(first + i for i, _ in here)

    def beside(i: int, k: int) -> bool:
        if i not in aligned or k not in aligned:
            return False
        apart = later["nth"][i] - later["nth"][k], earlier["nth"][aligned[i]] - earlier["nth"][aligned[k]]
        return abs(apart[0]) == 1 == abs(apart[1])

    for step in (1, -1):
        for i in list(found):
            while i + step not in found and beside(i, i + step):
                i += step
                found.add(i)
    return list(found)


def repeated_blocks(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Blocks of lines that an earlier document has too.

    One row for each document that loses lines: ``key`` (see ``doc_key``) and
    ``blocks``, an array of structs with the first and last line number, from 0. A
    block holds runs of ``min_words`` words or more that one earlier document has as
    well, line by line; shorter ones, such as a lone greeting, stay. Earlier means a smaller doc_id, a null id
    being the smallest, then a smaller text hash. Lines are compared without white
    space at their ends; blank ones don't count, and go with a block that they lie in.
    """

    @F.pandas_udf("array<array<int>>")
    def line_parts(nth: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([parts(n.tolist(), w.tolist(), min_words) for n, w in zip(nth, words)], dtype=object)

    @F.pandas_udf("array<int>")
    def chosen_parts(counts: pd.Series, spans: pd.Series) -> pd.Series:
        rows = ((n.tolist(), [tuple(p) for p in s]) for n, s in zip(counts, spans))
        return pd.Series([rarest_cover(*row) for row in rows], dtype=object)

    @F.pandas_udf("array<int>")
    def repeated_places(later: pd.DataFrame, earlier: pd.DataFrame, held: pd.Series) -> pd.Series:
        sides = ([{c: row[c].tolist() for c in row} for row in side.to_dict("records")] for side in (later, earlier))
        found = [aligned_blocks(a, b, [tuple(h) for h in parts], min_words) for a, b, parts in zip(*sides, held)]
        return pd.Series(found, dtype=object)

    trimmed = F.transform(
        F.split("text", "\n"),
        lambda t, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(t, r"[\t\r]+", " ")).alias("text")),
    )
    text = docs.select(
        doc_key().alias("key"), F.posexplode(F.filter(trimmed, lambda t: t["text"] != "")).alias("nth", "at")
    )
    lines = keep(
        text.select(
            "key",
            "nth",
            "at.line",
            F.xxhash64("at.text").alias("hash"),
            word_count(F.col("at.text")).cast("int").alias("words"),
        ).distinct(),
        "lines",
    )
    # Written first, so that both sides of the join are shuffled for it and a very common line's rows can be split.
    ends = lines.groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    shared = keep(ends.where("first <> last").select("hash"), "shared-lines")
    found = lines.join(shared, "hash")
    ordered = F.array_sort(F.collect_list(F.struct("nth", "line", "hash", "words")))  # as many as the document has lines
    sequences = keep(found.groupBy("key").agg(ordered.alias("lines")), "line-sequences")
    hashed = F.transform(
        "parts",
        lambda p: F.struct(
            p.alias("part"), F.xxhash64(F.slice("lines.hash", p[0] + 1, p[1] - p[0] + 1)).alias("hash")
        ),
    )
    passages = keep(
        sequences.withColumn("parts", line_parts("lines.nth", "lines.words")).select("key", F.inline(hashed)),
        "passages",
    )
    first = F.min(F.struct("key", F.col("part")[0].alias("place")))
    holders = passages.groupBy("hash").agg(first.alias("first"), F.max("key").alias("last"), F.count("*").alias("count"))
    holders = keep(holders.where("first.key <> last").select("hash", "first", "count"), "shared-passages")
    found = passages.join(holders, "hash").where("key <> first.key")
    # As many parts as the document has lines, twice at most.
    own = found.groupBy("key").agg(F.collect_list(F.struct("count", "part", "first")).alias("parts"))
    chosen = F.transform(chosen_parts("parts.count", "parts.part"), lambda k: F.get("parts", k))
    pairs = (
        own.select("key", F.explode(chosen).alias("at"))
        .groupBy("key", F.col("at.first.key").alias("first"))
        .agg(F.collect_list(F.array(F.col("at.part")[0], F.col("at.part")[1], F.col("at.first.place"))).alias("held"))
    )
    earlier = sequences.select(F.col("key").alias("first"), F.col("lines").alias("earlier"))
    both = pairs.join(sequences, "key").join(earlier, "first")

    def columns(name: str) -> Column:
        return F.struct(*(F.col(f"{name}.{c}").alias(c) for c in ("hash", "nth", "words")))

    repeated = repeated_places(columns("lines"), columns("earlier"), "held")
    places = both.select("key", F.explode(repeated).alias("place"))
    aligned = places.distinct().groupBy("key").agg(F.collect_list("place").alias("places"))
    gone = (
        aligned.join(sequences, "key")
        .select("key", F.explode(F.transform("places", lambda p: F.get("lines", p))).alias("at"))
        .select("key", "at.nth", "at.line")
    )
    runs = gone.withColumn("run", F.col("nth") - F.row_number().over(Window.partitionBy("key").orderBy("nth")))
    blocks = runs.groupBy("key", "run").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    return blocks.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("blocks"))


def without_blocks(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Each row of ``docs`` in a struct ``row``, its ``text`` without repeated blocks, and ``removed_lines``.

    See ``repeated_blocks``. A document that is a copy throughout is left with an
    empty text. Rows that repeat both id and text count as one document and all
    keep their text. Null texts stay null.
    """
    joined = keyed(docs).join(repeated_blocks(docs, min_words), "key", "left")
    text = F.col("row.text")

    def stays(_, i):
        return ~F.exists("blocks", lambda b: (b["first"] <= i) & (i <= b["last"]))

    left = F.when(F.col("blocks").isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))
    removed = F.aggregate("blocks", F.lit(0), lambda n, b: n + b["last"] - b["first"] + 1)
    return joined.select("row", left.alias("text"), F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def drop_repeated_blocks(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """The documents without blocks that earlier ones have; those that were copies throughout are left out."""
    left = without_blocks(docs, min_words).where("removed_lines = 0 or trim(text) <> ''")
    return left.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
