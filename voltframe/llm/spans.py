"""Finding patterns and their places in texts with SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,text:string>>"


def matches(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Leftmost matches that don't overlap, as an array of structs ``start``, ``end`` and ``text``.

    Places count code points, the end exclusive. Matches for which ``valid`` is
    false are left out; nothing is searched for in their place. The text between
    matches gives the places, so the pattern must not look at groups or lengths
    beyond its own match, and must not match an empty string.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"))
        spans = F.when(valid(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("match"))
    spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """The spans with their ``kind`` and its ``rank`` in listings."""
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["text"].alias("text"),
        ),
    )


def listing(spans: Column, by: Sequence[str]) -> Column:
    """Spans as ``kind:start:end``, sorted by the fields ``by`` and joined by commas."""
    order = F.array_sort(
        F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in dict.fromkeys([*by, "end", "kind", "start"]))))
    )
    return F.array_join(
        F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def constant_rows(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """A small table of constants, made by the plan itself."""
    made = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in row.items())) for row in rows))
    return spark.range(1).select(F.inline(made))
