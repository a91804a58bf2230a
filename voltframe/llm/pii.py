"""Finding personal data: strict formats, and likely spans chosen by boosted trees.

Strict patterns find well-formed addresses and numbers. Generators with a high
recall propose further, overlapping spans. Boosted trees learn from format and
context which of them are personal: their right examples are the documents' own
strict addresses and phone numbers rewritten into looser forms, their wrong ones the
same digits as order numbers and versions, and proposals that clearly are something
else. A threshold fitted on other documents than theirs selects spans.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.spans import labelled, matches
from voltframe.llm.tables import keep

#: Examples to train on at most; thresholds are fitted on those of the other half of the documents.
SAMPLE_SPANS = 20_000
#: Share of the selected examples that must be right.
PRECISION = 0.95
_STEPS = 200

_NAME = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose check digit is right."""
    digits = F.reverse(_digits(match))
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        value = F.substring(digits, place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + value - F.when(value > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add)
    return F.when(size.between(13, 19), total % 10 == 0).otherwise(False)


#: Kind, expression and further test. An address can only begin where a run of name signs does.
STRICT = (
    ("email", rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
PROPOSALS = (
    (
        "email",
        rf"(?<!{_NAME}){_NAME}++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)*+",
    ),
    ("number", r"[+(]?[0-9](?:[\x20().:/-]{0,3}[0-9]){6,}+"),
)

#: Words shortly before a span that tell what it is.
_CONTEXT = {
    "calls": r"tel|phone|fax|call|mobil",
    "writes": r"mail|contact|write",
    "pays": r"card|visa|iban|account|konto",
    "counts": r"version|order|ref|isbn|art|serial|no\.|nr\.",
}


def _features(span: Column) -> dict[str, Column]:
    text, before = span["text"], F.lower(span["before"])
    count = {
        name: F.regexp_count(text, F.lit(signs))
        for name, signs in (
            ("digits", "[0-9]"),
            ("letters", "[A-Za-z]"),
            ("dots", r"\."),
            ("spaces", r"\x20"),
            ("dashes", "-"),
            ("brackets", "[()]"),
            ("groups", "[0-9]+"),
            ("ats", "@"),
        )
    }
    return count | {
        "length": F.length(text),
        "plus": text.startswith("+"),
        "longest": F.array_max(F.transform(F.split(text, "[^0-9]+"), F.length)),
        "glued": before.rlike(r"[\p{L}0-9]$"),
        **{name: before.rlike(words) for name, words in _CONTEXT.items()},
    }


def _one_of(choices: tuple[str, ...], draw: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), F.pmod(draw, F.lit(len(choices))).cast("int"))


def _examples(span: Column, strict: Column, draw: Column) -> Column:
    """What a proposal and the ``strict`` span it touches, if any, teach: texts with what comes before, right or wrong."""

    def example(text: Column, before: Column, right: int) -> Column:
        return F.struct(text.alias("text"), before.alias("before"), F.lit(float(right)).alias("label"))

    name, host = (F.substring_index(strict["text"], "@", n) for n in (1, -1))
    at = _one_of((" (at) ", "(at)", " [at] ", "[at]"), draw)
    dot = _one_of((".", "(dot)", " (dot) ", "[dot]", " [dot] "), F.shiftright(draw, 8))
    digits = _digits(strict["text"])
    counted = _one_of(("order no. ", "ref. ", "isbn ", "serial ", "version "), F.shiftright(draw, 16))
    parted = F.regexp_replace(digits, "^([0-9]{3})([0-9]{4})", "$1-$2-")
    email = F.array(
        example(F.concat(name, at, F.replace(host, F.lit("."), dot)), span["before"], 1),
        example(F.concat(name, F.lit("@"), F.regexp_replace(digits, "^(.?)(.?).*", "1$1.2$2")), F.lit("version "), 0),
    )
    phone = F.array(
        example(F.substring(strict["text"], F.lit(2), F.length(strict["text"])), span["before"], 1),
        example(parted, counted, 0),
        example(F.regexp_replace(strict["text"], r"^\+", ""), counted, 0),
        example(digits, F.lit(""), 0),
    )
    before = F.lower(span["before"])
    other = before.rlike(r"[\p{L}0-9]$") | before.rlike(_CONTEXT["counts"]) | (F.length(_digits(span["text"])) > 15)
    return (
        F.when(strict["kind"] == "email", email)
        .when(strict["kind"] == "phone", phone)
        .when(strict.isNull() & other, F.array(example(span["text"], span["before"], 0)))
    )


def detect(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id`` and ``spans``, an array of rank, kind, start, end and text.

    Spans that pass a strict pattern have ranks 0 to 3, in the order of ``STRICT``;
    those that the trees add have rank 4. Null and empty texts have no spans. The
    trees add nothing where the documents hold no proposals of both sorts to learn
    from.
    """
    text = F.coalesce("text", F.lit(""))
    strict = F.concat(
        *(labelled(matches(text, pattern, valid), kind, rank) for rank, (kind, pattern, valid) in enumerate(STRICT))
    )
    proposed = F.concat(*(labelled(matches(text, pattern), kind, len(STRICT)) for kind, pattern in PROPOSALS))
    before = F.transform(
        "proposed",
        lambda s: s.withField(
            "before", F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
        ),
    )
    found = docs.select("doc_id", "text", strict.alias("strict"), proposed.alias("proposed"))
    # The number is written with the row, so later reads agree on it.
    found = keep(
        found.select(F.monotonically_increasing_id().alias("number"), "doc_id", "strict", before.alias("proposed")),
        "personal-spans",
    )

    touching = F.filter("strict", lambda s: (s["start"] < F.col("span.end")) & (F.col("span.start") < s["end"]))
    spans = found.select("number", "strict", F.explode("proposed").alias("span")).select(
        "number", "span", F.get(touching, F.lit(0)).alias("touched"), F.xxhash64("number", "span.start").alias("draw")
    )
    taught = _examples(F.col("span"), F.col("touched"), F.col("draw"))
    examples = spans.select("draw", F.xxhash64("number").alias("order"), F.explode(taught).alias("span"))
    examples = _described(examples.withColumn("label", F.col("span.label")))
    even = F.pmod("order", F.lit(2)) == 0
    sample = keep(
        examples.where(even).orderBy("order", "draw", "label", "span.text").limit(SAMPLE_SPANS).select("label", "features"),
        "personal-sample",
    )
    if sample.select("label").distinct().count() < 2:
        return found.select("doc_id", F.col("strict").alias("spans"))
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=7).fit(sample.coalesce(4))

    def scored(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("score", vector_to_array("probability")[1])

    threshold = _threshold(scored(examples.where(~even)))
    free = _described(spans.where("touched is null"))
    added = scored(free).where(F.col("score") >= threshold)
    added = added.groupBy("number").agg(F.collect_list(F.col("span").dropFields("before")).alias("added"))
    return (
        found.join(added, "number", "left")
        .select("doc_id", F.concat("strict", F.coalesce("added", F.slice("strict", 1, 0))).alias("spans"))
    )


def _described(rows: DataFrame) -> DataFrame:
    """The rows with the ``features`` of their ``span``."""
    found = _features(F.col("span"))
    numbers = {f"_{name}": F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in found.items()}
    return VectorAssembler(inputCols=list(numbers), outputCol="features").transform(rows.withColumns(numbers)).drop(*numbers)


def _threshold(scored: DataFrame) -> float:
    """The lowest score from which on ``PRECISION`` of the spans are right; above 1 if there is none."""
    steps = (
        scored.groupBy(F.floor(F.col("score") * _STEPS).alias("step"))
        .agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    )
    right = total = 0
    best = 2.0
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):  # at most _STEPS + 1 rows
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            best = row["step"] / _STEPS
    return best
