"""Scanning documents for secrets with a trigram index.

A rule's regular expression tells which strings any match must hold, and so which
trigrams. The index lists, for each such trigram, the documents that have it.
Intersecting those lists leaves few candidates for a rule, and only on them does
its expression run. Rules without a mandatory trigram run on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.spans import constant_rows, labelled, matches
from voltframe.llm.tables import keep, keyed

_MOST_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """What to look for: a kind, an expression, and the least length of a match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0

    def valid(self, match: Column) -> Column:
        part = F.regexp_extract(match, self.pattern, self.group) if self.group else match
        return F.length(part) >= self.least


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats of well-known services' credentials.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("stripe", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^/\s:@]{1,64}:[^/\s:@]{1,64}@"),
)


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; any match of ``pattern`` holds one string of each set."""
    done: list[set[str]] = []

    def walk(parts, now: set[str]) -> set[str]:
        """``now``: the strings that may end right before ``parts``."""
        for kind, value in parts:
            name = str(kind)
            if name == "LITERAL":
                options = {chr(value).lower()}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                now = walk(value[-1], now)
                continue
            elif name == "BRANCH" and (found := [exact(branch) for branch in value[1]]) and all(found):
                options = set().union(*found)
            elif name == "MAX_REPEAT" and value[0] == 1 == value[1]:
                now = walk(value[2], now)
                continue
            else:
                options = set()
            if options and len(options) * len(now) <= _MOST_STRINGS:
                now = {a + b for a, b in product(now, options)}
            else:
                done.append(now)
                now = options if 0 < len(options) <= _MOST_STRINGS else {""}
        return now

    def exact(parts) -> set[str]:
        """All strings that ``parts`` match, or none if there are many."""
        now = {""}
        for kind, value in parts:
            if str(kind) == "LITERAL":
                now = {a + chr(value).lower() for a in now}
            elif str(kind) == "MAX_REPEAT" and value[:2] == (0, 1) and (inner := exact(value[2])):
                now |= {a + b for a, b in product(now, inner)}
            else:
                return set()
        return now if len(now) <= _MOST_STRINGS else set()

    done.append(walk(re._parser.parse(pattern), {""}))  # the standard library's own reading of the expression
    return [strings for strings in done if min(map(len, strings)) >= 3]


def trigrams(string: str) -> set[str]:
    return {string[i : i + 3] for i in range(len(string) - 2)}


def trigram_queries(rules: tuple[Rule, ...]) -> list[dict]:
    """One row for each trigram of each alternative of each clause of each rule.

    A document is a candidate for a rule if every clause has an alternative all of
    whose trigrams (``needed``) it has.
    """
    rows = []
    for rule in rules:
        clauses = mandatory_strings(rule.pattern)
        for i, strings in enumerate(clauses):
            for j, string in enumerate(sorted(strings)):
                found = trigrams(string)
                rows += [
                    {
                        "kind": rule.kind,
                        "clauses": len(clauses),
                        "clause": i,
                        "option": j,
                        "needed": len(found),
                        "trigram": t,
                    }
                    for t in sorted(found)
                ]
    return rows


def postings(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, key) for each of the ``wanted`` trigrams in each text."""
    rows = keyed(docs).select("key", F.lower("row.text").alias("text"))
    found = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in wanted)))
    return rows.select(F.explode(found).alias("trigram"), "key").distinct()


def candidates(index: DataFrame, queries: list[dict]) -> DataFrame:
    """Documents (``key``) with the ``kinds`` whose trigram queries they meet."""
    wanted = F.broadcast(constant_rows(index.sparkSession, queries))  # as long as the rules are
    options = (
        index.join(wanted, "trigram")
        .groupBy("key", "kind", "clauses", "clause", "option", "needed")
        .count()
        .where("count = needed")
    )
    met = options.groupBy("key", "kind", "clauses").agg(F.count_distinct("clause").alias("met")).where("met = clauses")
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Each row of ``docs`` in a struct ``row``, with ``spans``: an array of kind, rank of the rule, start, end and text.

    Null and empty texts have no spans. Spans of different rules may overlap.
    """
    queries = trigram_queries(rules)
    index = keep(postings(docs, sorted({q["trigram"] for q in queries})), "trigram-postings")
    found = keep(candidates(index, queries), "secret-candidates")
    indexed = {q["kind"] for q in queries}
    rows = keyed(docs).join(found, "key", "left")
    text = F.coalesce("row.text", F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        one = labelled(matches(text, rule.pattern, rule.valid), rule.kind, rank)
        spans.append(F.when(F.array_contains("kinds", rule.kind), one) if rule.kind in indexed else one)
    return rows.select("row", F.flatten(F.array_compact(F.array(*spans))).alias("spans"))
