"""Judging urls by pattern rules found through their rarest literal token.

A rule is a host suffix and path prefix such as ``example.com/en/``; ``*`` stands
for any characters. Each rule is filed under one of its tokens, the one that
fewest urls have. A url's own tokens fetch the rules filed under them, and only
their regular expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.spans import constant_rows

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Rules of a higher ``tier`` win over lower ones; within a tier the longest wins."""

    rule: str
    verdict: str
    tier: int = 1

    @property
    def pattern(self) -> str:
        return r"^(?:[^/]*\.)?" + ".*".join(re.escape(part) for part in self.rule.split("*"))

    @property
    def tokens(self) -> list[str]:
        """Alphanumeric runs that stand alone in any url that the rule fits."""
        return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.rule)


#: What advertising and tracking addresses look like.
PATTERN_RULES = tuple(
    Rule(rule, "block", 0)
    for rule in (
        "doubleclick.net/", "ads.*/", "adserver.*/", "tracker.*/", "*/ads/", "*/banner/", "*/tracking/", "*/pixel.gif"
    )
)


def host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, lower-case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """From after the host to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: tuple[Rule, ...], default: str = "allow") -> DataFrame:
    """Each row of ``pages`` in a struct ``row``, with ``host``, ``path``, ``rule``, ``tier`` and ``verdict``.

    ``rule`` and ``tier`` are null where no rule fits, and the verdict is
    ``default``. Null urls and those without ``://`` fit no rule.
    """
    rows = pages.select(F.struct("*").alias("row"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rows = rows.withColumn("address", F.concat("host", "path"))
    addresses = rows.where("address <> ''").select("address").distinct()
    # Every url also has the empty token, under which rules without a token are filed.
    tokens = addresses.select(
        "address",
        F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split("address", "[^A-Za-z0-9]+")))).alias("token"),
    )

    filed = [
        {"rule": r.rule, "verdict": r.verdict, "tier": r.tier, "pattern": r.pattern, "token": t}
        for r in rules for t in r.tokens or [""]
    ]
    filed = F.broadcast(constant_rows(pages.sparkSession, filed))  # as long as the rules are
    counts = (
        tokens.join(filed.select("token").distinct(), "token", "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    rarest = filed.join(F.broadcast(counts), "token", "left").groupBy("rule", "verdict", "tier", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    )
    fitting = tokens.join(F.broadcast(rarest), "token").where("address rlike pattern")
    best = (
        fitting.groupBy("address")
        .agg(F.max(F.struct("tier", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    judged = rows.join(best, "address", "left")
    return judged.select(
        "row", "host", "path", "best.rule", "best.tier", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
