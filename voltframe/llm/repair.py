"""Repairing the turn structure of conversations at the least cost.

A repaired conversation has an optional system turn, then user and assistant turns in
pairs. Turns are kept, deleted, given to the user or assistant, or inserted without text.
Every turn is a symbol of its role and fault. Equal consecutive symbols form a run, and
a run's costs come from powers of two of the min-plus matrix that one symbol has between
the four places in the pattern, so a long run takes as many products as its length has
binary digits. The choices of a run are put together from blocks of such lengths too.

Spark brings a conversation's turns to one task in order, first their symbols, then
their texts, so the task holds a letter a turn and never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and what a turn that breaks off costs if it isn't deleted.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: The role that follows at each place of the pattern: at its start, after system, after user, after assistant.
FOLLOWS = ("user", "user", "assistant", "user")
#: Where a kept turn leads, by place and first letter of its role.
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
PLACES = range(4)
#: Cost of the turns still missing at each place after the last one.
END = (0, 2 * INSERT, INSERT, 0)
#: The symbol of a turn that has to go, whatever its role.
GONE = "-"
FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"

_NEVER = 10**12
_SCHEMA = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


def _then(place: int) -> int:
    """The place after a turn of the role that follows."""
    return KEPT[place][FOLLOWS[place][0]]


def _edits(symbol: str, place: int) -> list[tuple[str, int, int]]:
    """What may become of a turn: letter, cost and the place after it, by letter."""
    found = [("D", DELETE, place)]
    if symbol != GONE:
        extra = BROKEN if symbol.isupper() else 0
        if (kept := KEPT[place].get(symbol.lower())) is not None:
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, _then(place)))
    return found


@cache
def power(symbol: str, k: int) -> tuple[tuple[int, ...], ...]:
    """Least cost from each place to each other over ``2**k`` turns of one symbol, with turns inserted before any."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][j] for m in PLACES) for j in PLACES) for row in half)
    costs = []
    for start in PLACES:
        row, place = [_NEVER] * 4, start
        for inserted in PLACES:
            for _, cost, after in _edits(symbol, place):
                row[after] = min(row[after], inserted * INSERT + cost)
            place = _then(place)
        costs.append(tuple(row))
    return tuple(costs)


def _before(matrix: tuple, left: tuple[int, ...]) -> tuple[int, ...]:
    """Cost still to come at each place before turns of a matrix, given that after them."""
    return tuple(min(map(int.__add__, row, left)) for row in matrix)


@cache
def _choices(symbol: str, k: int, place: int, left: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of ``2**k`` turns, the first by letters among equals, and the place after them.

    ``left`` is the cost still to come at each place, less the smallest, so few values occur.
    """
    if k:
        first, middle = _choices(symbol, k - 1, place, _less(_before(power(symbol, k - 1), left)))
        second, after = _choices(symbol, k - 1, middle, left)
        return first + second, after
    costs, letters = _before(power(symbol, 0), left), ""
    while True:
        options = [*_edits(symbol, place), ("I", INSERT, None)]
        for letter, cost, after in sorted(options):
            if letter == "I" and cost + costs[_then(place)] == costs[place]:
                letters, place = letters + "I", _then(place)
                break
            if letter != "I" and cost + left[after] == costs[place]:
                return letters + letter, after


def _less(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


def _blocks(length: int) -> list[int]:
    """The powers of two that make up a length, largest first."""
    return [k for k in reversed(range(length.bit_length())) if length >> k & 1]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of repairing turns with these symbols, and its edits as letters K, R, D and I.

    A symbol is the first letter of the turn's role, in upper case if the turn breaks
    off, or ``GONE``. Among edits of equal cost those first in ASCII order are taken.
    """
    blocks = [(symbol, k) for symbol, run in groupby(symbols) for k in _blocks(sum(1 for _ in run))]
    left, cost, after = END, 0, []
    for symbol, k in reversed(blocks):
        after.append(left)
        costs = _before(power(symbol, k), left)
        cost, left = cost + min(costs), _less(costs)
    place, letters = 0, []
    for (symbol, k), costs in zip(blocks, reversed(after)):
        chosen, place = _choices(symbol, k, place, costs)
        letters.append(chosen)
    while END[place]:
        letters.append("I")
        place = _then(place)
    return cost + left[0], "".join(letters)


class _Conversation:
    """Counts, edits and the repaired text's hash of one conversation, from its turns in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(FAULTS, 0)
        self.symbols: list[str] = []
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.before = ""
        self.cost, self.audit, self.at, self.place = 0, None, 0, 0
        self.hash, self.lines = hashlib.sha256(), 0

    def count(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        self.illegal += bool(self.symbols) and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if fault:
            self.counts[fault] += 1
        known = initial if initial in ("s", "u", "a") else "x"
        self.symbols.append(GONE if fault in FAULTS[:2] else known.upper() if fault else known)

    def choose(self) -> None:
        if self.audit is None:
            self.cost, self.audit = cheapest_edits("".join(self.symbols))
            self.symbols = []

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self._write(FOLLOWS[self.place], "")
            self.place, self.at = _then(self.place), self.at + 1

    def write(self, role: str, text: str) -> None:
        self._insert()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "K":
            self._write(role, text)
            self.place = KEPT[self.place][role[0]]
        elif edit == "R":
            self._write(FOLLOWS[self.place], text)
            self.place = _then(self.place)

    def row(self) -> dict[str, Any]:
        self.choose()
        self._insert()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {
            "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost, "audit": self.audit,
            "repaired_sha256": self.hash.hexdigest(),
        }


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose rows follow each other."""
    found, known = None, None
    for batch in batches:
        done = []
        columns = (batch[c].to_pylist() for c in ("conv_id", "phase", "turn", "initial", "fault", "role", "text"))
        for conversation, phase, turn, initial, fault, role, text in zip(*columns):
            if found is None or conversation != known:
                if found:
                    done.append({"conv_id": known} | found.row())
                found, known = _Conversation(), conversation
            if phase == 1:
                found.count(turn, initial, fault)
            elif phase == 2:
                found.choose()
                found.write(role, text)
        yield pa.RecordBatch.from_pylist(done, _ARROW)
    if found:
        yield pa.RecordBatch.from_pylist([{"conv_id": known} | found.row()], _ARROW)


_ARROW = pa.schema(
    [(c, pa.string() if kind == "string" else pa.int64()) for c, kind in (f.split() for f in _SCHEMA.split(","))]
)


def repair(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow each other
    by ``turn``, nulls first; those of one ``turn`` by role, then text. A turn's fault
    is the first that applies: ``blank`` (white space alone), ``duplicate`` (an earlier
    turn has its role and text) or ``truncated`` (it ends in no full stop, question or
    exclamation mark). Blank and duplicate turns are deleted. Null roles and texts count
    as empty ones, a null ``conv_id`` as a conversation.

    One row a conversation: ``gaps`` (numbers missing between the first and last turn),
    the three counts of faults, ``illegal`` (neighbours whose roles don't follow each
    other), ``cost`` and ``audit`` of the repair (see ``cheapest_edits``) and
    ``repaired_sha256``, the hash of its lines ``role:text``. Conversations of
    ``listed`` without any turn get a row for no turns.
    """
    rows = turns.select(
        "conv_id",
        F.lit(True).alias("real"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    if listed is not None:
        rows = rows.unionByName(listed.select("conv_id").distinct(), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (
        F.when(ending == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~ending.isin(".", "?", "!"), "truncated")
    )
    numbered = rows.select("*", F.row_number().over(in_order).alias("nth"), fault.alias("fault"))
    # Each turn comes twice: its symbol, then, once all symbols of the conversation are there, its text.
    none = F.lit(None).cast("string")
    initial = F.substring("role", 1, 1)
    first = F.struct(
        F.lit(1).alias("phase"), initial.alias("initial"), "fault", none.alias("role"), none.alias("text")
    )
    second = F.struct(F.lit(2).alias("phase"), none.alias("initial"), none.alias("fault"), "role", "text")
    nothing = F.struct(F.lit(0).alias("phase"), *(none.alias(c) for c in ("initial", "fault", "role", "text")))
    passes = F.when(F.col("real"), F.array(first, second)).otherwise(F.array(nothing))
    twice = numbered.select("conv_id", "nth", "turn", F.inline(passes))
    # The windows above have brought each conversation whole to one task, where this sort puts its rows together.
    return twice.sortWithinPartitions("conv_id", "phase", "nth").mapInArrow(_repaired, _SCHEMA)
