"""Formatting conversations into training windows of a token budget.

Running sums of turn sizes tell each turn its window, so long conversations are cut
without walking through them. Windows hold whole turns. Each starts with the
conversation's system turn and a little of what came before; the loss mask covers every
assistant text once, in the window where it is new. Control strings in texts are
changed so that no tokenizer takes them for markers, and ``turns`` changes them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates after their first sign.
CONTROL = r"(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
#: Signs that can't stand in a role, and what does.
ROLE_SIGNS = (("~", "~0"), ("\n", "~1"), ("<", "~2"), ("[", "~3"))
#: About one token: a few letters or digits, or a sign. A turn's markers take about so many more.
TOKEN, MARKERS = r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]", 5

_SPANS = "array<struct<start:int,end:int>>"


def escape(text: Column) -> Column:
    """The text with one more ``~`` after the first sign of each control string."""
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def _swap(role: Column, signs: list[tuple[str, str]]) -> Column:
    for old, new in signs:
        role = F.replace(role, F.lit(old), F.lit(new))
    return role


def windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Formatted windows of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow each
    other by ``turn``, nulls first; those of one ``turn`` by role, then text. Null roles and
    texts count as empty, a null ``conv_id`` as a conversation.

    One row a window: ``conv_id``, ``window`` (increasing, with gaps), ``text``, ``loss``
    (spans of code points, the end exclusive) and ``repeated``, the number of leading turns
    that an earlier window has too: the system turn, if the conversation starts with one, and
    up to ``history`` tokens of the turns just before. A window has at most ``budget`` tokens
    by the estimate ``TOKEN``, unless the system turn or a single turn leaves no choice.
    """
    if not 0 <= 8 * history <= budget:
        raise ValueError("history must be at most an eighth of the budget")
    rows = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    size = F.regexp_count("text", F.lit(TOKEN)) + MARKERS
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    leading = F.first(F.when(F.col("role") == "system", F.col("size")).otherwise(0)).over(in_order)
    sized = rows.withColumn("size", size.cast("long")).select(
        "*",
        F.row_number().over(in_order).alias("nth"),
        leading.alias("system"),
        F.sum("size").over(in_order).alias("through"),
    )
    # Without the system turn, windows begin at about every three quarters of their room. A turn that starts
    # before the next such place may reach into the last quarter; a longer one gets a window of its own.
    room = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(4 * history), F.lit(4))
    step = F.floor(room * 3 / 4)
    before = F.greatest(F.col("through") - F.col("size") - F.col("system"), F.lit(0))
    cell = F.floor(before / step)
    alone = (before + F.col("size") > (cell + 1) * step) & (F.col("size") > room - step) & (F.col("nth") > 1)
    cut = sized.select(
        "conv_id",
        (2 * cell + alone.cast("int")).alias("window"),
        F.struct(
            "nth",
            before.alias("before"),
            _swap(F.col("role"), ROLE_SIGNS).alias("role"),
            escape(F.col("text")).alias("text"),
        ).alias("turn"),
    )
    bodies = cut.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("turn")).alias("fresh"))
    by_window = Window.partitionBy("conv_id").orderBy("window")
    first = F.get("fresh", F.lit(0))
    system = F.first(F.when((first["nth"] == 1) & (first["role"] == "system"), first)).over(by_window)
    known = bodies.select(
        "conv_id", "window", "fresh", system.alias("system"), F.lag("fresh").over(by_window).alias("earlier")
    )
    # Only the window just before can hold turns that near: those before it end a longer way off.
    near = F.filter(
        "earlier", lambda t: (first["before"] - t["before"] <= history) & ~t["nth"].eqNullSafe(F.col("system.nth"))
    )
    again = F.when(F.col("earlier").isNull(), F.slice("fresh", 1, 0)).otherwise(
        F.concat(F.filter(F.array("system"), lambda t: t.isNotNull()), near)
    )
    chosen = known.select("conv_id", "window", "fresh", again.alias("again"))
    return chosen.select(
        "conv_id",
        "window",
        F.array_join(F.transform(F.concat("again", "fresh"), _formatted), "").alias("text"),
        _loss(F.col("fresh"), F.length(F.array_join(F.transform("again", _formatted), ""))).alias("loss"),
        F.size("again").alias("repeated"),
    )


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(f"{END}\n"))


def _loss(fresh: Column, begin: Column) -> Column:
    """Where the texts of assistant turns lie, the first turn starting at ``begin``."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + len(START) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END) + 1).alias("at"), spans.alias("spans"))

    nothing = F.struct(begin.alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(fresh, nothing, step, lambda state: state["spans"])


def turns(text: Column, repeated: Column) -> Column:
    """The new turns of a formatted window, as structs ``role`` and ``text``."""
    parts = F.split(text, r"<\|im_start\|>")

    def parsed(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        begin = F.length(role) + 2
        body = F.substring(part, begin, F.length(part) - begin - len(END))
        return F.struct(_swap(role, [(b, a) for a, b in reversed(ROLE_SIGNS)]).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(parts, repeated + 2, F.size(parts)), parsed)


def targets(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted window."""
    return F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"])))
