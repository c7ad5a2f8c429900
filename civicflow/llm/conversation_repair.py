"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is an optional system message, then user and assistant in
turn, ending with the assistant.  Messages that are blank, repeated, cut short
or out of order are mended by keeping (K), deleting (D) and inserting (I)
messages and by giving them another role (R).  Of the cheapest sequences of
edits, the one whose letters come first in ASCII order is taken.

The search needs one character per message, its role and fault, so only a short
code of each conversation is gathered, never its texts.  Costs to the end are
computed backward but kept at checkpoints only, about as many as the square root
of the number of messages.  Walking forward, each stretch between two
checkpoints is computed again when it is reached.
"""

from __future__ import annotations

from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicflow.llm.tables import saved, work_folder
from civicflow.operators.ranking import position_within_groups

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
# States by the role kept last: none, system, user, assistant.  An inserted or changed message takes the role due next.
DUE = {0: 2, 1: 2, 2: 3, 3: 2}
ROLE = {2: "user", 3: "assistant"}
NEVER = 1 << 60
# The end is sound after nothing or an assistant; otherwise messages must be inserted.
END = (0, 2 * INSERT, INSERT, 0)
# Characters of the code: the state that a message's role leads to, x for any other role; plain, cut short, to be deleted.
PLAIN, SHORT, GONE = "suax", "SUAX", "1234"
LETTERS = {"s": 1, "u": 2, "a": 3}
# Messages whose codes are joined in one step before a conversation's are.
STRETCH = 4096


def choices(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a message in a state, in ASCII order: (edit, cost, state after)."""
    found = [("D", DELETE, state)]
    if letter in GONE:
        return found
    extra = CUT_SHORT if letter in SHORT else 0
    role = LETTERS.get(letter.lower())
    if role == DUE[state] or role == 1 and state == 0:
        found.append(("K", extra, role))
    return [*found, ("R", REROLE + extra, DUE[state])]


CHOICES = {letter: [choices(letter, state) for state in range(4)] for letter in PLAIN + SHORT + GONE}


def before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each state ahead of a message, given those behind it."""
    cost = [min(c + after[to] for _, c, to in edits) for edits in CHOICES[letter]]
    # Two insertions in a row lead back to the same role.
    cost = [min(cost[s], INSERT + cost[DUE[s]], 2 * INSERT + cost[DUE[DUE[s]]]) for s in range(4)]
    return tuple(cost)


def cheapest_edits(code: str) -> tuple[int, list[str]]:
    """Least total cost, and per message its edits with the resulting roles; a last entry for what follows them.

    An entry is a sequence of letter pairs: the edit, then the role's initial
    for I and R, or ``-``.
    """
    step = isqrt(len(code)) + 1
    checkpoints, costs = {}, END
    for i in range(len(code), -1, -1):
        if i % step == 0 or i == len(code):
            checkpoints[i] = costs
        if i:
            costs = before(code[i - 1], costs)
    total, state, edits = checkpoints[0][0], 0, []
    for start in range(0, len(code), step):
        end = min(start + step, len(code))
        ahead = [checkpoints[end]]
        for letter in reversed(code[start:end]):
            ahead.append(before(letter, ahead[-1]))
        for letter in code[start:end]:
            now, entry = ahead.pop(), ""
            behind = ahead[-1]
            while True:
                tight = {edit: to for edit, cost, to in CHOICES[letter][state] if cost + behind[to] == now[state]}
                if "D" not in tight and INSERT + now[DUE[state]] == now[state]:
                    state = DUE[state]
                    entry += "I" + ROLE[state][0]
                    continue
                edit = min(tight)
                state = tight[edit]
                entry += edit + (ROLE[state][0] if edit == "R" else "-")
                break
            edits.append(entry)
    entry = ""
    while END[state]:
        state = DUE[state]
        entry += "I" + ROLE[state][0]
    return total, [*edits, entry]


def out_of_order(code: str) -> int:
    """Neighbouring messages whose roles may not follow each other."""
    roles = code.lower().translate(str.maketrans(GONE, PLAIN))
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


RESULT = "cost bigint, illegal bigint, edits array<string>"


def edit_codes(codes: pd.Series) -> pd.DataFrame:
    """Costs, wrong neighbours and edits of coded conversations."""
    found = [cheapest_edits(code) for code in codes]
    return pd.DataFrame({"cost": [c for c, _ in found], "illegal": [out_of_order(code) for code in codes],
                         "edits": [e for _, e in found]})


def with_faults(messages: DataFrame) -> DataFrame:
    """Messages with their place in the conversation and their first fault: blank, duplicate, truncated or null."""
    placed = position_within_groups(messages, ["conv_id"], ["turn", "role", "text"], "place")
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select(
        "conv_id", "place", F.lit(True).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate")
              .when(~last.isin(".", "!", "?"), "truncated"))
    return placed.join(first, ["conv_id", "place"], "left").withColumn("fault", fault).drop("first")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired messages, and a report with one row per conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Messages are taken by
    turn, nulls first, and within a turn by role and text.  A null role or text
    counts as one space, and rows without a ``conv_id`` are left out.

    Messages are ``conv_id``, ``place`` (that of the message in the input, or
    of the one it was inserted before), ``part`` (order within a place),
    ``edit``, ``role`` and ``text``; deleted ones are listed with edit ``D``
    and inserted ones have an empty text.  The report has ``gaps`` (missing
    turns between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` messages by their first fault, ``illegal``
    (neighbours whose roles may not follow each other), and the ``cost`` of the
    edits.  An empty table gives two empty results.
    """
    space = F.lit(" ")
    messages = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"))
    work_folder(messages.sparkSession, "places")  # names the shared folder where the session has none
    placed = saved(with_faults(messages), "messages")

    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, PLAIN, GONE))
               .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))

    def joined(rows: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(order, value)))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda p: p[value]), "").alias("code"))

    stretches = joined(placed.select("conv_id", "place", letter.alias("letter"), F.floor(F.col("place") / STRETCH).alias("stretch")),
                       ["conv_id", "stretch"], "place", "letter")
    codes = joined(stretches, ["conv_id"], "stretch", "code")
    solved = saved(codes.select("conv_id", F.pandas_udf(edit_codes, RESULT)("code").alias("r")).select("conv_id", "r.*"), "edits")

    entries = solved.select("conv_id", F.posexplode("edits").alias("place", "entry")).withColumn("place", F.col("place").cast("bigint"))
    single = entries.join(placed, ["conv_id", "place"], "left").select(
        "conv_id", "place", "role", "text", F.posexplode(F.regexp_extract_all("entry", F.lit("(..)"), 1)).alias("part", "pair"))
    edit, due = F.substring("pair", 1, 1), F.when(F.substring("pair", 2, 1) == "u", "user").otherwise("assistant")
    repaired = single.select(
        "conv_id", "place", "part", edit.alias("edit"), F.when(edit.isin("I", "R"), due).otherwise(F.col("role")).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))

    # Distinct turns are counted in two steps, so a long conversation is spread over its turns.
    turns = placed.groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return repaired, counts.join(solved.select("conv_id", "illegal", "cost"), "conv_id")
