"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn and then pairs of
a user's and an assistant's turn.  Every row is kept, given another role or
deleted, and empty turns may be inserted anywhere, at the least cost.

The grammar in Chomsky normal form has a symbol for each pair of ``STATES``:
what may stand between them.  A span of rows has a cell with the cheapest
edits for each symbol, and cells of neighbouring spans join into that of the
longer one, from single rows upwards.  The grammar is regular, so every place
to split a span gives the same cell, and one is enough: long conversations are
parsed in segments on many machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.numbering import never_null, numbered
from textsieve.session import stored

#: Before any turn, after the system turn, after a user's turn, after an assistant's turn.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
#: Which turn leads from one state to another, by its role's first letter.
STEPS = {(START, SYSTEM): "s", (START, USER): "u", (SYSTEM, USER): "u", (USER, ASSISTANT): "a", (ASSISTANT, USER): "u"}
LEGAL_PAIRS = ("su", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}
#: What each edit costs, and what a cut-off turn that stays adds.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Fault letters of a row: none, cut off, and blank or repeated (which must go).
FINE, TRUNCATED, UNUSABLE = "-", "t", "x"
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPAIR = "cost long, audit string, illegal long, plans array<string>"
#: Rows of one conversation that are parsed in one piece.
SEGMENT = 256

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans together; of equally cheap ones the first in ASCII order.

    Equally cheap edits of the same rows never begin with one another, so the
    first of the whole is made of the firsts of its parts.
    """
    best: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                if (start, end) not in best or cost + more <= best[start, end][0]:
                    found = (cost + more, edits + rest)
                    best[start, end] = min(found, best.get((start, end), found))
    return best


@cache
def insertions() -> Cell:
    """What inserting turns alone can do: any number of them, none included."""
    once = {states: (INSERT, "I") for states, role in STEPS.items() if role in NAMES} | {(s, s): (0, "") for s in STATES}
    return joined(joined(once, once), once)


@cache
def row_cell(role: str, fault: str) -> Cell:
    """Cell of one row, with insertions on both sides of it."""
    own: Cell = {(s, s): (DELETE, "D") for s in STATES}
    if fault != UNUSABLE:
        extra = CUT_OFF if fault == TRUNCATED else 0
        for states, wanted in STEPS.items():
            if wanted == role:
                own[states] = (extra, "K")
            elif wanted in NAMES:
                own[states] = (REROLE + extra, "R")
    return joined(joined(insertions(), own), insertions())


def combined(cells: list[Cell]) -> Cell:
    """Cell of all spans in a row: each round joins neighbours into spans twice as long."""
    while len(cells) > 1:
        cells = [joined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=1 << 12)
def segment_cell(letters: str) -> Cell:
    """Cell of some rows, each given by its role's first letter and its fault letter."""
    return combined([row_cell(*letters[i:i + 2]) for i in range(0, len(letters), 2)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation."""
    return min(cell[START, end] for end in (START, ASSISTANT) if (START, end) in cell)


def row_plans(edits: str, letters: str) -> list[str]:
    """What becomes of each row: K for the row itself, D for nothing, U or A for the row under that role.

    An inserted turn is a u or an a, before its next row or after the last one.
    """
    plans, waiting, role, row = [], "", "u", 0
    for edit in edits:
        if edit == "I":
            waiting += role
        else:
            plans.append(waiting + (role.upper() if edit == "R" else edit))
            waiting, row = "", row + 1
        if edit != "D" and not (edit == "K" and letters[2 * row - 2] == "s"):
            role = "a" if role == "u" else "u"
    plans[-1] += waiting
    return plans


def cells_of(segments: pd.Series) -> pd.Series:
    """Cells as text, one entry for each pair of states."""
    def spelled(cell: Cell) -> list[str | None]:
        return ["{} {}".format(*cell[a, b]) if (a, b) in cell else None for a in STATES for b in STATES]

    return pd.Series([spelled(segment_cell(letters)) for letters in segments], dtype=object)


def repairs_of(segments: pd.Series, cells: pd.Series) -> pd.DataFrame:
    """The best repair of each conversation from its segments' letters and cells, and the plans of each segment's rows."""
    def read(cell: list[str | None]) -> Cell:
        found = {(i // len(STATES), i % len(STATES)): entry.split(" ") for i, entry in enumerate(cell) if entry is not None}
        return {states: (int(cost), edits) for states, (cost, edits) in found.items()}

    rows = []
    for parts, spelled in zip(segments, cells):
        letters = "".join(parts)
        cost, audit = cheapest(combined([read(cell) for cell in spelled]))
        plans = row_plans(audit, letters)
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(letters[::2], letters[2::2]))
        rows.append((cost, audit, illegal, [",".join(plans[i:i + SEGMENT]) for i in range(0, len(plans), SEGMENT)]))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "plans"])


def checked_rows(rows: DataFrame) -> DataFrame:
    """(conversation, conv_id, turn, role, text, place, blank, duplicate, truncated) of every row, each with one fault at most.

    Rows of a conversation are ordered by turn, nulls first, then by role and
    text.  Nulls count as a single space; rows without a conv_id are one
    conversation.  A row is a duplicate if an earlier one has its role and text.
    """
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    placed = numbered(rows.select(never_null(F.col("conv_id")).alias("conversation"), "conv_id", "turn", role, text), "conversation", ["turn", "role", "text"])
    content = F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text").cast("binary"), 256)
    repeated = (placed.groupBy("conversation", content.alias("content")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    known = placed.withColumn("content", content).join(repeated, ["conversation", "content"], "left")
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    blank, later = ending == "", F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    return stored(known.select("conversation", "conv_id", "turn", "role", "text", "place", blank.alias("blank"), (~blank & later).alias("duplicate"),
                               (~blank & ~later & ~ending.isin(".", "!", "?")).alias("truncated")), "checked-conversations")


def segment_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / SEGMENT).alias("segment")


def conversation_repairs(checked: DataFrame) -> DataFrame:
    """One row for each conversation: gaps between turns, rows with each fault, illegal pairs, cost, audit and plans."""
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    fault = F.when(F.col("blank") | F.col("duplicate"), UNUSABLE).when(F.col("truncated"), TRUNCATED).otherwise(FINE)
    in_order = F.sort_array(F.collect_list(F.struct("place", F.concat(initial, fault).alias("letters"))))
    faults = [F.count_if(F.col(name)).alias(name) for name in ("blank", "duplicate", "truncated")]
    segments = checked.groupBy("conversation", segment_of()).agg(F.array_join(in_order["letters"], "").alias("letters"), *faults, F.first("conv_id").alias("conv_id"))
    parsed = segments.withColumn("cells", F.pandas_udf(cells_of, "array<string>")("letters"))
    whole = F.sort_array(F.collect_list(F.struct("segment", "letters", "cells")))
    summed = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")]
    repaired = parsed.groupBy("conversation").agg(whole.alias("whole"), *summed, F.first("conv_id").alias("conv_id"))
    turns = checked.where("turn is not null").groupBy("conversation", "turn").agg(F.lit(1).alias("n"))
    gaps = turns.groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    found = repaired.withColumn("repair", F.pandas_udf(repairs_of, REPAIR)("whole.letters", "whole.cells")).join(gaps, "conversation", "left")
    return stored(found.select("conversation", "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "repair.*"), "conversation-repairs")


def repaired_turns(checked: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conversation, conv_id, place, step, role, text) of every turn of the repaired conversations, ordered by place and step."""
    plans = repairs.select("conversation", F.posexplode("plans").alias("segment", "plans")).withColumn("segment", F.col("segment").cast("long"))
    planned = checked.withColumn("segment", segment_of()).join(plans, ["conversation", "segment"])
    own = F.get(F.split("plans", ","), (F.col("place") % SEGMENT).cast("int"))
    steps = planned.select("conversation", "conv_id", "place", "role", "text", F.posexplode(F.split(own, "")).alias("step", "edit")).where("edit not in ('', 'D')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", NAMES["u"]).otherwise(NAMES["a"])
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return steps.select("conversation", "conv_id", "place", "step", role.alias("role"), text.alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conversation, sha256) of the turns as lines ``role:text``; conversations pass through a task without being held in it."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, sha256()
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
                if conversation != current:
                    if current is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["conversation", "sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([running.hexdigest()])], ["conversation", "sha256"])

    lines = turns.select("conversation", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
    return in_order.select("conversation", "line").mapInArrow(digest, "conversation string, sha256 string")
