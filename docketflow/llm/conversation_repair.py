"""Cheapest repair of conversations: an optional system turn, then user and assistant turns in pairs.

The repair grammar is in Chomsky normal form. Its symbols say which role came last before a span
of turns and which comes last after it; a span's symbol (p, q) consists of (p, r) over its left and
(r, q) over its right part. A cell holds, for each symbol, the cheapest edits of the span, and of equally
cheap ones the first in ASCII order. Cells of single turns are closed under insertion on both sides, so turns can be
inserted anywhere. Every way to cut a span gives the same cell, since the symbols only say what stands at its borders;
so it is enough to join neighbouring spans, level by level, up to the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.operators.ranking import ordered_position
from docketflow.sources.storage import written

# What may follow: the last role so far -> the next one. "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

BLANK_CHARACTERS = r"\x20\x09-\x0D"
Cell = dict[tuple[str, str], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in NEXT:
            if (other := right.get((r, q))) is not None:
                found = cost + other[0], edits + other[1]
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    none: Cell = {(p, p): (0, "") for p in NEXT}
    one = none | {(p, q): (INSERT, "I") for p, after in NEXT.items() for q in after if q in ROLES}
    return join_cells(one, one)  # two insertions lead anywhere


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str) -> Cell:
    """All edits of one turn. Faults: ``-`` none, ``t`` truncated, ``b`` blank, ``d`` duplicate (these two must go)."""
    cell: Cell = {(p, p): (DELETE, "D") for p in NEXT}
    if fault in "-t":
        extra = TRUNCATED if fault == "t" else 0
        for p, after in NEXT.items():
            for q in after:
                if q == initial:
                    cell[p, q] = extra, "K"
                elif q in ROLES:
                    cell[p, q] = REROLE + extra, "R"
    return join_cells(join_cells(INSERTIONS, cell), INSERTIONS)


@lru_cache(maxsize=50_000)
def _short_repair(initials: str, faults: str) -> tuple[int, str]:
    cells = [turn_cell(*x) for x in zip(initials, faults)] or [INSERTIONS]
    while len(cells) > 1:
        joined = [join_cells(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = joined + cells[len(joined) * 2 :]
    return min(cells[0]["", q] for q in COMPLETE)


def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits (K keep, R change role, D delete, I insert) for the turns' role initials and faults."""
    if len(initials) > 64:  # long ones rarely repeat
        return _short_repair.__wrapped__(initials, faults)
    return _short_repair(initials, faults)


def repaired_roles(initials: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: the place of the turn (from 1; none if inserted) and its new role (none if kept)."""
    out, place, last = [], 0, ""
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            continue
        last = "s" if edit == "K" and initials[place - 1] == "s" else "a" if last == "u" else "u"
        out.append((place if edit != "I" else None, None if edit == "K" else ROLES[last]))
    return out


PLAN = "struct<illegal: long, cost: long, audit: string, turns: array<struct<place: int, role: string>>>"


def _plans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                      ("turns", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])
    for initials, faults in batches:
        rows = []
        for roles, marks in zip(initials.to_pylist(), faults.to_pylist()):
            cost, audit = cheapest_repair(roles, marks)
            illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
            turns = [{"place": place, "role": role} for place, role in repaired_roles(roles, audit)]
            rows.append({"illegal": illegal, "cost": cost, "audit": audit, "turns": turns})
        yield pa.array(rows, kind)


def _fault(text: Column, first: Column) -> Column:
    return (
        F.when(~text.rlike(f"[^{BLANK_CHARACTERS}]"), "b").when(first.isNull(), "d")
        .when(~text.rlike(rf"[.!?][{BLANK_CHARACTERS}]*\z"), "t").otherwise("-")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations given as rows (conv_id, turn, role, text); other columns are ignored.

    Returns a row per conversation (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) and the repaired
    turns (conv_id, place, role, text), numbered from 1.

    Turns count in the order of ``turn``, NULL first, then of role and text. A turn is blank if it has only blanks, else a
    duplicate if role and text stood earlier, else truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate
    turns are deleted. Gaps are the missing numbers between the first and last turn. A NULL role or text counts as a
    space; rows with a NULL conv_id are one conversation. No rows give two empty results.

    Turns are numbered over many tasks, and texts never gather by conversation; only one letter for each
    turn does, as in the result.
    """
    rows = turns.select(
        F.struct(F.col("conv_id").alias("conv_id")).alias("conv"),  # a struct also joins where the id is NULL
        F.col("turn").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    rows = written(ordered_position(rows, ["conv"], [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], "place"), "turns")
    firsts = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("conv", "place", F.lit(1).alias("first"))
    initial = F.substring("role", 1, 1)
    letters = rows.join(firsts, ["conv", "place"], "left").select(
        "conv", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"), _fault(F.col("text"), F.col("first")).alias("fault")
    )
    joined = letters.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("x"))
    joined = joined.select("conv", F.array_join("x.initial", "").alias("initials"), F.array_join("x.fault", "").alias("faults"))
    plans = written(joined.select("conv", "faults", F.arrow_udf(_plans, PLAN)("initials", "faults").alias("plan")), "repair-plans")

    numbers = rows.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    counts = [F.regexp_count("faults", F.lit(letter)).cast("long").alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    summary = plans.join(numbers, "conv").select("conv.conv_id", "gaps", *counts, "plan.illegal", "plan.cost", "plan.audit")

    edits = plans.select("conv", F.posexplode("plan.turns").alias("n", "edit"))
    edits = edits.select("conv", (F.col("n") + 1).alias("n"), F.col("edit.place").alias("place"), F.col("edit.role").alias("new"))
    kept = edits.where("place IS NOT NULL").join(rows, ["conv", "place"]).select("conv.conv_id", F.col("n").alias("place"), F.coalesce("new", "role").alias("role"), "text")
    added = edits.where("place IS NULL").select("conv.conv_id", F.col("n").alias("place"), F.col("new").alias("role"), F.lit("").alias("text"))
    return summary, kept.unionByName(added)
