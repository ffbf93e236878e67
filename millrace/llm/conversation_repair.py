"""Repairing the structure of damaged conversations with as few edits as possible.

A well-formed conversation is empty or has user and assistant turns by turns,
from a user to an assistant, after at most one system turn.  The repair is the
cheapest sequence of edits that leads there:

    Keep    0    a turn as it is
    Rerole  2    a turn now said by the user or the assistant
    Delete  3    a turn; required for blank and repeated ones
    Insert  2    an empty user or assistant turn

A truncated turn that stays costs 1 more.  It is found by iterative-deepening
A*: a depth-first search tries the edits in alphabetical order under a bound on
the cost, and the bound grows until a path is accepted.  This path is then the
answer, and of equally cheap ones the first in the alphabet.  States that
failed are remembered with the cost that they need at least.

A long conversation is searched in blocks, once for each way to enter and to
leave a block, and the cheapest chain of blocks is taken.  The work thus grows
with the number of turns.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What may follow: the state after a turn by each role's initial.  States are the turn before, "" at the start.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: States in which a conversation may end.
ENDS = ("", "a")
#: Marks of turns that must go and of turns that were cut short; others have a space.
_GONE, _CUT = "-", "!"
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\f\r"
#: Turns in a block.
_BLOCK = 32


def _edits(turns: str, at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits that a state allows, in alphabetical order: initial, cost, turns passed and next state."""
    follow = next(role for role in "ua" if role in NEXT[state])
    initial, mark = turns[at:at + 2] or ("", "")
    cut = int(mark == _CUT)
    if mark:
        yield "D", 3, 2, state
    yield "I", 2, 0, follow
    if mark and mark != _GONE:
        if initial in NEXT[state]:
            yield "K", cut, 2, NEXT[state][initial]
        yield "R", 2 + cut, 2, follow


def search(turns: str, start: str = "", ends: tuple[str, ...] = ENDS) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that lead from ``start`` to one of the states ``ends``.

    ``turns`` has two characters for each turn: its role's initial and its mark.
    """
    # What the turns from each place on cost at least, whatever becomes of them.
    least = [0]
    for mark in turns[:0:-2]:
        least.append(least[-1] + {_GONE: 3, _CUT: 1}.get(mark, 0))
    least.reverse()
    needs: dict[tuple[int, str], int] = {}  # failed states: the rest costs at least this
    bound = least[0]
    while True:
        # Each entry: place, state, cost so far, its edits left to try, the least that the tried ones need.
        path, audit = [[0, start, 0, _edits(turns, 0, start), sys.maxsize]], []
        while path:
            at, state, cost, edits, need = path[-1]
            if at == len(turns) and state in ends:
                return cost, "".join(audit)
            edit = next(edits, None)
            if edit is None:
                needs[at, state] = need
                path.pop()
                if path:
                    audit.pop()
                    above = path[-1]
                    above[4] = min(above[4], cost - above[2] + need)
                continue
            name, price, passed, after = edit
            rest = price + needs.get((at + passed, after), least[(at + passed) // 2])
            if cost + rest > bound:
                path[-1][4] = min(need, rest)
            else:
                path.append([at + passed, after, cost + price, _edits(turns, at + passed, after), sys.maxsize])
                audit.append(name)
        bound = needs[0, start]


def _leads(turns: str, before: str, after: str) -> bool:
    """Whether any edits lead from one state to another: nothing leads back to the start, and no system turn is made up."""
    if after in ("", "s"):
        return after == before or after == "s" and before == "" and any(
            turns[at] == "s" and turns[at + 1] != _GONE for at in range(0, len(turns), 2))
    return True


def repair(turns: str, find: Callable[[str, str, tuple[str, ...]], tuple[int, str]] = search) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation well-formed."""
    found = {"": (0, "")}
    for at in range(0, len(turns), 2 * _BLOCK):
        block, ways = turns[at:at + 2 * _BLOCK], {}
        for before, (cost, audit) in found.items():
            for after in NEXT if at + 2 * _BLOCK < len(turns) else ENDS:
                if _leads(block, before, after):
                    more, edits = find(block, before, (after,))
                    ways.setdefault(after, []).append((cost + more, audit + edits))
        found = {after: min(chains) for after, chains in ways.items()}
    return min(found.values())


def _repaired(turns: list[dict], find: Callable) -> tuple:
    """What :func:`repair_conversations` returns for one conversation, its turns in order."""
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    seen, marks = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        said, own = turn["text"].rstrip(_SPACE), (turn["role"], turn["text"])
        fault = "blank" if not said else "duplicate" if own in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(own)
        if fault:
            faults[fault] += 1
        marks.append((turn["role"][:1] or " ") + (_CUT if fault == "truncated" else _GONE if fault else " "))
    illegal = sum(b[0] not in NEXT.get(a[0], ()) for a, b in pairwise(marks))
    cost, audit = repair("".join(marks), find)

    repaired, left, state = [], iter(turns), ""
    for edit in audit:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else _ROLES[next(r for r in "ua" if r in NEXT[state])]
        repaired.append({"role": role, "text": turn["text"] if turn else ""})
        state = role[0]
    return gaps, *faults.values(), illegal, cost, audit, repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = lru_cache(100_000)(search)  # blocks of few turns are often alike
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    for batch in batches:
        found = zip(*(_repaired(turns.as_py(), find) for turns in batch.column(1)), strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(column, kind) for column, kind in zip(found, kinds, strict=True))],
            ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each conversation in ``(conv_id, turn, role, text)``: its faults, the edits and the repaired turns.

    Turns are ordered by ``turn``, null first, then role and text.  Null roles
    and texts count as empty, and all rows with a null id are one conversation.
    ``gaps`` counts missing turn numbers.  Of each turn the first fault counts:
    ``blank``, ``duplicate`` (role and text were there before) or ``truncated``
    (no full stop, exclamation or question mark at its end).  ``illegal`` counts
    neighbours whose roles may not follow each other.  ``cost`` and ``audit``
    are those of the edits, and ``repaired`` has the turns that they give.

    A conversation and its audit are one value each, so its turns meet in one task.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = turns.groupBy(F.col(conv_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return ordered.mapInArrow(
        _repair, f"id {turns.schema[conv_col].dataType.simpleString()}, {counts}, audit string, repaired array<struct<role:string,text:string>>"
    ).withColumnRenamed("id", conv_col)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a fingerprint of the repaired turns for each ``conv_id`` in ``conversations``, also those without turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(turns).withColumn("lines", lines).withColumnRenamed("conv_id", "found")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))
