"""Conversation repair against a plain search for the cheapest path."""

from __future__ import annotations

import heapq
import random

import pytest

from millrace.llm import conversation_repair as repairs

TURNS = "conv_id long, turn int, role string, text string"


def cheapest(turns: str) -> tuple[int, str]:
    """Dijkstra's search over all edits, by cost and then by their initials."""
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(ways)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, audit
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        for role in follow.replace("s", ""):
            heapq.heappush(ways, (cost + 2, audit + "I", at, role))
        if at < len(turns):
            role, mark = turns[at:at + 2]
            heapq.heappush(ways, (cost + 3, audit + "D", at + 2, state))
            if mark != "-":
                cut = mark == "!"
                if role in follow:
                    heapq.heappush(ways, (cost + cut, audit + "K", at + 2, role))
                for role in follow.replace("s", ""):
                    heapq.heappush(ways, (cost + cut + 2, audit + "R", at + 2, role))


@pytest.mark.parametrize("length, count", [(4, 400), (9, 400), (33, 40), (150, 10)])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(length, count):
    rng = random.Random(length)
    for _ in range(count):
        turns = "".join(rng.choice("uauasx") + rng.choice("   !-") for _ in range(rng.randrange(length + 1)))
        assert repairs.repair(turns) == cheapest(turns)


def test_long_conversations_take_time_in_proportion():
    assert repairs.repair("u a " * 20_000) == (0, "K" * 40_000)


def test_faults_edits_and_repaired_turns(spark):
    # Made-up, deliberately damaged conversations.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "assistant", "Hi"), (1, 3, "assistant", "Hi"), (1, 4, "user", " \t"),
        (2, None, "user", "One?"), (2, 7, "user", "Two!  \n"),
        (3, 1, None, None), (None, None, "tool", "x."), (None, None, "tool", "x."),
    ]
    df = spark.createDataFrame(rows, TURNS).withColumnRenamed("conv_id", "id")
    found = {r.id: tuple(r)[1:-1] + ([tuple(t) for t in r.repaired],) for r in repairs.repair_conversations(df, "id").collect()}
    assert found == {
        1: (1, 1, 1, 1, 1, 7, "KKKDD", [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi")]),
        2: (0, 0, 0, 0, 1, 2, "KR", [("user", "One?"), ("assistant", "Two!  \n")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        None: (0, 0, 1, 0, 1, 6, "DD", []),
    }


def test_digests_cover_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a."), (1, 1, "assistant", "b.")], TURNS)
    found = repairs.repair_digests(turns, spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")).collect()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert {r.conv_id: (r.cost, r.audit, r.repaired_sha256 == empty) for r in found} == {1: (0, "KK", False), 2: (0, "", True), None: (0, "", True)}
    assert repairs.repair_digests(turns.limit(0), turns.limit(0)).count() == 0
