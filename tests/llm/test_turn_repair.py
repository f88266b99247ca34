"""Conversation repair against a search of all edits."""

from __future__ import annotations

import heapq
import random

import pytest

from dartboard.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, extra int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(codes: str) -> tuple[int, str]:
    """The lowest cost and, of its edits, the first in ASCII order, by Dijkstra's algorithm."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heapq.heappush(heap, (cost + 2, edits + "I", at, NEXT[last]))
        if at == len(codes):
            continue
        code, late = codes[at], int(codes[at].isupper())
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
        if code != "-":
            heapq.heappush(heap, (cost + 2 + late, edits + "R", at + 1, NEXT[last]))
            if code.lower() == NEXT[last] or (last, code.lower()) == ("", "s"):
                heapq.heappush(heap, (cost + late, edits + "K", at + 1, code.lower()))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 7, 8, 9, 30, 100])
def test_cheapest_edits(length):
    rng = random.Random(length)
    for _ in range(100):
        codes = "".join(rng.choice("suaxSUAX-uaua") for _ in range(length))
        cost, edits, outcomes = turn_repair.repair(codes)
        assert (cost, edits) == cheapest(codes)
        assert len(outcomes) == length
        roles = "".join(outcomes).replace("+", "")
        assert roles == "" or (roles.removeprefix("s") == "ua" * (len(roles) // 2) and len(roles) > 1)


def test_repaired_turns(spark):
    # The turns are made up for this test.
    rows = [
        (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hi there.", 1), (1, 1, "user", "Hi there.", 1), (1, 4, "assistant", "Hello", 1),
        (2, None, None, None, 1), (2, 0, "assistant", "Yes.", 1), (2, 3, "user", " \n", 1),
        (None, 0, "user", "Alone!", 1),
        (9007199254740993, 0, "user", "One?", 1), (9007199254740993, 1, "tool", "Two.", 1),
    ]
    turns = turn_repair.judged_turns(spark.createDataFrame(rows, SCHEMA))
    plans = turn_repair.plan_repairs(turns)
    got = {r["conv_id"]: tuple(r[1:8]) for r in plans.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (2, 2, 0, 0, 1, 8, "DIKD"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        9007199254740993: (0, 0, 0, 0, 1, 2, "KR"),
    }
    made = turn_repair.repaired_turns(turns, plans).orderBy("conv_id", "position", "step").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in made] == [
        (None, "user", "Alone!"), (None, "assistant", ""),
        (1, "system", "Be brief."), (1, "user", "Hi there."), (1, "assistant", "Hello"),
        (2, "user", ""), (2, "assistant", "Yes."),
        (9007199254740993, "user", "One?"), (9007199254740993, "assistant", "Two."),
    ]


def test_long_conversation_and_no_turns(spark):
    rows = [(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 0) for i in range(1000)]
    turns = turn_repair.judged_turns(spark.createDataFrame(rows, SCHEMA))
    plans = turn_repair.plan_repairs(turns)
    assert plans.first()["audit"] == "K" * 1000
    assert turn_repair.repaired_turns(turns, plans).count() == 1000
    empty = turn_repair.judged_turns(spark.createDataFrame([], SCHEMA))
    plans = turn_repair.plan_repairs(empty)
    assert plans.count() == 0 and turn_repair.repaired_turns(empty, plans).count() == 0
