"""Repairs the order of turns in chat conversations at the lowest cost.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in pairs.  Turns can be kept, given another role, deleted
or inserted.  The choices for one conversation form a lattice: a node is a
number of turns read and the role written last, an arc is an edit with its
whole-number cost.  The auction algorithm finds the cheapest way through it.
Every node has a price.  A path grows from its start along arcs whose cost
equals the drop in price; where none leaves its end, that node's price rises
and the path steps back.  At the end the arcs that match the prices hold all
cheapest paths, and the one whose letters come first is traced.

Long conversations are solved in windows, from the last to the first.  Texts
are never gathered: a conversation comes together as two letters a turn.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dartboard.llm.tables import staged

#: Costs of the edits; a kept or reroled turn that breaks off costs one more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns of a window, and turns whose letters travel as one string.
WINDOW, BLOCK = 8, 256
#: ASCII white space.
SPACE = " \t\n\x0b\x0c\r"

# By the initial of the role written last: which turns may follow, and the role that an edit gives the next turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWS)
# Roles that may stand beside one another.
LEGAL = {"su", "ua", "au"}
# What is inserted after the last turn, and so the cost of ending there.
ENDINGS = {"": "", "s": "ua", "u": "a", "a": ""}
END_COSTS = tuple(INSERT * len(ENDINGS[state]) for state in STATES)


def _arcs(codes: str, exits: tuple[int, ...]) -> list[list[tuple[str, int, int]]]:
    """``letter, cost, next node`` of the arcs that leave each node, by letter.

    A code is the initial of a turn's role, a capital if the text breaks off,
    or ``-`` for a turn that has to go.  The last node is the window's end.
    """
    arcs = []
    for at, code in enumerate(codes):
        for state in STATES:
            made = STATES.index(MADE[state])
            here = [("D", DELETE, 4 * at + 4 + STATES.index(state)), ("I", INSERT, 4 * at + made)]
            if code != "-":
                extra = TRUNCATED * code.isupper()
                if code.lower() in FOLLOWS[state]:
                    here.append(("K", extra, 4 * at + 4 + STATES.index(code.lower())))
                here.append(("R", REROLE + extra, 4 * at + 4 + made))
            arcs.append(here)
    return arcs + [[("", cost, 4 * len(codes) + 4)] for cost in exits]


def _auction(arcs: list[list[tuple[str, int, int]]], prices: list[int], start: int) -> int:
    """The lowest cost from ``start`` to the last node; ``prices`` end up with all its cheapest paths tight."""
    path = [start]
    while path[-1] != len(arcs):
        node = path[-1]
        price, to = min((cost + prices[to], to) for _, cost, to in arcs[node])
        if prices[node] < price:
            prices[node] = price
            if len(path) > 1:
                path.pop()
        else:
            path.append(to)
    return prices[start]


def _trace(arcs: list[list[tuple[str, int, int]]], prices: list[int], start: int) -> list[tuple[str, int]]:
    """``letter, node before it`` along the tight path whose letters come first.

    A tight arc may lead to a node whose price is still too low; no tight
    path goes on from there, so the trace backs out and shuns it.
    """
    dead, path, letters = set(), [start], []
    while path[-1] != len(arcs):
        node = path[-1]
        tight = [(letter, to) for letter, cost, to in arcs[node] if prices[node] == cost + prices[to] and to not in dead]
        if tight:
            letters.append((tight[0][0], node))
            path.append(tight[0][1])
        else:
            dead.add(path.pop())
            letters.pop()
    return letters


@lru_cache(maxsize=1 << 16)
def _entry_costs(codes: str, exits: tuple[int, ...]) -> tuple[int, ...]:
    """The lowest cost from each state before the window, given that of each state behind it."""
    arcs = _arcs(codes, exits)
    prices = [0] * (len(arcs) + 1)
    return tuple(_auction(arcs, prices, state) for state in range(len(STATES)))


@lru_cache(maxsize=1 << 16)
def _window(codes: str, exits: tuple[int, ...], start: int) -> tuple[int, str, tuple[str, ...], int]:
    """Cost, letters, each turn's outcome (see ``repair``) and the state behind the window."""
    arcs = _arcs(codes, exits)
    prices = [0] * (len(arcs) + 1)
    cost = _auction(arcs, prices, start)
    audit, outcomes, inserted, state = "", [], "", start
    for letter, node in _trace(arcs, prices, start):
        audit, state = audit + letter, node % 4
        if letter == "I":
            inserted += MADE[STATES[state]]
        elif letter:
            role = {"D": "", "K": codes[node // 4].lower(), "R": MADE[STATES[state]]}[letter]
            outcomes.append(inserted + role)
            inserted = ""
    return cost, audit, tuple(outcomes), state


def repair(codes: str) -> tuple[int, str, list[str]]:
    """The lowest cost of a conversation, its edits' letters and the outcome of every turn.

    An outcome holds the initials of the roles inserted before the turn and
    that of its own new role; it is empty for a deleted turn.  Roles inserted after
    the last turn follow its outcome behind a ``+``.
    """
    windows = [codes[at : at + WINDOW] for at in range(0, len(codes), WINDOW)]
    exits, spent = [END_COSTS], 0
    for window in reversed(windows[1:]):
        costs = _entry_costs(window, exits[-1])
        # Costs count from the cheapest state, so that windows alike are solved once.
        spent += min(costs)
        exits.append(tuple(cost - min(costs) for cost in costs))
    audit, outcomes, state = "", [], 0
    for i, window in enumerate(windows):
        cost, letters, made, state = _window(window, exits[-1 - i], state)
        spent += cost if i == 0 else 0
        audit += letters
        outcomes += made
    ending = ENDINGS[STATES[state]]
    if ending:
        outcomes[-1] += "+" + ending
    return spent, audit + "I" * len(ending), outcomes


def judged_turns(conversations: DataFrame) -> DataFrame:
    """The turns in order with their first fault: ``conv_id, position, turn, role, text, fault``.

    ``position`` grows along each conversation: by turn (null first), then
    role and text.  ``fault`` is ``blank``, ``duplicate`` (an earlier turn has
    the same role and text), ``truncated`` (the text doesn't end with ``.``,
    ``!`` or ``?``) or null.  Null roles and texts count as empty, a null
    conv_id is a conversation of its own.  Other columns are left out.
    """
    # Turns are ordered over ranges, so a long conversation is spread over several tasks.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32)]
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.select(F.monotonically_increasing_id().alias("position"), "*", last.alias("last"), F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("key"))
    rows = staged(rows, "turns")
    first = rows.filter("last <> ''").groupBy("conv_id", "key").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return staged(rows.join(first, "position", "left").select("conv_id", "position", "turn", "role", "text", fault.alias("fault")), "judged_turns")


def _initial() -> Column:
    """The role's first letter; ``x`` for roles that no sound conversation has."""
    initial = F.left("role", F.lit(1))
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("x")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """A row for each conversation of ``judged_turns``.

    ``gaps`` counts the numbers missing between its lowest and highest turn,
    ``blank``, ``duplicate`` and ``truncated`` its faults, ``illegal`` the
    neighbouring turns whose roles can't follow one another.  ``cost`` is that of
    the cheapest repair and ``audit`` its edits: K(eep), R(erole), D(elete),
    I(nsert); of equally cheap ones the first in ASCII order.  ``outcomes`` has
    an entry for each turn (see ``repair``), in blocks.  No turns give no rows.
    """
    faults = ["blank", "duplicate", "truncated"]
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(_initial())).otherwise(_initial())
    letters = F.array_sort(F.collect_list(F.struct("position", code.alias("code"), _initial().alias("initial"))))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in faults]
    blocks = turns.groupBy("conv_id", _block().alias("block")).agg(letters.alias("letters"), *counts)
    part = F.struct("block", *(F.array_join(f"letters.{c}", "").alias(c) for c in ("code", "initial")))
    found = blocks.select("conv_id", *faults, part.alias("part")).groupBy("conv_id")
    found = found.agg(*(F.sum(fault).alias(fault) for fault in faults), F.array_sort(F.collect_list("part")).alias("parts"))

    @F.pandas_udf("illegal long, cost long, audit string, outcomes array<array<string>>")
    def solved(codes: pd.Series, initials: pd.Series) -> pd.DataFrame:
        rows = []
        for parts, initial in zip(codes, map("".join, initials)):
            cost, audit, outcomes = repair("".join(parts))
            each = iter(outcomes)
            illegal = sum(pair not in LEGAL for pair in map("".join, zip(initial, initial[1:])))
            rows.append((illegal, cost, audit, [[next(each) for _ in part] for part in parts]))
        return pd.DataFrame(rows, columns=["illegal", "cost", "audit", "outcomes"])

    # Distinct numbers are found first, so that none of a conversation's turns have to meet.
    numbers = turns.filter("turn is not null").select(F.col("conv_id").alias("of"), "turn").distinct()
    gaps = numbers.groupBy("of").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    found = found.withColumn("made", solved("parts.code", "parts.initial")).join(gaps, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    blocks = F.arrays_zip(F.col("parts.block").alias("block"), F.col("made.outcomes").alias("outcomes"))
    found = found.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *faults, "made.illegal", "made.cost", "made.audit", blocks.alias("outcomes"))
    return staged(found, "repairs")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, step, role, text``, in the order of position and step.

    Inserted turns have the position of the turn they stand beside and an empty text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("position"))
    rows = turns.withColumn("block", _block()).withColumn("place", place)
    plans = repairs.select(F.col("conv_id").alias("of"), F.explode("outcomes").alias("plan")).select("of", F.col("plan.block").alias("of_block"), "plan.outcomes")
    rows = rows.join(plans, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    outcome = F.split(F.element_at("outcomes", F.col("place")), "\\+")
    rows = rows.select("conv_id", "position", "role", "text", outcome[0].alias("own"), F.coalesce(F.get(outcome, F.lit(1)), F.lit("")).alias("after"))

    def inserted(initials):
        letters = F.filter(F.split(initials, ""), lambda letter: letter != "")
        return F.transform(letters, lambda letter: F.struct(_role(letter).alias("role"), F.lit("").alias("text")))

    new = F.right("own", F.lit(1))
    kept = F.struct(F.when(F.left("role", F.lit(1)) == new, F.col("role")).otherwise(_role(new)).alias("role"), "text")
    own = F.when(F.col("own") == "", F.array().cast("array<struct<role:string,text:string>>")).otherwise(F.array(kept))
    before = F.left("own", F.greatest(F.length("own") - 1, F.lit(0)))
    steps = F.concat(inserted(before), own, inserted(F.col("after")))
    return rows.select("conv_id", "position", F.posexplode(steps).alias("step", "made")).select("conv_id", "position", "step", "made.*")


def _role(initial: Column) -> Column:
    return F.when(initial == "u", "user").otherwise("assistant")


def _block() -> Column:
    return F.floor(F.col("position") / F.lit(BLOCK))
