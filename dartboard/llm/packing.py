"""Packs tokenized documents into training sequences without padding.

A document longer than a sequence first fills whole sequences of its own.
What is left of every document is shorter than a sequence, so a histogram
over fewer lengths than a sequence has tokens describes the whole corpus.  All
combinations of up to three lengths that fill a sequence exactly are listed,
and non-negative least squares finds how often to use each one so that
together they match the histogram.  The counts are rounded to what is there.
Documents that no combination takes follow one another, longest first, and are
cut where a sequence ends.  The last of those sequences is split into powers of
two, which need no padding.

The plan depends on the histogram alone.  Each document finds its place in it
by its length and its rank among the documents of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dartboard.llm.bpe import ROWS, Tokenizer
from dartboard.llm.tables import FEW_IDS, staged

#: Steps of the least-squares solution.
STEPS = 100
#: Ids below this are planned sequences; a document's own ones lie above, by task.
OWN = 1 << 40


@dataclass
class Plan:
    """Where documents go by length and rank.

    ``slots`` has a row for each run of ranks that goes into the same place of
    consecutive sequences: length, first rank, first sequence, offset; ordered by length
    and rank.  ``used`` counts the ranks of each length that have a slot.  The
    others stand in a row, those of a length from ``follow`` on; that row starts in
    sequence ``first`` and is cut at full sequences up to ``full``, then at ``tail``.
    """

    slots: np.ndarray
    used: np.ndarray
    follow: np.ndarray
    first: int
    full: int
    tail: list[int]


def combinations(there: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths, the first maybe 0, that add up to ``window`` and are all in the histogram ``there``."""
    a = np.arange(window // 3 + 1)
    first = np.repeat(a, (window - a) // 2 - np.maximum(a, 1) + 1)
    starts = np.cumsum((window - a) // 2 - np.maximum(a, 1) + 1)
    second = np.arange(len(first)) - np.repeat(np.concatenate(([0], starts[:-1])), np.diff(starts, prepend=0)) + np.maximum(first, 1)
    rows = np.stack((first, second, window - first - second), axis=1)
    return rows[((there[rows] > 0) | (rows == 0)).all(axis=1)]


def repeat_counts(rows: np.ndarray, there: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination: the least squares of the lengths' counts, none negative.

    Each step scales every count by the ratio of what its lengths want to what they get,
    which lowers the squared error and keeps the sign.
    """
    weight = (rows > 0).astype(float)
    wanted = (there[rows] * weight).sum(axis=1)
    x = np.full(len(rows), there.sum() / max(3 * len(rows), 1))
    for _ in range(steps):
        got = np.bincount(rows.ravel(), weights=(x[:, None] * weight).ravel(), minlength=len(there))
        x *= wanted / (got[rows] * weight).sum(axis=1)
    return x


def plan_sequences(there: np.ndarray, window: int) -> Plan:
    """Places for ``there[length]`` documents of each length below ``window``."""
    left = there.tolist()
    left[0] = 0
    rows = combinations(there, window)
    x = repeat_counts(rows, there)
    slots, used, sequence = [], [0] * window, 0
    order = np.argsort(-x, kind="stable")
    # First whole counts, then whatever the stock still allows.
    for counts in (np.floor(x), np.full(len(x), np.inf)):
        for row, most in zip(rows[order].tolist(), counts[order].tolist()):
            lengths = [length for length in row if length]
            n = min(most, *(left[length] // lengths.count(length) for length in lengths))
            if n < 1:
                continue
            n, offset = int(n), 0
            for length in lengths:
                slots.append((length, used[length], sequence, offset))
                used[length] += n
                left[length] -= n
                offset += length
            sequence += n
    lengths = np.arange(window)
    tokens = np.array(left, dtype=np.int64) * lengths
    follow = tokens[::-1].cumsum()[::-1] - tokens
    total = int(tokens.sum())
    tail = [total - total % window]
    for bit in reversed(range(window.bit_length())):
        if total % window >> bit & 1:
            tail.append(tail[-1] + (1 << bit))
    slots = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    return Plan(slots, np.array(used, dtype=np.int64), follow, sequence, tail[0], tail)


def _tokenized(docs: DataFrame, tokenizer: Tokenizer, window: int, end: int) -> DataFrame:
    """``doc_id, part, rest, place, own, tokens, ids`` for every document.

    ``rest`` is what whole sequences leave of its tokens.  ``place`` counts the
    documents of that rest, and ``own`` the whole sequences, that its task met before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("part int, rest int, place long, own long, tokens long, ids binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        part, seen, own = TaskContext.get().partitionId(), [0] * window, 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = []
                for text in batch.iloc[at : at + ROWS]:
                    ids = np.append(shared.value.encode(text), end).astype("<u4")
                    whole, rest = divmod(len(ids), window)
                    rows.append((part, rest, seen[rest], own, len(ids), ids.tobytes()))
                    seen[rest] += 1
                    own += whole
                yield pd.DataFrame(rows, columns=["part", "rest", "place", "own", "tokens", "ids"])

    return staged(docs.select("doc_id", encoded("text").alias("made")).select("doc_id", "made.*"), "tokens")


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, window: int = 2048, end: int = 1) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for every piece of a document.

    ``docs`` has doc_id and text.  A document is its token ids followed by
    ``end``; null and empty texts are ``end`` alone.  ``ids`` are the piece's
    token ids as little-endian 32-bit numbers, ``start`` how many of the document
    come before it.  Each sequence is filled from offset 0 without gaps and has
    ``window`` tokens or a smaller power of two; ``window`` has to be one too.
    Sequence ids are unique but leave numbers out.  Rows whose doc_id is null or
    repeats are documents of their own.  An empty table gives no rows.
    """
    tokens = _tokenized(docs, tokenizer, window, end)
    counts = staged(tokens.groupBy("part", "rest").agg(F.count("*").alias("n")), "length_counts")
    there = np.zeros(window, dtype=np.int64)
    for row in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect():
        there[row["rest"]] = row["n"]
    plan = plan_sequences(there, window)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence long, offset long, follows long")
    def place(rest: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan, rest, rank = shared.value, rest.to_numpy(), rank.to_numpy()
        if not len(plan.slots):
            plan.slots = np.full((1, 4), -1, dtype=np.int64)
        slot = plan.slots[np.searchsorted(plan.slots[:, 0] * OWN + plan.slots[:, 1], rest * OWN + rank, side="right") - 1]
        planned = rank < plan.used[rest]
        follows = plan.follow[rest] + (rank - plan.used[rest]) * rest
        return pd.DataFrame({"sequence": np.where(planned, slot[:, 2] + rank - slot[:, 1], -1), "offset": slot[:, 3], "follows": follows})

    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "rest", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    few = counts.count() <= FEW_IDS
    placed = tokens.join(F.broadcast(earlier) if few else earlier, ["part", "rest"])
    placed = placed.withColumn("at", place(F.col("rest").cast("long"), F.col("earlier") + F.col("place")))
    cut = F.transform(_pieces(plan, window), lambda p: p.withField("ids", F.substring("ids", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))))
    pieces = placed.select("doc_id", F.col("tokens").alias("doc_tokens"), F.explode(cut).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def _pieces(plan: Plan, window: int) -> Column:
    """The pieces of a document: ``start, length, sequence_id, offset`` each."""
    size, rest, follows = F.lit(window).cast("long"), F.col("rest").cast("long"), F.col("at.follows")

    def piece(start, length, sequence, offset):
        values = {"start": start, "length": length, "sequence_id": sequence, "offset": offset}
        return F.struct(*(value.cast("long").alias(name) for name, value in values.items()))

    whole = F.col("tokens") - rest
    own = F.filter(F.sequence(F.lit(0).cast("long"), whole, size), lambda start: start < whole)
    first = (F.col("part") + 1) * F.lit(OWN) + F.col("own")
    own = F.transform(own, lambda start: piece(start, size, first + start / size, F.lit(0)))
    planned = F.array(piece(whole, rest, F.col("at.sequence"), F.col("at.offset")))

    # Other documents stand in a row, which is cut at the ends of sequences.
    tail = F.array(*(F.lit(at).cast("long") for at in plan.tail))
    full = F.array(follows - follows % size + size)
    ends = F.concat(F.filter(full, lambda at: at <= plan.full), tail)
    starts = F.array_sort(F.array_distinct(F.concat(F.array(follows), F.filter(ends, lambda at: (at > follows) & (at < follows + rest)))))

    def row_piece(start, i):
        end = F.coalesce(F.get(starts, i + 1), follows + rest)
        passed = F.filter(tail, lambda at: at <= start)
        sequence = plan.first + F.when(start < plan.full, F.floor(start / size)).otherwise(plan.full // window + F.size(passed) - 1)
        offset = F.when(start < plan.full, start % size).otherwise(start - F.array_max(passed))
        return piece(whole + start - follows, end - start, sequence, offset)

    rested = F.when(F.col("at.sequence") >= 0, planned).otherwise(F.transform(starts, row_piece))
    return F.when(rest == 0, own).otherwise(F.concat(own, rested))
