"""Mixing sources to target weights, to the word.

Every source gets a share of the words by its weight.  Whole passes over a
source fill most of its target; the rest is a subset-sum problem over the
lengths of its documents.  Documents are counted by exact length, lengths are
taken in proportion first, and bounded-knapsack dynamic programming meets what
is then left of the budget.  A seeded hash picks the documents of each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dartboard.llm.tables import FEW_IDS, ROW_KEY, WORD, id_key, staged, text_key, with_row_key

#: Words of the budget that dynamic programming fits exactly.
KNAPSACK = 1 << 16
#: Parts that documents of one length are ranked in.
PARTS = 1024


def cycled_weight(weights: tuple[float, ...] = (1, 2, 3)) -> Column:
    """Weights that repeat over the sources in code-point order, null last."""
    at = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (at % len(weights) + 1).cast("int"))


def source_targets(totals: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """``totals`` (source, source_size) with ``target``, the words to take of each source.

    The targets add up to the words there are.  They follow the weights, but
    stop at ``most`` times the source's size; what is cut off is shared again
    by weight.  Sources are ordered by the level at which they are cut off:
    the highest level that any of them gives the sources from itself on is the
    words per weight that the sources not cut off get.  There is one row for
    each source, so one task can hold them.
    """
    level = Window.orderBy("full_at", "source")
    rest = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        totals.withColumn("weight", weight)
        .withColumn("full", F.lit(float(most)) * F.col("source_size"))
        .withColumn("full_at", F.col("full") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("per_weight", F.max(F.col("left") / F.sum("weight").over(rest)).over(everything))
        .withColumn("target", F.least("full", F.col("per_weight") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every document.

    ``docs`` has doc_id, source and text.  ``size`` is the text's number of
    words (null: 0), ``copies`` how often the mix takes the document (0 to
    ``most``), and ``taken`` the words it gives, repeats counted.  Null is a
    source of its own.  Documents without words are taken in
    proportion.  The same table and seed give the same mix, however the
    rows are dealt out.  Rows whose doc_id is null or repeats are documents of
    their own.  An empty table gives no rows.
    """
    return _counted(docs, weights, most, seed).drop("text_key")


def _counted(docs: DataFrame, weights: tuple[float, ...], most: int, seed: int) -> DataFrame:
    """What ``mix_sources`` returns, with each row's ``text_key``."""
    sizes = staged(docs.select("doc_id", text_key().alias("text_key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document_sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, cycled_weight(weights), most)
    targets = staged(targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))), "source_targets")
    rows = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select("doc_id", "text_key", "source_no", "size", "source_size", "target")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    rows = rows.withColumn("draw", draw).withColumn("part", F.pmod("draw", F.lit(PARTS)))

    counts = staged(rows.groupBy("source_no", "size", "part").agg(F.count("*").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target")), "length_counts")
    lengths = counts.groupBy("source_no", "size").agg(F.sum("n").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    chosen = lengths.groupBy("source_no").applyInPandas(_choose, "source_no int, size long, passes int, extra long")

    earlier = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = counts.join(chosen, ["source_no", "size"]).withColumn("due", F.col("extra") - F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    quotas = quotas.select("source_no", "size", "part", "passes", "due")
    place = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("draw", "doc_id"))
    copies = F.col("passes") + (F.col("place") <= F.col("due")).cast("int")
    return (
        rows.withColumn("place", place)
        .join(quotas, ["source_no", "size", "part"])
        .withColumn("copies", copies)
        .select("doc_id", "text_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _choose(lengths: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length one source gives beyond whole passes."""
    size, there = lengths["size"].to_numpy(), lengths["n"].to_numpy()
    whole, budget = int(lengths["source_size"].iloc[0]), round(float(lengths["target"].iloc[0]))
    passes = budget // whole if whole else 0
    extra = fit_budget(size, there, budget - passes * whole if whole else 0)
    return pd.DataFrame({"source_no": lengths["source_no"], "size": size, "passes": passes, "extra": extra})


def fit_budget(size: np.ndarray, there: np.ndarray, budget: int) -> np.ndarray:
    """Numbers of documents by length, ``there`` at most, whose sizes add up to ``budget``.

    Where no choice meets the budget, the sum is the closest one below it that
    the last step finds.
    """
    total = int((size * there).sum())
    if budget <= 0 or not total:
        return np.zeros(len(size), dtype=np.int64)
    taken = np.array([int(n) * budget // total for n in there], dtype=np.int64)
    left = budget - int((size * taken).sum())
    for i in np.argsort(-size, kind="stable"):
        if left <= KNAPSACK:
            break
        more = min(int(there[i] - taken[i]), (left - KNAPSACK) // int(size[i]) + 1 if size[i] else 0, left // max(int(size[i]), 1))
        taken[i] += more
        left -= more * int(size[i])
    return taken + _knapsack(size, there - taken, left)


def _knapsack(size: np.ndarray, there: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the choice with the largest sum up to ``budget``."""
    by = np.full(budget + 1, -1, dtype=np.int64)  # the part that first reached each sum
    by[0] = 0
    parts = [(0, 0)]
    for i in np.argsort(-size, kind="stable"):
        rest, n = min(int(there[i]), budget // int(size[i])) if size[i] else 0, 1
        while rest > 0 and by[budget] < 0:
            n = min(n, rest)
            step = n * int(size[i])
            new = np.flatnonzero((by[: budget + 1 - step] >= 0) & (by[step:] < 0)) + step
            by[new] = len(parts)
            parts.append((int(i), n))
            rest, n = rest - n, 2 * n
    chosen = np.zeros(len(size), dtype=np.int64)
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, n = parts[by[at]]
        chosen[i] += n
        at -= n * int(size[i])
    return chosen


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 42) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it.

    Rows that repeat both doc_id and text are all taken as often as the one taken most.
    """
    copies = _counted(docs, weights, most, seed).groupBy(id_key().alias("id_key"), "text_key").agg(F.max("copies").alias("copies"))
    copies = staged(copies.filter("copies > 0"), "copies").select(*ROW_KEY, F.expr("sequence(1, copies)").alias("each"))
    each = copies.select(*ROW_KEY, F.explode("each"))
    return with_row_key(docs).join(F.broadcast(each) if each.count() <= FEW_IDS else each, ROW_KEY).select("row.*")
