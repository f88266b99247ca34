"""Exact search for the highest inner products, with two cover trees.

Queries and data are indexed alike: a tree's node has a centre and a radius
that covers all its vectors.  The centres and radii of two nodes bound every
inner product between them.  A pair of nodes is left out when that bound is
below the worst k-th score that the query node's members have so far.

The data are dealt into blocks of nearby vectors and the queries into parts.
A query brings the k-th score that it reaches on a small sample.  The radius of
a block bounds its scores, so a query is only sent to blocks that can reach
that score, and a block only meets the parts that have such queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from dartboard.llm.tables import staged

#: Vectors of the sample, whose scores only start the search.
SAMPLE = 2_048
#: Centres that blocks form around, and vectors in a block of data and of queries, at most on average.
CENTRES, DATA_BLOCK, QUERY_BLOCK = 32, 1 << 16, 1 << 14
#: Vectors in a leaf, and children of a node at most.
LEAF, FAN_OUT = 256, 8


@dataclass
class Node:
    """``rows`` are places in the tree's matrix; only leaves have no ``children``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """Nodes whose children lie apart from one another and cover it with smaller radii."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(centre, float(away.max()) * (1 + 1e-9), rows, [])
    if len(rows) <= leaf or not node.radius:
        return node
    # Each new centre is the vector farthest from those before it.
    nearest = np.full(len(rows), np.inf)
    label = np.zeros(len(rows), dtype=np.int64)
    at = int(away.argmax())
    for i in range(FAN_OUT):
        distance = np.sqrt(((own - own[at]) ** 2).sum(axis=1))
        label[distance < nearest] = i
        nearest = np.minimum(nearest, distance)
        at = int(nearest.argmax())
        if nearest[at] <= node.radius / 2:
            break
    node.children = [cover_tree(vectors, rows[label == i], leaf) for i in np.unique(label)]
    return node


class Best:
    """The k highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.score = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.floor = floor

    def worst(self, rows: np.ndarray) -> float:
        return float(np.maximum(self.score[rows, -1], self.floor[rows]).min())

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.score.shape[1]
        scores = np.hstack((self.score[rows], score))
        names = np.hstack((self.ids[rows], np.broadcast_to(ids, score.shape)))
        order = np.lexsort((names, -scores), axis=1)[:, :k]
        self.score[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(names, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The ``k`` best of ``data`` for each query; none that are below its ``floor`` are promised."""
    best = Best(len(queries), k, floor)
    pairs = [(cover_tree(queries, leaf=32), cover_tree(data))]
    while pairs:
        q, d = pairs.pop()
        if _bound(q, d) < best.worst(q.rows):
            continue
        if not q.children and not d.children:
            scores = queries[q.rows] @ data[d.rows].T
            scores[query_ids[q.rows][:, None] == ids[d.rows]] = -np.inf
            near = scores.max(axis=1) >= np.maximum(best.score[q.rows, -1], floor[q.rows])
            if near.any():
                best.add(q.rows[near], scores[near], ids[d.rows])
            continue
        # The larger node is opened; the most promising pair comes off the stack first.
        opened = [(q, c) for c in d.children] if d.children and (not q.children or d.radius >= q.radius) else [(c, d) for c in q.children]
        pairs += sorted(opened, key=lambda pair: _bound(*pair))
    return best


def _bound(q: Node, d: Node) -> float:
    """No inner product between members is higher."""
    sizes = float(np.linalg.norm(q.centre)), float(np.linalg.norm(d.centre))
    top = float(q.centre @ d.centre) + q.radius * sizes[1] + d.radius * sizes[0] + q.radius * d.radius
    return top + 1e-9 * (1 + abs(top) + sizes[0] * sizes[1])


def top_inner_products(data: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    Both tables have vec_id and vector, an array of whole numbers as doubles,
    all of one length; products must stay below 2^53.  A query's own vec_id is
    no candidate.  Ties go to the smaller vec_id; with fewer than ``k``
    candidates all are returned.  Rows that repeat a vec_id are candidates of
    their own.  No data or no queries give no rows.
    """
    spark = data.sparkSession
    count = data.count()
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = spark.sparkContext.broadcast((np.stack(sample["vector"]), sample["vec_id"].to_numpy()))

    @F.pandas_udf("double")
    def first_floor(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        there, names = known.value
        floors = []
        for name, vector in zip(ids, vectors):
            scores = np.sort((there @ vector)[names != name])
            floors.append(scores[-k] if len(scores) >= k else -np.inf)
        return pd.Series(floors, dtype="float64")

    @F.pandas_udf("centre int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        centres, rows = known.value[0][:CENTRES], np.stack(vectors)
        centre = (-2 * rows @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1).astype(np.int32)
        return pd.DataFrame({"centre": centre, "away": np.sqrt(((rows - centres[centre]) ** 2).sum(axis=1))})

    # Blocks are runs of centres; a crowded centre is spread over several blocks.
    def dealt_by(vec_id, spread):
        return (F.col("near.centre") * spread + F.pmod(F.xxhash64(vec_id), F.lit(spread))).cast("int")

    spread = max(1, -(-count // DATA_BLOCK))
    dealt = data.select("vec_id", "vector", nearest("vector").alias("near")).withColumn("block", dealt_by("vec_id", spread))
    radii = dealt.groupBy("block").agg(F.max("near.away").alias("radius")).collect()
    reach = spark.sparkContext.broadcast((np.array([r["block"] for r in radii]), np.array([r["radius"] for r in radii])))

    @F.pandas_udf(ArrayType(IntegerType()))
    def reachable(queries: pd.Series, floors: pd.Series) -> pd.Series:
        blocks, radius = reach.value
        rows, centres = np.stack(queries), known.value[0][blocks // spread]
        top = rows @ centres.T + np.linalg.norm(rows, axis=1)[:, None] * radius
        return pd.Series([blocks[row] for row in top + 1e-9 * (1 + np.abs(top)) >= floors.to_numpy()[:, None]], dtype=object)

    # Parts follow the same centres, so that their queries need the same blocks.
    parts = -(-queries.count() // QUERY_BLOCK)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), first_floor("vec_id", "vector").alias("floor"), nearest("vector").alias("near"))
    part = dealt_by("query_id", -(-parts // CENTRES)) if parts > 1 else F.lit(0)
    asked = staged(asked.select("query_id", "query", "floor", part.alias("part"), F.explode(reachable("query", "floor")).alias("block")), "queries")
    meetings = staged(asked.select("block", "part").distinct(), "block_meetings")
    left = dealt.select("vec_id", "vector", "block").join(meetings, "block").groupBy("block", "part")
    right = asked.groupBy("block", "part")

    def meet(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, names = data["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        best = search(np.stack(asked["query"]), names, asked["floor"].to_numpy(), np.stack(data["vector"]), ids, k)
        found = np.isfinite(best.score) & (best.score >= best.floor[:, None])
        return pd.DataFrame({"query_id": np.repeat(names, found.sum(axis=1)), "vec_id": best.ids[found], "score": best.score[found].astype(np.int64)})

    met = left.cogroup(right).applyInPandas(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 1024, keep=()) -> DataFrame:
    """``vec_id, vector`` and what else to ``keep``: floor(``scale`` * x) of each component.

    Vectors that are null or hold null, NaN or infinity are left out, and so are rows without vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.filter(finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"), *keep)
