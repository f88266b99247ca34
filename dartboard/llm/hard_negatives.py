"""Hard negatives: rows of another label that score nearly as high as a positive.

Candidates are written as Parquet blocks of one label each, ordered along a
Hilbert curve so that a block holds vectors near one another.  Beside its
vectors each block keeps its zone map: the lowest and highest value of every
dimension.  Interval arithmetic turns an anchor and a zone map into bounds of
all inner products between them, so that an anchor only reads the blocks in which
its windows of scores can have a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dartboard.llm.tables import staged

#: Vectors of a block, anchors that travel together, anchors scored at a time.
BLOCK, CHUNK, STEP = 1 << 14, 1 << 13, 256
#: Zone maps that are tested at a time.
ZONES = 1 << 14
#: Rows whose scores only raise the lower ends of the windows, and whose spread lays out the curve.
SAMPLE = 2_048
#: Dimensions that the curve runs through, those that vary most, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7

PACKED = "block long, label int, ids binary, vectors binary, low binary, high binary"
ASKED = "chunk long, names binary, labels binary, anchors binary, floors binary, ceilings binary"


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells``, whole numbers below ``2 ** bits``, on the Hilbert curve through them."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in x:
            # The curve is turned over in one half of each cube and has two axes swapped in the other.
            turned = axis >> bit & 1 == 1
            change = np.where(turned, low, (x[0] ^ axis) & low)
            axis ^= np.where(turned, 0, change)
            x[0] ^= change
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    odd = np.zeros_like(x[0])
    for bit in range(1, bits):
        odd ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x ^ odd:
            key = key << 1 | axis >> bit & 1
    return key


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that each anchor can have with any vector of each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best_in_window(scores: np.ndarray, ids: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores from ``floor`` to ``ceiling``, ties to the smaller id."""
    rows, columns = np.nonzero((scores >= floor[:, None]) & (scores <= ceiling[:, None]))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], columns[first]


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed).reshape(rows, -1)


class Blocks:
    """Candidate rows (vec_id, label, vector) as blocks along the curve."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
        if len(self.sample):
            self.blocks = staged(self._packed(rows), "candidate_blocks")

    def _packed(self, rows: DataFrame) -> DataFrame:
        there = np.stack(self.sample["vector"])
        axes = np.argsort(-there.std(axis=0), kind="stable")[:CURVE_DIMENSIONS]
        low, high = there[:, axes].min(axis=0), there[:, axes].max(axis=0)

        @F.pandas_udf("long")
        def key(vectors: pd.Series) -> pd.Series:
            own = np.clip((np.stack(vectors)[:, axes] - low) / np.maximum(high - low, 1), 0, 1)
            return pd.Series(hilbert_key((own * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS))

        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            waiting = None
            for frame in frames:
                waiting = frame if waiting is None else pd.concat((waiting, frame))
                groups = [group for _, group in waiting.groupby("label", sort=False)]
                # The last label may go on in the next frame.
                while len(groups) > 1 or len(groups[0]) >= BLOCK:
                    yield block(groups[0].iloc[:BLOCK])
                    groups[0] = groups[0].iloc[BLOCK:]
                    if not len(groups[0]) and len(groups) > 1:
                        groups.pop(0)
                waiting = groups[0]
            if waiting is not None and len(waiting):
                yield block(waiting)

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            vectors = np.stack(rows["vector"])
            parts = (rows["vec_id"].to_numpy(), vectors, vectors.min(axis=0), vectors.max(axis=0))
            return pd.DataFrame([(0, rows["label"].iloc[0], *(part.tobytes() for part in parts))], columns=["block", "label", "ids", "vectors", "low", "high"])

        ordered = rows.select("vec_id", "label", "vector", key("vector").alias("key")).repartitionByRange("label", "key", "vec_id")
        packed = ordered.sortWithinPartitions("label", "key", "vec_id").select("vec_id", "label", "vector").mapInPandas(pack, PACKED)
        return packed.withColumn("block", F.monotonically_increasing_id())

    def best(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """``anchor_id, window, rank, vec_id, score``: the ``k`` highest scores in each of an anchor's windows.

        ``asked`` has anchor_id, label, vector and arrays ``floors`` and
        ``ceilings``, the ends of the windows.  Candidates have the anchor's
        label if ``same`` is true and another one if not.
        """
        chunks = staged(self._chunks(asked, same, k), "anchors")
        reads = None
        count = self.blocks.count()
        for page in range(-(-count // ZONES)):
            part = self._reads(chunks, same, page, -(-count // ZONES))
            reads = part if reads is None else reads.unionByName(part)
        reads = staged(reads, "block_reads").join(self.blocks.drop("low", "high"), "block").join(chunks.drop("labels"), "chunk")

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for read in frame.itertuples(index=False):
                    ids, names = np.frombuffer(read.ids, dtype=np.int64), np.frombuffer(read.names, dtype=np.int64)
                    data, own = _matrix(read.vectors, len(ids)), _matrix(read.anchors, len(names))
                    floors, ceilings = _matrix(read.floors, len(names)), _matrix(read.ceilings, len(names))
                    wanted = np.frombuffer(read.rows, dtype=np.int64)
                    for at in range(0, len(wanted), STEP):
                        some = wanted[at : at + STEP]
                        scores = own[some] @ data.T
                        scores[names[some][:, None] == ids] = np.nan
                        for window in range(floors.shape[1]):
                            r, c = best_in_window(scores, ids, floors[some, window], ceilings[some, window], k)
                            yield pd.DataFrame({"anchor_id": names[some][r], "window": window, "vec_id": ids[c], "score": scores[r, c].astype(np.int64)})

        asked_for = reads.select("ids", "vectors", "names", "anchors", "floors", "ceilings", "rows")
        found = asked_for.mapInPandas(score, "anchor_id long, window int, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    def _chunks(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """Anchors packed many to a row, each window raised to the ``k``-th score that the sample has in it."""
        known = self.spark.sparkContext.broadcast((np.stack(self.sample["vector"]), self.sample["vec_id"].to_numpy(), self.sample["label"].to_numpy()))

        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            there, ids, labels = known.value
            for frame in frames:
                for at in range(0, len(frame), CHUNK):
                    rows = frame.iloc[at : at + CHUNK]
                    own, names, own_labels = np.stack(rows["vector"]), rows["anchor_id"].to_numpy(), rows["label"].to_numpy()
                    floors, ceilings = np.stack(rows["floors"]).copy(), np.stack(rows["ceilings"])
                    for i in range(len(rows)):
                        scores = (there @ own[i])[(ids != names[i]) & ((labels == own_labels[i]) == same)]
                        for j in range(floors.shape[1]):
                            inside = np.sort(scores[(scores >= floors[i, j]) & (scores <= ceilings[i, j])])
                            floors[i, j] = inside[-k] if len(inside) >= k else floors[i, j]
                    parts = (names, own_labels.astype(np.int64), own, floors, ceilings)
                    yield pd.DataFrame([(0, *(part.tobytes() for part in parts))], columns=["chunk", "names", "labels", "anchors", "floors", "ceilings"])

        packed = asked.select("anchor_id", "label", "vector", "floors", "ceilings").repartitionByRange("label", "anchor_id").sortWithinPartitions("label", "anchor_id")
        return packed.mapInPandas(pack, ASKED).withColumn("chunk", F.monotonically_increasing_id())

    def _reads(self, chunks: DataFrame, same: bool, page: int, pages: int) -> DataFrame:
        """``chunk, block, rows``: which of a chunk's anchors have to read which blocks."""
        zones = self.blocks.filter(F.pmod(F.xxhash64("block"), F.lit(pages)) == page).select("block", "label", "low", "high").toPandas()
        if not len(zones):
            return chunks.select("chunk", F.lit(0).cast("long").alias("block"), F.col("names").alias("rows")).limit(0)
        ends = [np.stack([np.frombuffer(end) for end in zones[name]]) for name in ("low", "high")]
        known = self.spark.sparkContext.broadcast((zones["block"].tolist(), zones["label"].to_numpy(), *ends))

        def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            blocks, labels, low, high = known.value
            for frame in frames:
                for chunk in frame.itertuples(index=False):
                    own_labels = np.frombuffer(chunk.labels, dtype=np.int64)
                    own, floors, ceilings = (_matrix(part, len(own_labels)) for part in (chunk.anchors, chunk.floors, chunk.ceilings))
                    lowest, highest = score_bounds(own, low, high)
                    reach = np.zeros(lowest.shape, dtype=bool)
                    for floor, ceiling in zip(floors.T, ceilings.T):
                        reach |= (highest >= floor[:, None]) & (lowest <= ceiling[:, None])
                    reach &= (own_labels[:, None] == labels) == same
                    rows = [(chunk.chunk, block, np.flatnonzero(wanted).tobytes()) for block, wanted in zip(blocks, reach.T) if wanted.any()]
                    yield pd.DataFrame(rows, columns=["chunk", "block", "rows"])

        return chunks.select("chunk", "labels", "anchors", "floors", "ceilings").mapInPandas(choose, "chunk long, block long, rows binary")


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have vec_id, label and vector, an array of whole numbers as
    doubles, all of one length; inner products have to stay below 2^53.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    inner products.  For each one, the ``negatives`` highest rows of other labels count
    whose score is from ``window[0]`` to ``window[1]`` percent of the positive's.
    Ties go to the smaller vec_id; where there are fewer, all are returned.
    Rows without vec_id, label or vector take no part.  A repeated vec_id is asked
    for once, but each of its rows is a candidate.  No rows or no anchors give no rows.
    """
    rows, anchors = (table.select("vec_id", "label", "vector").dropna() for table in (rows, anchors))
    blocks = Blocks(rows)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not len(blocks.sample) or anchors.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    anchors = anchors.dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "anchor_id")
    lowest, highest = (F.array(F.lit(float(end))) for end in ("-inf", "inf"))
    found = staged(blocks.best(anchors.withColumns({"floors": lowest, "ceilings": highest}), True, positives), "positives")

    # Each positive opens a window; whole scores keep its ends exact.
    low, high = (F.lit(end).cast("long") * F.col("score") for end in window)
    ends = F.struct("rank", F.ceil(low / 100).cast("double").alias("floor"), F.floor(high / 100).cast("double").alias("ceiling"))
    windows = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(ends)).alias("ends"))

    def end(name, missing):
        # An anchor with fewer positives gets windows that hold nothing.
        return F.array(*(F.coalesce(F.get(f"ends.{name}", F.lit(i)), F.lit(float(missing))) for i in range(positives)))

    asked = anchors.join(windows, "anchor_id").withColumns({"floors": end("floor", "inf"), "ceilings": end("ceiling", "-inf")})
    mined = blocks.best(asked, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    named = found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(named, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
