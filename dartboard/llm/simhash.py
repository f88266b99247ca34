"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has 64 bits, each set when more than half of the
hashes of its word shingles have it set.  Documents whose fingerprints differ
in few bits are linked, and links make groups.

Links are found exactly.  Equal fingerprints are one node.  The bits are cut
into more blocks than bits may differ, so two linked fingerprints agree on a
known number of whole blocks; every choice of that many blocks gives a key,
and only fingerprints with a common key meet.  There they are compared through
a pivot distance table: the Hamming distances of every fingerprint to a few
reference fingerprints, worked out once.  By the triangle inequality two
fingerprints within ``max_bits`` differ by no more than that in each column,
so most pairs end there, and the survivors are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dartboard.llm.components import connected_components
from dartboard.llm.tables import id_key, one_of_each_group, staged, text_key

#: Reference fingerprints, one for each column of the distance table: the
#: XXH64 hashes of the numbers 0 to 7, as signed integers.
PIVOTS = [int(np.uint64(xxhash.xxh64_intdigest(str(i))).astype(np.int64)) for i in range(8)]

#: Fingerprints that may share a key by chance, on average.
CHANCE = 8
#: Groups up to this size are compared at fixed offsets, larger ones by search.
SMALL = 16
#: Shingles hashed at a time, so that long texts need little memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of ``text`` as an unsigned integer; 0 when it has no words.

    A-Z are lower-cased.  Texts of fewer than ``width`` words are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - width + 1)
    starts, ends = starts[:last].tolist(), ends[min(width, len(words)) - 1 :].tolist()
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, last, CHUNK):
        part = [digest(joined[s:e], 42) for s, e in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 4, text: str = "text", name: str = "simhash") -> DataFrame:
    """``docs`` with the column ``name``: the fingerprint as a signed long."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, simhash, component_id`` for every document.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links lead
    to, the document's own included.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Rows that repeat a doc_id
    are each returned, with the group of their own text.  A null doc_id is
    never the smallest unless its group has no other.  An empty table gives
    no rows.
    """
    return _grouped(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), width, max_bits).select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, the one with the smallest doc_id."""
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return one_of_each_group(docs, _grouped(docs.select("doc_id", "text"), width, max_bits).select(id_key().alias("id_key"), "text_key", "group", kept.alias("kept")))


def _grouped(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """``doc_id, text_key, simhash, group, component_id``; ``group`` is the smallest fingerprint that links lead to."""
    rows = fingerprints(docs.withColumn("text_key", text_key()), width)
    rows = staged(rows.select("doc_id", "text_key", "simhash"), "fingerprints")
    nodes = staged(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprint_nodes")
    found = connected_components(links(nodes.select("simhash", F.col("simhash").alias("node")), max_bits))
    nodes = nodes.join(found, nodes.simhash == found.node, "left").select("simhash", "first_id", F.coalesce("component", "simhash").alias("group"))
    nodes = staged(nodes, "fingerprint_groups")
    named = nodes.join(nodes.groupBy("group").agg(F.min("first_id").alias("component_id")), "group").drop("first_id")
    return rows.join(named, "simhash")


def links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: nodes with linked fingerprints, enough of them to connect every group.

    ``nodes`` has distinct ``simhash`` values, each with the name of its ``node``.
    """
    masks = key_masks(nodes.count(), max_bits)
    table = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        table = table.bitwiseOR(F.shiftleft(F.bit_count(F.col("simhash").bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    keyed = nodes.withColumn("distances", table).select(F.explode(keys).alias("key"), "simhash", "node", "distances")
    meeting = keyed.repartition("key").sortWithinPartitions("key")
    return meeting.mapInPandas(lambda frames: _linked(frames, max_bits), "a long, b long")


def key_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of the keys that ``count`` fingerprints need, as signed integers.

    With n blocks, fingerprints that differ in at most ``max_bits`` bits agree
    on n - max_bits of them.  More blocks make longer keys, which fewer
    fingerprints share by chance, but also more keys: the fewest blocks are
    taken that keep chance meetings rare.
    """
    for n in range(max_bits + 1, 65):
        edges = [round(64 * i / n) for i in range(n + 1)]
        blocks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
        if count <= CHANCE << (64 * (n - max_bits) // n) or n >= max_bits + 4:
            break
    masks = [sum(chosen) for chosen in combinations(blocks, n - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each run of equal keys; a run may span several frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame["key"].iloc[-1]
        if frame["key"].iloc[0] == last and (not held or held[0]["key"].iloc[0] == last):
            held.append(frame)
            continue
        cut = int(np.searchsorted(frame["key"].to_numpy(), last))
        yield _links_of(pd.concat([*held, frame.iloc[:cut]]), max_bits)
        held = [frame.iloc[cut:]]
    if held:
        yield _links_of(pd.concat(held), max_bits)


def _links_of(frame: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    key = frame["key"].to_numpy()
    ids = frame["node"].to_numpy()
    prints = frame["simhash"].to_numpy().view(np.uint64)
    table = np.ascontiguousarray(frame["distances"].to_numpy()).view(np.uint8).reshape(-1, 8).astype(np.int16)

    def near(i, j):
        """Which of the pairs (i, j) are within max_bits: first by the table, then by all bits."""
        ok = np.abs(table[i] - table[j]).max(axis=-1) <= max_bits
        ok[ok] = np.bitwise_count(prints[i[ok] if np.ndim(i) else i] ^ prints[j[ok]]) <= max_bits
        return ok

    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(key)])))
    small = np.repeat(sizes <= SMALL, sizes)
    left, right = [], []
    for shift in range(1, SMALL):
        i = np.flatnonzero((key[shift:] == key[:-shift]) & small[shift:])
        if not len(i):
            break
        i = i[near(i, i + shift)]
        left.append(ids[i])
        right.append(ids[i + shift])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        # Each fingerprint reached is compared with those not yet reached, so
        # a dense group of any size takes few comparisons and one link each.
        rest = np.arange(start, start + size)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                found = near(at, rest)
                if found.any():
                    left.append(np.full(int(found.sum()), ids[at]))
                    right.append(ids[rest[found]])
                    reached.extend(rest[found])
                    rest = rest[~found]
    if not left:
        return pd.DataFrame({"a": np.array([], dtype=np.int64), "b": np.array([], dtype=np.int64)})
    return _stars(np.concatenate(left), np.concatenate(right))


def _stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The same groups as the links (a, b), with one link for each member."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, least)
        np.minimum.at(new, v, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    child = np.flatnonzero(label != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[child], "b": nodes[label[child]]})
