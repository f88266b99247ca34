"""Exact duplicates, found batch by batch against published snapshots.

A snapshot is a set of documents that no longer changes.  It holds one row for
each different text and, for each bucket of text digests, a binary fuse filter
of about nine bits a text.  A new batch is first grouped by digest on its own.
Its distinct digests pass the filters: most new texts end there, without a
lookup in the snapshot.  The rest look their bucket up, and where a digest is
found the two texts are compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dartboard.llm.fuse_filter import FuseFilter, build_filter
from dartboard.llm.tables import NO_ID, ascii_lower, id_key, one_of_each_group, rows_with_ids, staged, text_key

#: Different texts that share one filter, on average.
BUCKET = 1 << 15


@dataclass(frozen=True)
class Snapshot:
    """``docs``: doc_id, text; ``groups``: a row for each text; ``filters``: one for each of ``buckets``."""

    docs: DataFrame
    groups: DataFrame
    filters: DataFrame
    buckets: int


def digest(text: str = "text"):
    """SHA-256 of a text's UTF-8 bytes with A-Z lower-cased, in hex; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))), 256)


def group_texts(digests: DataFrame) -> DataFrame:
    """A row for each digest: the largest doc_id that has it and how many rows do."""
    return digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def publish_snapshot(docs: DataFrame, digests: DataFrame | None = None) -> Snapshot:
    """The snapshot of ``docs`` (doc_id, text), with filters written once.

    ``digests`` (doc_id, text_sha256) may be given if they are known already.
    """
    if digests is None:
        digests = docs.select("doc_id", digest().alias("text_sha256"))
    groups = staged(group_texts(digests), "snapshot_groups")
    buckets = max(1, -(-groups.count() // BUCKET))
    filters = groups.select(_bucket(buckets), "text_sha256").groupBy("bucket").applyInPandas(_filter_of, "bucket int, seed int, segment int, slots binary")
    return Snapshot(docs, groups, staged(filters, "snapshot_filters"), buckets)


def find_known(batch: DataFrame, groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of the snapshot's texts that the batch repeats.

    ``groups`` are the batch's own, from ``group_texts``.
    """
    screened = groups.select(_bucket(snapshot.buckets), "text_sha256", "keep_id").groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket"))
    passed = screened.applyInPandas(_pass, "text_sha256 string, new_id long")
    found = staged(passed.join(snapshot.groups, "text_sha256"), "found_digests")
    new = _texts(batch, found.select(F.col("new_id").alias("doc_id"))).withColumnsRenamed({"doc_id": "new_id", "normal": "new_text"})
    old = _texts(snapshot.docs, found.select(F.col("keep_id").alias("doc_id"))).withColumnsRenamed({"doc_id": "keep_id", "normal": "old_text"})
    same = found.join(new, "new_id").join(old, "keep_id").filter("new_text = old_text")
    return same.select("text_sha256", "keep_id", "group_size").distinct()


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty.  Of equal texts the row with the largest doc_id stays.
    Rows that repeat a doc_id count one by one; those with one text share its
    verdict.  A null doc_id counts as the smallest.  An empty table gives no
    rows.
    """
    judged = _judge(docs.select(id_key(doc_id).alias("doc_id"), F.col(text).alias("text")))
    ids = (F.nullif(F.col(c), F.lit(NO_ID)).alias(c) for c in ("doc_id", "keep_id"))
    return judged.select(*ids, "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, the one with the largest doc_id.

    Of rows that repeat both text and doc_id, one stays.
    """
    judged = _judge(docs.select(id_key().alias("doc_id"), "text"))
    return one_of_each_group(docs, judged.withColumnsRenamed({"doc_id": "id_key", "text_sha256": "group"}))


def _judge(docs: DataFrame) -> DataFrame:
    """The verdict on every row of ``docs`` (doc_id, never null, and text), with its ``text_key``.

    The lower half of the range of doc_ids, the older documents, is published
    as a snapshot; the upper half arrives as a batch.
    """
    digests = staged(docs.select("doc_id", text_key().alias("text_key"), digest().alias("text_sha256")), "digests")
    low, high = digests.filter(F.col("doc_id") > NO_ID).agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    older = F.col("doc_id") <= middle
    snapshot = publish_snapshot(docs.filter(older), digests.filter(older))
    arrived = staged(group_texts(digests.filter(~older)), "batch_groups")
    known = staged(find_known(docs.filter(~older), arrived, snapshot), "known_groups")

    # A text of both halves is one group; the later half has the larger doc_ids.
    both = arrived.join(known.select("text_sha256", F.col("group_size").alias("older_size")), "text_sha256", "left")
    arrived = both.select("text_sha256", "keep_id", F.expr("group_size + coalesce(older_size, 0)").alias("group_size"))
    merged = arrived.join(known.select("text_sha256"), "text_sha256", "left_semi")
    stored = snapshot.groups.join(known.select("text_sha256"), "text_sha256", "left_anti").unionByName(merged)
    groups = stored.withColumn("older", F.lit(True)).unionByName(arrived.withColumn("older", F.lit(False)))
    judged = digests.withColumn("older", older).join(groups, ["text_sha256", "older"])
    return judged.select("doc_id", "text_key", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(hexes: pd.Series) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(h[:16] for h in hexes)), dtype=">u8").astype(np.uint64)


def _filter_of(bucket: pd.DataFrame) -> pd.DataFrame:
    made = build_filter(_keys(bucket["text_sha256"]))
    return pd.DataFrame({"bucket": bucket["bucket"].iloc[:1], "seed": made.seed, "segment": made.segment, "slots": [made.table.tobytes()]})


def _pass(arrived: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if not len(arrived) or not len(filters):
        return pd.DataFrame({"text_sha256": pd.Series(dtype=str), "new_id": pd.Series(dtype="int64")})
    row = filters.iloc[0]
    screen = FuseFilter(int(row["seed"]), int(row["segment"]), np.frombuffer(row["slots"], dtype=np.uint8))
    maybe = arrived[screen.contains(_keys(arrived["text_sha256"]))]
    return pd.DataFrame({"text_sha256": maybe["text_sha256"], "new_id": maybe["keep_id"]})


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return rows_with_ids(docs, ids).select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("normal"))
