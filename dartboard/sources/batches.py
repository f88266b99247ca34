"""Tables that grow batch by batch, and totals kept current by appending changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.sources.sinks import hadoop_fs, write_table

# Parts that the rows behind the totals are kept in.  A run's rows share one,
# so that a batch leaves the parts of all runs alone that it has no rows of.
BUCKETS = 128
# Batches after which their rows are written again as one.
FOLD_AFTER = 32


class BatchLog:
    """Append-only table written one batch at a time, in parts by the column ``part``.

    Batch ``b`` is written to ``<root>/run=b<b>-<unique>``; a replayed batch
    adds another folder with the same ``b``, and readers take one complete
    folder per batch id, so every batch counts once.  A large part is written by
    several tasks.

    Once ``FOLD_AFTER`` batches have come together, the rows that ``fold``
    keeps of them are written to ``<root>/run=m<b>-<unique>``, which readers take
    instead of all batches up to ``b``.  The folders it stands for are left in
    place, since a replayed batch may still need the state before it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, part: str | None = None, fold=lambda rows: rows):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part = part
        self.fold = fold

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch and return what was written."""
        earlier = self._folders(batch_id)
        if len(earlier) > FOLD_AFTER:
            self._write(self.fold(self._load(list(earlier.values()))), f"m{max(earlier):012d}")
        return self._write(df, f"b{batch_id:012d}")

    def read(self, before: int | None = None) -> DataFrame:
        """All batches, or those older than ``before``."""
        return self._load(list(self._folders(before).values()))

    def read_parts(self, like: DataFrame, before: int, within: str | None = None) -> DataFrame:
        """Older batches' rows of the parts that ``like`` has.

        With ``within``, only rows whose value of that column lies between the
        lowest and highest one of ``like``; files that hold none are skipped.
        """
        ends = [F.min(within), F.max(within)] if within else []
        parts, *ends = like.agg(F.collect_set(self.part), *ends).first()
        rows = self.read(before).filter(F.col(self.part).isin(parts))
        return rows.filter(F.col(within).between(*map(F.lit, ends))) if within else rows

    def _folders(self, before: int | None) -> dict[int, str]:
        """A complete folder for each batch id, starting with the latest one that stands for all before it."""
        fs, jpath = hadoop_fs(self.spark, self.root)
        batches: dict[int, str] = {}
        folded: dict[int, str] = {}
        for status in sorted(fs.listStatus(jpath), key=lambda st: st.getPath().getName()) if fs.exists(jpath) else []:
            kind, head = status.getPath().getName()[:5], status.getPath().getName()[5:].split("-", 1)[0]
            if not status.isDirectory() or kind not in ("run=b", "run=m") or not head.isdigit():
                continue
            marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if (before is None or int(head) < before) and fs.exists(marker):
                (batches if kind == "run=b" else folded).setdefault(int(head), status.getPath().toString())
        last = max(folded, default=-1)
        return {b: path for b, path in folded.items() if b == last} | {b: path for b, path in sorted(batches.items()) if b > last}

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/run={name}-{uuid.uuid4().hex}"
        write_table(df.hint("rebalance", self.part) if self.part else df, path, partition_by=[self.part] if self.part else None)
        return self._load([path])

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
        return rows.select(*self.spark.createDataFrame([], self.schema).columns)


def in_buckets(rows: DataFrame) -> DataFrame:
    """``rows`` with ``bucket``, by a hash of run_id."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("run_id"), F.lit(BUCKETS)).cast("int"))


def run_state(spark: SparkSession, root: str, schema: str, pick) -> BatchLog:
    """The rows behind the totals of runs; ``pick`` reduces them to those that still count."""
    return BatchLog(spark, root, schema, part="bucket", fold=lambda rows: in_buckets(pick(rows)))


def run_changes(spark: SparkSession, root: str, schema: str, keys) -> BatchLog:
    """Changes of totals by ``keys``; all other columns are summed."""

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in keys))

    return BatchLog(spark, root, schema, fold=summed)


def record_changes(state: BatchLog, changes: BatchLog, batch: DataFrame, batch_id: int, keys, pick, total) -> None:
    """Add a batch to the state and write how the totals change by it.

    ``pick`` reduces rows to the one that counts for each of ``keys``, run_id
    and a number within the run; ``total`` sums such rows.  Only keys of the
    batch are looked up, in the buckets of its runs and the range of its numbers.
    What earlier batches wrote stays as it is, so a replayed batch gives the same change
    again.
    """
    new = state.write(in_buckets(pick(batch)), batch_id)
    old = state.read_parts(new, before=batch_id, within=keys[-1]).join(new.select(*keys), [*keys], "left_semi")
    before, after = pick(old).withColumn("sign", F.lit(-1)), pick(old.unionByName(new)).withColumn("sign", F.lit(1))
    changes.write(total(before.unionByName(after)), batch_id)
