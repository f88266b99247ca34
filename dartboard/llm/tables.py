"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dartboard.sources.sinks import job_output_path

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint area and read it back.

    Cuts the lineage: what follows survives lost executors without computing
    ``df`` again, and several readers share one computation.  The schema is
    kept when ``df`` has no rows.
    """
    path = job_output_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


#: Ids up to this many are sent to every task (8 bytes each); more are shuffled.
FEW_IDS = 1_000_000


def rows_with_ids(docs: DataFrame, ids: DataFrame, key: str | list[str] = "doc_id", how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``ids`` (or isn't, with ``left_anti``).

    ``ids`` should be cheap to count.  Below ``FEW_IDS`` the long texts of
    ``docs`` stay where they are; above, both sides are shuffled.
    """
    ids = ids.select(key)
    return docs.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, key, how)


#: Stands for a null doc_id where rows are looked up.
NO_ID = -(1 << 63)
#: Columns that name a row.
ROW_KEY = ["id_key", "text_key"]


def id_key(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.col(doc_id), F.lit(NO_ID))


def text_key(text: str = "text") -> Column:
    return F.xxhash64(text)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``row``, all columns of ``docs``, with its ``id_key`` and ``text_key``.

    Ids may be null or repeat, so a row is looked up by its id and text.
    """
    return docs.select(F.struct("*").alias("row"), id_key().alias("id_key"), text_key().alias("text_key"))


def one_of_each_group(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` with one row for each group.

    ``judged`` has ``id_key``, ``text_key``, ``group`` and ``kept`` for every
    row of ``docs``; ``kept`` marks the id that stays.  Where several rows of
    a group have that id, one of those with the smallest ``text_key`` stays.
    """
    judged = staged(judged.select(*ROW_KEY, "group", "kept"), "judged_rows")
    kept = judged.filter("kept")
    repeated = kept.groupBy("group").agg(F.min("text_key").alias("first_key"), F.count("*").alias("n")).filter("n > 1")
    repeated = staged(kept.join(repeated, "group"), "repeated_ids")
    dropped = staged(judged.filter("not kept").select(*ROW_KEY).unionByName(repeated.select(*ROW_KEY)), "dropped_rows")
    rows = with_row_key(docs)
    single = rows_with_ids(rows, dropped, ROW_KEY, "left_anti").select("row.*")
    if repeated.isEmpty():
        return single
    first = repeated.filter("text_key = first_key").select(*ROW_KEY, "group").distinct()
    return single.unionByName(rows.join(first, ROW_KEY).dropDuplicates(["group"]).select("row.*"))
