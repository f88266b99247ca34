"""Live views of the clients behind the request log: sessions and the busiest clients.

Repeated lines count once: a request that an earlier batch has seen is left
out, see ``unhandled``.  What remains is reduced before it is stored, to one row for each
client and half hour, or to a sketch of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dartboard.functions.times import MICROS_PER_MINUTE, utc_date
from dartboard.sources.batches import BatchLog
from dartboard.sources.tables import REQUESTS
from dartboard.streaming.common import job_root, read_stream, run_to_end
from dartboard.streaming.requests import unhandled

# A request this long after the client's previous one starts a new session.
SESSION_GAP = 30 * MICROS_PER_MINUTE
# Clients that the sketch of frequent ones tracks, whatever their number; counts are then off by less than 0.05%.
TRACKED = 10_000
# Shares above which a client is listed, and clients that can have such a share.
FREQUENT, MOST = 0.0095, 128

SEEN_SCHEMA = "request_id long, client_id long, received long, day date"
SPELL_SCHEMA = "client_id long, spell long, first long, last long, requests long"


def _seen(spark: SparkSession, tables_dir: str, source: str | None) -> DataFrame:
    received = F.unix_micros("received_at").alias("received")
    return read_stream(spark, tables_dir, REQUESTS, source).select("request_id", "client_id", received, utc_date("received_at").alias("day"))


def _spells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("client_id", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))


def sessions(spells: DataFrame) -> DataFrame:
    """``client_id, started_at, last_at, requests`` of each session.

    A spell holds what a client sent within one stretch of ``SESSION_GAP``, so
    its requests belong together.  A client has few spells however much it sends.
    """
    by_time = Window.partitionBy("client_id").orderBy("spell")
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= SESSION_GAP, F.lit(True)).cast("long")
    numbered = spells.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time))
    merged = numbered.groupBy("client_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
    return merged.select("client_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("last_at"), "requests")


def stream_client_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Sessions of each client; late requests extend and join them."""
    root = job_root(spark, "stream_client_sessions", out_dir)
    seen = BatchLog(spark, f"{root}/seen", SEEN_SCHEMA, part="day")
    spells = BatchLog(spark, f"{root}/spells", SPELL_SCHEMA, fold=_spells)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = seen.write(unhandled(seen, batch, batch_id), batch_id)
        spell = F.floor(F.col("received") / F.lit(SESSION_GAP)).alias("spell")
        spells.write(_spells(new.select("client_id", spell, F.col("received").alias("first"), F.col("received").alias("last"), F.lit(1).alias("requests"))), batch_id)

    run_to_end(_seen(spark, tables_dir, source).writeStream.foreachBatch(add), f"{root}/checkpoint")
    return sessions(_spells(spells.read()))


def stream_top_clients(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Clients that send more than about 1% of all requests, with their approximate number.

    Each batch adds a sketch of its clients.  The sketches merge into one of
    the same size, from which the list is written anew.
    """
    root = job_root(spark, "stream_top_clients", out_dir)
    seen = BatchLog(spark, f"{root}/seen", SEEN_SCHEMA, part="day")
    sketch = F.expr(f"approx_top_k_accumulate(client_id, {TRACKED})").alias("clients")
    merged = (F.sum("requests").alias("requests"), F.expr(f"approx_top_k_combine(clients, {TRACKED})").alias("clients"))
    schema = spark.createDataFrame([], SEEN_SCHEMA).agg(F.count("*").alias("requests"), sketch).schema
    sketches = BatchLog(spark, f"{root}/sketches", schema, fold=lambda rows: rows.agg(*merged))
    top = BatchLog(spark, f"{root}/top_clients", "client_id long, requests long, batch long")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = seen.write(unhandled(seen, batch, batch_id), batch_id)
        sketches.write(new.agg(F.count("*").alias("requests"), sketch).filter("requests > 0"), batch_id)
        total = sketches.read(before=batch_id + 1).agg(*merged).filter("requests > 0")
        listed = total.select("requests", F.explode(F.expr(f"approx_top_k_estimate(clients, {MOST})")).alias("client"))
        listed = listed.filter(F.col("client.count") > F.col("requests") * FREQUENT)
        top.write(listed.select(F.col("client.item").alias("client_id"), F.col("client.count").alias("requests"), F.lit(batch_id).cast("long").alias("batch")), batch_id)

    run_to_end(_seen(spark, tables_dir, source).writeStream.foreachBatch(add), f"{root}/checkpoint")
    lists = top.read()
    return lists.join(lists.agg(F.max("batch").alias("batch")), "batch").select("client_id", "requests")


# Reference SQL (DuckDB) for the final result once every line has arrived.
STREAM_CLIENT_SESSIONS_SQL = """
WITH requests AS (SELECT DISTINCT request_id, client_id, received_at FROM pi_requests),
marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE, true) AS opens
  FROM requests WINDOW w AS (PARTITION BY client_id ORDER BY received_at, request_id)
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY client_id ORDER BY received_at, request_id) AS session FROM marked
)
SELECT client_id, min(received_at) AS started_at, max(received_at) AS last_at, count(*) AS requests
FROM numbered GROUP BY client_id, session
"""
