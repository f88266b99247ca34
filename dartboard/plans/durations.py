"""Run durations over any span of days, from one stored summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.times import seconds_between, utc_date
from dartboard.sources.sinks import job_output_path, write_table
from dartboard.sources.tables import RUNS, read_table

QUANTILES = (0.5, 0.95, 0.99)
DAYS = 28
# Size of a day's sketch; ranks are then off by about 0.1%, also after merging.
SKETCH_SIZE = 4_000


def daily_run_durations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``day, runs, sketch`` for each UTC day on which runs finished."""
    runs = read_table(spark, tables_dir, RUNS, ["status", "started_at", "finished_at"])
    runs = runs.filter((F.col("status") == "finished") & F.col("finished_at").isNotNull())
    days = runs.groupBy(utc_date("finished_at").alias("day")).agg(
        F.count("*").alias("runs"), F.kll_sketch_agg_double(seconds_between("started_at", "finished_at"), SKETCH_SIZE).alias("sketch")
    )
    return write_table(days, job_output_path(spark, "daily_run_durations", out_dir))


def duration_quantiles(summaries: DataFrame, spans: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """``day, q, runs, seconds`` of each span with a run; ``spans`` has day, and the days first to last that count for it."""
    days = spans.select(F.col("day").alias("span"), F.explode(F.sequence("first", "last")).alias("day"))
    merged = summaries.join(days, "day").groupBy("span").agg(F.sum("runs").alias("runs"), F.kll_merge_agg_double("sketch").alias("sketch"))
    each = F.array(*(F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias("seconds")) for q in quantiles))
    return merged.select(F.col("span").alias("day"), "runs", F.explode(each).alias("at")).select("day", "at.q", "runs", "at.seconds")


def rolling_run_durations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median and slow-end durations of the runs that finished in the 28 days up to each day with runs."""
    summaries = daily_run_durations(spark, tables_dir, out_dir)
    spans = summaries.select("day", F.date_sub("day", DAYS - 1).alias("first"), F.col("day").alias("last"))
    return duration_quantiles(summaries, spans)


__all__ = ["daily_run_durations", "duration_quantiles", "rolling_run_durations"]
