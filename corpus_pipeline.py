"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.llm import bpe, exact_dedup, mixing, simhash, toxicity
from dartboard.llm.queries import default_tokenizer
from dartboard.llm.tables import staged
from dartboard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity rules don't reject."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).filter(~toxicity.held_out())
    model = toxicity.train(docs, labels)
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < toxicity.TOXIC).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The last document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    tokenizer = default_tokenizer()
    ids = bpe.encode_and_decode(docs.select("doc_id", "source", "text"), tokenizer)
    return ids.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
