"""Jobs that apply the text operators to stored tables, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.llm import bpe, exact_dedup, html_text, mixing, packing, personal_data, simhash, top_k, toxicity, url_rules
from dartboard.sources.tables import read_table

#: Which sites a crawl may use, by host and path.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Vocabulary file within the folder of tokenizers.
VOCABULARY = "byte_bpe_50k.json"


def default_tokenizer() -> bpe.Tokenizer:
    """The tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix whose sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = default_tokenizer()
    both = bpe.encode_and_decode(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), tokenizer)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans):
        shown = F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(shown, ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("base", "found"))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = top_k.whole_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    return top_k.top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules allow each page, aliases included."""
    return url_rules.judge_pages(read_table(spark, tables_dir, "pages"), SITE_RULES)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).filter(~toxicity.held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048, with a checksum of each piece."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
