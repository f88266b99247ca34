"""The corpus pipeline over a small stored corpus."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
from dartboard.llm import queries, simhash, toxicity
from tests.conftest import tables_dir


def test_stages_keep_what_they_should(spark, monkeypatch):
    kept = {}
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "staged", lambda df, name: kept.setdefault(name, df.persist()))
    result = corpus_pipeline.run(spark, tables_dir("sf0.001")).collect()
    stored = {r.doc_id: r for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").collect()}
    steps = [{r.doc_id for r in kept[name.replace(" ", "_")].select("doc_id").collect()} for name, _ in stages]
    assert steps[0] <= stored.keys() and all(later <= earlier for earlier, later in zip(steps, steps[1:]))
    assert len(steps[0]) > 0.7 * len(stored)

    def plain(i):
        return re.sub("[A-Z]", lambda m: m[0].lower(), stored[i].text or "")

    # Of equal texts the largest id stays, and no text is lost.
    last = {plain(i): i for i in sorted(steps[0])}
    assert steps[1] == set(last.values())
    prints = {r.doc_id: r.component_id for r in simhash.near_duplicates(kept["exact_dedup"]).collect()}
    assert steps[2] == set(prints.values())
    assert all(r.exact and r.n_tokens == len(queries.default_tokenizer().encode(stored[r.doc_id].text)) for r in result)
    assert max(Counter(r.doc_id for r in result).values()) <= 3
    assert toxicity.TOXIC < 1


def test_columns_of_documents_are_kept(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").selectExpr("*", "'mine' AS score", "'too' AS toxicity_score")
    kept = corpus_pipeline.drop_toxic(spark, docs, tables_dir("sf0.001"))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.select("score", "toxicity_score").distinct().collect()} == {("mine", "too")}
