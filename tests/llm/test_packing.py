"""Packed sequences hold every token once and have no padding."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pytest

from dartboard.llm import packing, queries
from tests.conftest import tables_dir

SCHEMA = "doc_id long, text string, length int, ids int"


def test_plan_places_every_document():
    rng = np.random.default_rng(7)
    there = np.zeros(64, dtype=np.int64)
    np.add.at(there, rng.integers(1, 64, 5000), 1)
    plan = packing.plan_sequences(there, 64)
    assert (plan.used <= there).all() and plan.used.sum() > 0.9 * there.sum()
    filled = collections.Counter()
    for i, (length, rank, sequence, offset) in enumerate(plan.slots):
        following = plan.slots[i + 1] if i + 1 < len(plan.slots) else [None]
        last = following[1] if following[0] == length else plan.used[length]
        for n in range(last - rank):
            filled[sequence + n] += length
    assert set(filled.values()) == {64}


def test_combinations_are_all_there():
    there = np.ones(24, dtype=np.int64)
    rows = {tuple(row) for row in packing.combinations(there, 24).tolist()}
    assert rows == {(a, b, 24 - a - b) for a in range(9) for b in range(max(a, 1), 24) if b <= 24 - a - b < 24}


def _check(pieces, texts, window, tokenizer):
    pieces = sorted(pieces, key=lambda p: (p["doc_id"] is None, p["doc_id"], p["start"]))
    ids = collections.defaultdict(bytes)
    for piece in pieces:
        assert piece["start"] * 4 == len(ids[piece["doc_id"]]) and len(piece["ids"]) == 4 * piece["length"]
        ids[piece["doc_id"]] += bytes(piece["ids"])
    assert ids == {doc_id: np.append(tokenizer.encode(text), 1).astype("<u4").tobytes() for doc_id, text in texts.items()}
    ends = collections.defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == ends[piece["sequence_id"]]
        ends[piece["sequence_id"]] += piece["length"]
    assert all(n == window or (n < window and n & (n - 1) == 0) for n in ends.values())


@pytest.mark.parametrize("window", [16, 64, 2048])
def test_every_token_once(spark, window):
    tokenizer = queries.default_tokenizer()
    texts = {i: "word " * (i * 7 % 150) for i in range(1, 300)} | {300: "", None: None, 9007199254740993: "x" * 9000}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], SCHEMA).repartition(5)
    _check(packing.pack_documents(docs, tokenizer, window).collect(), texts, window, tokenizer)


def test_one_length_and_empty_table(spark):
    tokenizer = queries.default_tokenizer()
    texts = {i: "same text here" for i in range(100)}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], SCHEMA)
    _check(packing.pack_documents(docs, tokenizer, 32).collect(), texts, 32, tokenizer)
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    tokenizer = queries.default_tokenizer()
    ids = {r["doc_id"]: np.append(tokenizer.encode(r["text"]), 1).astype("<u4") for r in docs}
    pieces = queries.pack_documents(spark, tables_dir("sf0.001")).collect()
    assert sum(p["length"] for p in pieces) == sum(map(len, ids.values()))
    for p in pieces:
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes())
