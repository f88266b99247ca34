"""Hard negatives against a plain search of all rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from dartboard.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, key int"


def plain(rows, anchors, positives=5, negatives=5):
    found = []
    for anchor, label, vector in {row[0]: row for row in anchors}.values():
        scored = sorted((-int(np.dot(vector, other)), vec_id, own) for vec_id, own, other in rows if vec_id != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            inside = [row for row in scored if row[2] != label and -80 * score <= -100 * row[0] <= -100 * score]
            found += [(anchor, positive, i + 1, row[1], -score, -row[0]) for i, row in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread,labels", [(2, 3), (200, 4), (200, 60)])
def test_matches_plain_search(spark, monkeypatch, spread, labels):
    monkeypatch.setattr(hard_negatives, "SAMPLE", 40)
    rng = np.random.default_rng(spread + labels)
    rows = [(i, int(rng.integers(labels)) if i % 3 else 0, rng.integers(-spread, spread, 6).astype(float).tolist()) for i in range(600)]
    table = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA)
    odd = spark.createDataFrame([(None, 1, [1.0] * 6, 7), (-1, None, [1.0] * 6, 7), (-2, 1, None, 7)], SCHEMA)
    anchors = table.filter("vec_id % 20 = 0")
    got = hard_negatives.mine_hard_negatives(table.unionByName(odd), anchors.unionByName(anchors))
    assert sorted(map(tuple, got.collect())) == plain(rows, [row for row in rows if row[0] % 20 == 0])


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0
    some = spark.createDataFrame([(1, 1, [1.0, 2.0], 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(some, empty).count() == 0
    assert hard_negatives.mine_hard_negatives(some, some).count() == 0


def test_neighbours_on_the_curve_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hard_negatives.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_far_blocks_are_not_read(spark):
    rng = np.random.default_rng(1)
    near = rng.integers(90, 110, (200, 3)).astype(float)
    rows = [(i, i % 2, (v if i < 100 else -v).tolist(), 0) for i, v in enumerate(near)]
    table = spark.createDataFrame(rows, SCHEMA).select("vec_id", "label", "vector")
    low, high = np.array([[90.0] * 3, [-110.0] * 3]), np.array([[110.0] * 3, [-90.0] * 3])
    lowest, highest = hard_negatives.score_bounds(near[:1], low, high)
    assert highest[0, 1] < 0 < lowest[0, 0]
    scores = near[0] @ np.array([row[2] for row in rows[:100]]).T
    assert lowest[0, 0] <= scores.min() and scores.max() <= highest[0, 0]
    assert hard_negatives.mine_hard_negatives(table, table.filter("vec_id = 0")).count() > 0
