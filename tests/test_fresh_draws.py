"""Hits of fresh draws: right for every part of the square, and quick to count."""

from __future__ import annotations

import math
import timeit
from types import SimpleNamespace

import numpy as np
import pytest

from dartboard.functions.vectorized import hits_in_touching_circle
from dartboard.operators.trials import serve_scales

TRIALS = 100_000


class EachCellOnce(SimpleNamespace):
    """A generator whose first bytes name every cell of the square once."""

    def __init__(self):
        real = np.random.default_rng(5)
        cells = np.concatenate([np.repeat(np.arange(256), 256), np.tile(np.arange(256), 256)]).astype(np.uint8)
        super().__init__(bit_generator=SimpleNamespace(random_raw=lambda size: cells.view(np.uint64)), integers=real.integers, random=real.random)


def test_each_cell_counts_by_its_share_in_the_circle():
    # Chance only decides on the 600 cells at the edge, so this is far closer than free draws would be.
    assert abs(hits_in_touching_circle(EachCellOnce(), 256**2) - math.pi / 4 * 256**2) <= 6 * math.sqrt(600) / 2


class EachNumberOnce(SimpleNamespace):
    """A generator that names all coarse cells equally often, and each finer cell at the edge as often as any other."""

    def __init__(self):
        real = np.random.default_rng(5)
        every_byte = lambda size: np.resize(np.arange(256, dtype=np.uint8), 8 * size).view(np.uint64)
        every_pair = lambda size: np.resize(np.arange(1 << 16, dtype=np.uint16), 4 * size).view(np.uint64)
        integers = lambda high, size, dtype=np.int64: every_pair(size) if dtype == np.uint64 else real.integers(high, size=size)
        super().__init__(bit_generator=SimpleNamespace(random_raw=every_byte), integers=integers, random=real.random)


def test_each_finer_cell_counts_by_its_share_in_the_circle():
    # One byte in eight names a cell at the edge, so these trials draw each of the 65,536 pairs of bytes once.
    # Chance only decides on the 2,048 that draw a point.
    assert abs(hits_in_touching_circle(EachNumberOnce(), 1 << 19) - math.pi / 4 * (1 << 19)) <= 6 * math.sqrt(2048) / 2


def test_most_trials_draw_a_single_byte():
    real, drawn = np.random.default_rng(5), []

    def counted(draw):
        def run(*args, **options):
            drawn.append((values := draw(*args, **options)).nbytes)
            return values

        return run

    rng = SimpleNamespace(
        bit_generator=SimpleNamespace(random_raw=counted(real.bit_generator.random_raw)),
        integers=counted(real.integers),
        random=counted(real.random),
    )
    hits_in_touching_circle(rng, 1_000_000)
    assert 1_000_000 <= sum(drawn) < 1_500_000


def test_requests_of_many_slices_get_all_their_trials(spark):
    scales = [None, 1, 63, 64, 65, 200]
    asked = spark.createDataFrame(list(enumerate(scales)), "request_id long, scale int")
    answers = {r["request_id"]: r for r in serve_scales(asked).collect()}
    assert len(answers) == len(scales)
    for i, scale in enumerate(scales):
        n, hits = answers[i]["n"], answers[i]["hits"]
        assert n == (scale and 100_000 * scale)
        assert hits is None if n is None else abs(hits - n * math.pi / 4) <= 6 * math.sqrt(n * math.pi / 4 * (1 - math.pi / 4))


@pytest.mark.parametrize("trials", [0, 1, 3, 1_000_003, 200_000_000])
def test_hits_within_six_sigma(trials):
    hits = hits_in_touching_circle(np.random.Generator(np.random.SFC64(11)), trials)
    assert 0 <= hits <= trials
    assert abs(hits - trials * math.pi / 4) <= 6 * math.sqrt(trials * math.pi / 4 * (1 - math.pi / 4)) + 1


def test_counting_takes_less_than_half_the_time_of_full_coordinates():
    rng = np.random.Generator(np.random.SFC64(11))

    def full():
        x, y = rng.random(TRIALS) * 2 - 1, rng.random(TRIALS) * 2 - 1
        return np.count_nonzero(x * x + y * y < 1)

    quick, slow = (min(timeit.repeat(f, number=20, repeat=7)) for f in (lambda: hits_in_touching_circle(rng, TRIALS), full))
    assert quick < slow / 2
