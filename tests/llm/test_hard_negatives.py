"""Hard negatives compared with scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from loglens.llm import hard_negatives
from loglens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def plain(rows: list[tuple], is_anchor, count: int = 5) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (own_label, own) in usable.items():
        if is_anchor(anchor):
            scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i, label) for i, (label, v) in usable.items() if i != anchor)
            for ps, positive, _ in [s for s in scored if s[2] == own_label][:count]:
                near = [(i, -s) for s, i, label in scored if label != own_label and 80 * -ps <= 100 * -s <= 100 * -ps]
                found += [(anchor, positive, rank, i, -ps, score) for rank, (i, score) in enumerate(near[:count], 1)]
    return sorted(found)


def random_vectors(count: int, width: int, spread: float) -> list[tuple]:
    chance = random.Random(width)
    rounded = lambda x: float(np.float32(x))
    lengths = [math.exp(chance.gauss(0, spread)) for _ in range(count)]
    rows = [(i, [rounded(size * chance.gauss(0, 1)) for _ in range(width)], chance.randrange(4), "x") for i, size in enumerate(lengths)]
    rows += [(count + i, rows[7][1], i % 3, "x") for i in range(40)]  # copies of one vector
    return [*rows, (-1, None, 1, None), (-2, [math.nan] * width, 1, None), (-3, [1.0] * width, None, None), (-4, [0.0] * width, 2, None), (-5, [None] * width, 2, None)]


@pytest.mark.parametrize(("width", "spread"), [(2, 1.0), (4, 0.3), (24, 0.0)])
def test_equals_all_pairs(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET", 64)
    rows = random_vectors(500, width, spread)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = plain(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, mine_hard_negatives(vectors, lambda i: i % 20 == 0).collect())) == expected
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", 10 * width)
    assert sorted(map(tuple, mine_hard_negatives(vectors, lambda i: i % 20 == 0).collect())) == expected


def test_ranges_leave_out_no_vector_that_reaches_the_limit():
    chance = np.random.default_rng(4)
    vectors = np.floor(chance.normal(size=(500, 3)) * 100)
    bucket = hard_negatives.Bucket(np.arange(500), np.zeros(500), vectors)
    none = np.zeros(50)
    wanted = hard_negatives.Wanted(vectors[:50], np.arange(50), none, np.arange(50), none, none, True, 1)
    limits = 0.9 * wanted.lengths * bucket.longest
    starts, ends = bucket.ranges(wanted, np.arange(50), limits)
    left = 0
    for i in range(50):
        candidates = set(bucket.candidates(wanted.focus[i], starts[i], ends[i]).tolist())
        assert set(np.flatnonzero(vectors @ vectors[i] >= limits[i]).tolist()) <= candidates
        left += len(candidates)
    assert left < 50 * 500 / 4


def test_empty_and_repeated_rows(spark):
    rows = random_vectors(60, 3, 0.5)
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = plain(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, mine_hard_negatives(vectors.unionAll(vectors), lambda i: i % 5 == 0).collect())) == expected
    assert mine_hard_negatives(vectors.limit(0), lambda i: i % 5 == 0).count() == 0
