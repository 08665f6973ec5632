"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldveil.llm import hard_negatives as module
from fieldveil.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def by_hand(rows):
    """All results, from every pair."""
    size = 4
    rows = {(i, label, tuple(v)) for i, v, label, *_ in rows if None not in (i, v, label)
            and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    rows = sorted((i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows)
    found, seen = [], set()
    for anchor, label, vector in rows:
        if anchor % 10 or anchor in seen:
            continue
        seen.add(anchor)
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found += [(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows, partitions=3):
    floats = [(i, v and [x if x is None else float(x) for x in v], *rest) for i, v, *rest in rows]
    vectors = spark.createDataFrame(floats, SCHEMA).repartition(partitions)
    return sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))


def made_up_vectors(seed, count=400, spread=1.0):
    """Invented vectors with few values, so that scores tie, then odd rows."""
    pick = random.Random(seed)
    rows = [(i, [pick.choice([-1, -.5, 0, .25, .5, 1]) * spread + pick.choice([0, 0, .01]) for _ in range(4)],
             pick.choice([0, 0, 0, 1, 2]), "clash", 0) for i in range(count)]
    odd = [None, [1, None, 1, 1], [math.nan, 1, 1, 1], [math.inf, 1, 1, 1], [1, 1], [], [1, 1, 1, 1, 1]]
    rows += [(1000 + 10 * i, v, 1, "", 0) for i, v in enumerate(odd)]
    return rows + rows[:50] + [(2000, [1, 1, 1, 1], None, "", 0), (None, [1, 1, 1, 1], 1, "", 0), (2010, [1, 1, 1, 1], 77, "", 0)]


@pytest.mark.parametrize("spread", [1.0, 3e5])
def test_equals_all_pairs(spark, spread):
    rows = made_up_vectors(1, spread=spread)
    expected = by_hand(rows)
    assert len(expected) > 300
    assert mined(spark, rows) == expected


def test_several_sets_of_anchors(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_VALUES", 60)
    rows = made_up_vectors(2)
    assert mined(spark, rows) == by_hand(rows)


def test_reading_stops_early_and_loses_nothing():
    """Candidates in tight groups: most blocks are left after few rows, or none."""
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, 16)) * 60
    vectors = np.floor(centres[np.repeat(np.arange(20), 500)] + pick.normal(size=(10_000, 16)))
    labels = np.arange(10_000) % 3
    anywhere = np.full((100, 1), np.inf)
    search = module._Search(np.arange(100) * 100, labels[::100], vectors[::100], -anywhere, anywhere, True, 5)
    depths = []
    for start in range(0, 10_000, 500):
        block = module._Block(np.arange(start, start + 500), labels[start:start + 500], vectors[start:start + 500])
        needs = np.maximum(search.low, search.scores[:, :, -1]).min(axis=1)
        depths.append(block.stopping_depths(search.vectors, needs.astype(float)))
        search.add(block)
    assert (np.array(depths) == 0).mean() > .5
    for anchor in range(100):
        scores = vectors @ vectors[anchor * 100]
        others = [i for i in np.lexsort([np.arange(10_000), -scores]) if labels[i] == labels[anchor * 100] and i != anchor * 100]
        assert search.found[anchor, 0].tolist() == others[:5]


def test_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1, "", 0)]) == []
    assert mined(spark, [(10, [1.0], 1, "", 0)]) == []
    assert mined(spark, [(10, None, 1, "", 0), (20, [], 1, "", 0)]) == []
