"""Hard negatives against sorting all candidates of every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives

VECTORS = "id long, label int, vector array<double>"


@pytest.mark.parametrize("high", [1, 100, 2**20])
def test_lookups_give_inner_products(high):
    rng = np.random.default_rng(high)
    anchor, rows = rng.integers(-high, high, 21), rng.integers(-high, high, (50, 21))
    assert (hard_negatives.scores(anchor, hard_negatives.bit_planes(rows)) == rows @ anchor).all()


def brute_force(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, vector in (r for r in usable if r[0] % 10 == 0):
        scored = sorted(((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, other, v in usable if i != anchor))
        for positive, name, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            yield from ((anchor, name, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(hard, 1))


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 12))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + 0.6 * rng.standard_normal(12)).round(1).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(30)]  # ties
    rows += [(1000, 1, None), (1010, None, rows[1][2]), (1020, 1, [float("nan")] * 12), (1030, 2, [None] * 12), (1040, 1, rows[5][2][:7]), (1050, 0, [])]
    df = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(df.repartition(3), F.col("id") % 10 == 0).collect()
    want = sorted(brute_force(rows))
    assert len(want) > 500 and sorted(map(tuple, found)) == want


def test_odd_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    # Without an id; and a repeated row, which counts twice.
    rows = [(None, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (3, 2, [0.5, 0.0]), (3, 2, [0.5, 0.0])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("id").isNull())
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in found.collect()) == [(None, 2, 1, 3), (None, 2, 2, 3)]
