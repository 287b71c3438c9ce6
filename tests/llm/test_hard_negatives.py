"""Hard negatives against a plain ranking of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, rank int, size string"


def expected(rows):
    """All negatives by ranking every row for every anchor."""
    used = {}
    for id, vector, label, *_ in rows:
        if None in (id, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        used[id] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor, (label, own) in used.items():
        if anchor % 10:
            continue
        ranked = sorted(
            (-sum(x * y for x, y in zip(own, v)), id, other) for id, (other, v) in used.items() if len(v) == len(own)
        )
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            hard = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            found += [(anchor, positive, i + 1, n, -score, -s) for i, (s, n, _) in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("chunk", [4096, 16])
def test_negatives_match_a_plain_ranking(spark, monkeypatch, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", chunk)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", chunk)
    pick = np.random.default_rng(2)
    rows = [(i, (pick.integers(-8, 9, 11) / 8 + 0.3).tolist(), int(pick.integers(0, 3)), 1, "x") for i in range(160)]
    rows += [(200 + i, rows[10][1], i % 2, 1, "x") for i in range(30)]  # copies, so scores tie
    rows += [(300 + i, pick.random(3).tolist(), i % 2, 1, "x") for i in range(30)]  # another length
    odd = [None, [None, 1.0, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [0.0] * 3, []]
    rows += [(400 + 10 * i, v, 1, 1, "x") for i, v in enumerate(odd)] + [(500, [1.0] * 3, None, 1, "x"), (None, [1.0] * 3, 1, 1, "x")]
    found = hard_negatives.hard_negatives(
        spark.createDataFrame(rows + rows[:20], ROWS).repartition(3), F.col("vec_id") % 10 == 0
    )
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


@pytest.mark.parametrize("size, digits", [(8, 2), (13, 9), (64, 20)])
def test_scores_are_exact(size, digits):
    pick = np.random.default_rng(size)
    high = 1 << digits - 1
    anchors, others = pick.integers(-high, high, (7, size)), pick.integers(-high, high, (300, size))
    planes = [hard_negatives.bit_planes(x, digits) for x in (anchors, others)]
    assert (hard_negatives.from_planes(planes[0])[:, :size] == anchors).all()
    assert (hard_negatives.scores(*planes) == others @ anchors.T).all()


def test_no_rows_and_too_large_components(spark):
    none = spark.createDataFrame([], ROWS)
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    large = spark.createDataFrame([(0, [1e12], 1, 1, "x")], ROWS)
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives.hard_negatives(large, F.col("vec_id") % 10 == 0)
