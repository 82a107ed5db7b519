"""Hard negatives against comparisons of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import hard_negatives as mining


def mined(rows, positives, negatives, low, high):
    usable = [(n, i, label, [math.floor(256 * x) for x in v]) for n, (i, label, v) in enumerate(rows)
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, anchor, label, v in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, m, other) for m, i, other, w in usable if m != n)
        for top, positive, _, _ in [s for s in scored if s[3] == label][:positives]:
            fits = [s for s in scored if s[3] != label and low * -top <= 100 * -s[0] <= high * -top][:negatives]
            out += [(anchor, positive, rank, i, -top, -s) for rank, (s, i, _, _) in enumerate(fits, 1)]
    return sorted(out)


def made_up(n, dims, size=1.0):
    rng = np.random.default_rng(n)
    rows = [(k, int(rng.integers(0, 4)), [float(np.float32(x)) for x in rng.normal(0.2, 0.3, dims) * size]) for k in range(n)]
    same = rows[11][2]
    rows += [(n + k, k % 3, same) for k in range(30)] + [(20, 1, same), (20, 1, same), (31, 2, same)]
    return rows + [(None, 1, same), (40, None, same), (50, 1, None), (60, 1, [None] * dims), (70, 1, [math.nan] * dims),
                   (80, 1, [math.inf] * dims), (90, 0, []), (100, 2, [0.0] * dims), (110, 1, [-x for x in same]), (120, 3, same[:2])]


@pytest.mark.parametrize("block, positives, negatives, low, high", [(4096, 5, 10, 30, 90), (16, 5, 10, 30, 90), (64, 2, 3, 0, 100)])
def test_equal_to_all_pairs(spark, monkeypatch, block, positives, negatives, low, high):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "BYTES_A_PASS", 3 * block * 8 * 6)
    rows = made_up(300, 6)
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("row", F.lit("x")).repartition(5).cache()
    got = mining.hard_negatives(frame, F.col("id") % 10 == 0, positives, negatives, low, high).collect()
    want = mined(rows, positives, negatives, low, high)
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_scores_beyond_floating_point(spark):
    rows = made_up(60, 3, size=3e5)
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").cache()
    assert sorted(map(tuple, mining.hard_negatives(frame, F.col("id") % 10 == 0).collect())) == mined(rows, 5, 10, 30, 90)


def test_no_anchors_or_rows(spark):
    frame = spark.createDataFrame(made_up(20, 3), "vec_id long, label int, embedding array<float>").cache()
    assert mining.hard_negatives(frame, F.lit(False)).isEmpty()
    assert mining.hard_negatives(frame.limit(0), F.col("id") % 10 == 0).isEmpty()
