"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives as mining

ROWS = "vec_id bigint, label int, embedding array<double>, score int, home string"


def every_pair(rows, positives, negatives):
    out, usable = [], [(i, l, np.floor(256 * np.array(v)).astype(np.int64)) for i, l, v in rows]
    for a, label, x in usable:
        if a % 10:
            continue
        scored = sorted((-int(x @ y), b, m) for b, m, y in usable if b != a)
        for p, b in [(-s, b) for s, b, m in scored if m == label][:positives]:
            near = [(-s, c) for s, c, m in scored if m != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(a, b, k, c, p, s) for k, (s, c) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [1 << 22, 64])
def test_equals_scoring_every_pair(spark, monkeypatch, held):
    monkeypatch.setattr(mining, "HELD", held)  # many blocks of searches
    monkeypatch.setattr(mining, "WINDOW", 16)
    monkeypatch.setattr(mining, "TILE", 200)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(n, n % 3, (centres[n % 6] * draw.uniform(0.2, 3) + draw.normal(size=8) * 0.3).tolist()) for n in range(240)]
    rows += [(n, n % 2, rows[7][2]) for n in range(300, 330)]  # ties
    rows += [(400, 1, [0.0] * 8), (410, 2, [0.0] * 8), (420, 9, [1.0] * 8)]
    # Rows that take no part, and extra columns with names that the operator uses itself.
    odd = [(500, None, rows[0][2]), (510, 1, None), (520, 1, [float("nan")] * 8), (530, 1, [1.0, None]), (540, 1, [1e300] * 8), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, 1, "h") for r in [*rows, *odd]], ROWS)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4).collect()
    assert sorted(tuple(r)[:6] for r in got) == every_pair(rows, 3, 4)


def test_odd_tables(spark):
    none = spark.createDataFrame([], ROWS)
    assert mining.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
    # A shorter vector counts as if zeros followed; a repeated anchor is searched once, its repeated positive counts twice.
    rows = [(0, 1, [1.0, 1.0], 0, ""), (0, 1, [1.0, 1.0], 0, ""), (1, 1, [2.0], 0, ""), (1, 1, [2.0], 0, ""), (2, 5, [1.0], 0, "")]
    got = mining.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert sorted((r.anchor_id, r.positive_id, r.positive_rank, r.negative_id, r.negative_score) for r in got) == [(0, 1, 1, 2, 65536), (0, 1, 2, 2, 65536)]


def test_long_vectors_are_scored_exactly(spark):
    big = 2.0**19  # times 256: the product of two needs more than a double's 53 bits
    rows = [(0, 1, [big, 1 / 256], 0, ""), (1, 1, [big, 3 / 256], 0, ""), (2, 2, [big / 2, 5 / 256], 0, "")]
    got = mining.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()
    assert [(r.positive_score, r.negative_score) for r in got] == [(2**54 + 3, 2**53 + 5)]
