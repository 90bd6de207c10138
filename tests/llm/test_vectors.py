"""Embeddings are joined without copying each to all the cells that it lies near."""

from __future__ import annotations

import numpy as np

from sensorlake.llm import vectors

ROWS = "vec_id bigint, embedding array<double>"


def test_vectors_without_clusters_are_packed_once(spark):
    draw = np.random.default_rng(5)  # made-up vectors that point everywhere, so each lies near every boundary
    x = draw.normal(size=(600, 64))
    classes = spark.createDataFrame([(n, 1, v) for n, v in enumerate(x.tolist())], "key bigint, copies bigint, embedding array<double>")
    packets = vectors._packets(classes, vectors._units(x[:40])).collect()
    assert sum(p["n"] for p in packets) == 600
    assert sorted(key for p in packets for key in np.frombuffer(p["keys"], np.int64)) == list(range(600))


def test_vectors_without_an_id_are_linked(spark):
    near = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [1.0, 0.02, 0.0]]
    rows = [(None, near[0]), (None, near[1]), (4, near[2]), (7, [0.0, 1.0, 0.0])]
    got = vectors.links(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 2, 4), (0, 2, 4), (4, 2, 4), (7, 0, 7)]
