"""Whitening of embeddings by the leading components of their covariance.

The covariance is never formed. A block of directions is multiplied by it in passes over
the data: each task multiplies its centred vectors with the block and back, and the small
products are added up in a tree. A Chebyshev polynomial of such passes damps the directions
of low variance, QR makes the block orthonormal again and Rayleigh-Ritz finds the components
in it, until what a further pass would change is below what double precision can tell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read, staged

SPARE = 3  # directions in the block for each component wanted
CERTAIN = 2e-14  # largest residual of a component, as a share of the greatest variance
ROUNDS = 200  # of filtering, after which a spectrum counts as one that can't be told apart
SPREAD = 18.0  # the logarithm of how much more one round may strengthen some wanted directions than others
PACKED = 1 << 20  # numbers in one packed block of vectors, 8 MB
LARGEST = 2.0**26  # of a component times the scale


def whole_numbers(rows: DataFrame, scale: int, shift: int) -> DataFrame:
    """``vec_id, x``: each component times ``scale``, rounded down, plus ``shift``, of the rows that take part."""
    value = F.col("embedding").cast("array<double>")
    rows = rows.filter(F.col("embedding").isNotNull() & F.forall(value, lambda c: F.coalesce(F.abs(c * scale) < LARGEST, F.lit(False)) & ~F.isnan(c)))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    full = F.concat(value, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(value)))
    return rows.select("vec_id", F.transform(full, lambda c: F.floor(c * scale).cast("bigint") + shift).alias("x"))


def vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def packed(fit: DataFrame) -> DataFrame:
    """The vectors in ``x`` as few binary values, which later passes read quickly."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            rows = np.concatenate(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([len(rows)], pa.int64()), pa.array([rows.tobytes()], pa.binary())], ["n", "block"])

        for batch in batches:
            if batch.num_rows:
                held.append(vectors(batch["x"]))
            if sum(x.size for x in held) >= PACKED:
                yield block()
        if held:
            yield block()

    return fit.select("x").mapInArrow(pack, "n bigint, block binary")


def summed(blocks: DataFrame, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``term`` over all blocks of vectors: added up in each task, then over the tasks in a tree."""
    def add(rows: Iterator) -> Iterator[np.ndarray]:
        total = None
        for row in rows:
            own = term(np.frombuffer(row.block, np.int64).reshape(row.n, -1))
            total = own if total is None else total + own
        if total is not None:
            yield total

    parts = blocks.rdd.mapPartitions(add)
    return parts.treeReduce(np.add, depth=1 if parts.getNumPartitions() <= 64 else 2)


class Centre:
    """The mean of some whole-number vectors, kept as a whole and a fraction so that differences lose nothing to rounding."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.whole, self.rest = n, sums // n, sums % n

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """For each vector the exact sum over its dimensions of (n * x - sum) squared."""
        off = x - self.whole
        squares, mixed, rest = (off * off).sum(1).tolist(), (off * self.rest).sum(1).tolist(), sum(r * r for r in self.rest.tolist())
        return [Decimal(self.n * self.n * a - 2 * self.n * b + rest) for a, b in zip(squares, mixed, strict=True)]


def components(times: Callable[[np.ndarray], np.ndarray], width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` leading variances, falling, and their unit directions, of a covariance known by its products.

    Directions without variance aren't components. Raises an error if the residuals don't get small in ``ROUNDS`` rounds.
    """
    size = min(width, SPARE * most)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    for _ in range(ROUNDS):
        product = times(block)
        variance, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        variance, turn = variance[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = min(most, size)
        if np.linalg.norm(product - block * variance, axis=0)[:wanted].max() <= CERTAIN * max(variance[0], 0) * math.sqrt(width):
            keep = np.flatnonzero(variance[:wanted] > 1e-12 * variance[0])
            return variance[keep], block[:, keep]
        block = np.linalg.qr(filtered(times, block, max(variance[-1], 1e-12 * variance[0]), variance[0]))[0]
    raise ArithmeticError(f"components not certain after {ROUNDS} rounds")


def filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, top: float) -> np.ndarray:
    """The block after a Chebyshev polynomial that keeps directions with variance from 0 to ``low`` small and lets others grow.

    Its degree is the highest that still leaves the weakest wanted direction visible beside the strongest.
    """
    half = low / 2
    degree = max(int(SPREAD / math.acosh(max(top / half - 1, 1.0 + 1e-9))), 1)
    first = scale = half / (top - half)  # keeps the numbers near 1
    last, now = block, (times(block) - half * block) * (first / half)
    for _ in range(min(degree, 40) - 1):
        following = 1 / (2 / first - scale)
        last, now = now, 2 * (times(now) - half * now) * (following / half) - scale * following * last
        scale = following
    return now


def whiten(rows: DataFrame, most: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Every vector of ``rows`` (``vec_id``, ``embedding``) on up to ``most`` leading components, scaled to unit variance.

    Returns a row for each vector and component: ``vec_id``; ``component`` from 1 by falling variance; ``n``, the number of different
    vectors; ``deviation decimal(38,0)``, the exact sum over dimensions of (n * x - sum) squared; ``whitened``; ``explained``, the
    component's share of all variance; and ``identity_error``, how far the covariance of the whitened vectors is from the identity.
    Components become whole numbers first (``scale``, ``shift``), and each different vector counts once in means and covariances.

    Null vectors and those with null, non-finite or huge components (``LARGEST``) are left out. A shorter vector counts as if
    zeros followed. Repeated rows and ids each give their rows. Without two different vectors there's no component and no row.
    """
    rows = whole_numbers(rows, scale, shift)
    result = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    blocks = staged(packed(rows.select("x").distinct()), "vectors")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if n < 2:
        return rows.sparkSession.createDataFrame([], result)
    centre = Centre(n, summed(blocks, lambda x: x.sum(0)))

    def times(block: np.ndarray) -> np.ndarray:
        def term(x: np.ndarray) -> np.ndarray:
            own = centre.centred(x)
            return own.T @ (own @ block)
        return summed(blocks, term) / n

    variance, directions = components(times, len(centre.whole), most)
    onto = directions / np.sqrt(variance)
    every = float(summed(blocks, lambda x: np.square(centre.centred(x)).sum())) / n

    def products(x: np.ndarray) -> np.ndarray:
        own = centre.centred(x) @ onto
        return own.T @ own

    error = float(np.abs(summed(blocks, products) / n - np.eye(len(variance))).max())
    count = len(variance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = vectors(batch["x"])
            each = pa.array(np.repeat(np.arange(len(x)), count))
            every_row = len(x) * count
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(every_row, n)),
                 pa.array(centre.deviations(x), pa.decimal128(38, 0)).take(each), pa.array((centre.centred(x) @ onto).ravel()),
                 pa.array(np.tile(variance / every, len(x))), pa.array(np.full(every_row, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, result)


def as_bigint(exact: Column) -> Column:
    """A whole decimal as a bigint; null beyond a bigint's range."""
    return exact.try_cast("bigint")


def whiten_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings on the 16 leading components of their covariance."""
    return whiten(read(spark, location, "embeddings")).withColumn("deviation", as_bigint(F.col("deviation")))
