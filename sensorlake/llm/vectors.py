"""Near-duplicate embeddings by an exact metric range join.

Unit vectors lie in the cell of their nearest pivot, and each cell is cut into
blocks of bounded size. By the triangle inequality two blocks can only hold links if
their pivots are no farther apart than the blocks reach, plus the join's
radius. Those pairs of blocks are joined, each on its own. Vectors travel packed,
once for each pair that their block is in, so no link is missed and no vector
is copied for every pivot that it lies near.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read, staged
from sensorlake.llm.components import connected_components

BLOCK = 1 << 15  # vectors in a block, about
NUMBERS = 1 << 21  # components of all vectors in a block, about
SMALL_BLOCK = 1 << 12  # blocks may be as small as this if there are few, so that all cores get some
FEW_BLOCKS = 8
MOST_PIVOTS = 256  # pivots are sent to every task: 256 vectors at most
TOGETHER = 1 << 11  # vectors on either side that are multiplied at once
PACKET = "cell int, reach double, first bigint, n int, keys binary, copies binary, vectors binary"


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.to_list(), dtype=np.float64)


def _packets(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The classes by cell, some thousand at a time, with their greatest distance from the pivot."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for start in range(0, len(rows), SMALL_BLOCK):
                some = rows.iloc[start:start + SMALL_BLOCK]
                x = _matrix(some["embedding"])
                far = np.sqrt(np.maximum(2 - 2 * _units(x) @ pivots.T, 0))
                cells, keys, copies = far.argmin(1), some["key"].to_numpy(), some["copies"].to_numpy()
                with np.errstate(over="ignore"):
                    short = x.astype(np.float32)
                x = short if (short == x).all() else x  # single precision where it loses nothing
                yield pd.DataFrame([(cell, far[own, cell].max(), keys[own][0], own.sum(), keys[own].tobytes(), copies[own].tobytes(), x[own].tobytes())
                                    for cell in np.unique(cells) for own in [cells == cell]],
                                   columns=["cell", "reach", "first", "n", "keys", "copies", "vectors"])

    return classes.select("key", "copies", "embedding").mapInPandas(pack, PACKET)


def _forest(linked: np.ndarray) -> list[tuple[int, int, bool]]:
    """Links that connect what all links between rows and columns connect: a row, and another row or a column (True)."""
    edges, rows, columns = [], linked.any(1), np.ones(linked.shape[1], bool)
    while rows.any():
        first = int(rows.argmax())
        front = np.array([first])
        rows[first] = False
        while len(front):
            reached = np.flatnonzero(linked[front].any(0) & columns)
            columns[reached] = False
            edges += [(first, c, True) for c in reached.tolist()]
            front = np.flatnonzero(linked[:, reached].any(1) & rows) if len(reached) else reached
            rows[front] = False
            edges += [(first, r, False) for r in front.tolist()]
    return edges


def _joined(packets: pd.DataFrame, length: int, pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, copies, unit vectors and distances from ``pivot`` of a block, nearest first."""
    keys, copies = (np.frombuffer(b"".join(packets[c]), np.int64) for c in ("keys", "copies"))
    x = _units(np.concatenate([np.frombuffer(v, np.float32 if len(v) == 4 * length * n else np.float64).reshape(n, length).astype(np.float64)
                               for v, n in zip(packets["vectors"], packets["n"], strict=True)]))
    far = np.sqrt(np.maximum(2 - 2 * x @ pivot, 0))
    order = np.argsort(far)
    return keys[order], copies[order].astype(np.float64), x[order], far[order]


def _links_between(left: tuple, right: tuple, least: float, same: bool) -> pd.DataFrame:
    """``a, b, n``: links that connect what the links between two blocks connect, and each vector's number of links."""
    (a, a_copies, x, a_far), (b, b_copies, y, b_far) = left, right
    radius = math.sqrt(max(2 - 2 * least, 0)) + 1e-6
    rough = least - 1e-5 - 1e-6 * x.shape[1]  # above the rounding of single precision
    x_short, y_short = x.astype(np.float32), y.astype(np.float32)
    a_links, b_links = np.zeros(len(a)), np.zeros(len(b))
    group = list(range(len(a) + (0 if same else len(b))))

    def top(at: int) -> int:
        while group[at] != at:
            group[at] = at = group[group[at]]
        return at

    edges = []
    for i in range(0, len(a), TOGETHER):
        for j in range(i if same else 0, len(b), TOGETHER):
            i_end, j_end = min(i + TOGETHER, len(a)), min(j + TOGETHER, len(b))
            if a_far[i] - b_far[j_end - 1] > radius or b_far[j] - a_far[i_end - 1] > radius:
                continue
            near = x_short[i:i_end] @ y_short[j:j_end].T >= rough
            rows, columns = np.flatnonzero(near.any(1)) + i, np.flatnonzero(near.any(0)) + j
            if not len(rows):
                continue
            linked = x[rows] @ y[columns].T >= least
            if same:
                linked &= rows[:, None] < columns
            a_links[rows] += linked @ b_copies[columns]
            b_links[columns] += a_copies[rows] @ linked
            shift = 0 if same else len(a)
            for row, other, is_column in _forest(linked):
                one, two = int(rows[row]), int(columns[other]) + shift if is_column else int(rows[other])
                if (one_top := top(one)) != (two_top := top(two)):
                    group[two_top] = one_top
                    edges.append((one, two))
    keys = a if same else np.concatenate([a, b])
    counts = a_links + b_links if same else np.concatenate([a_links, b_links])
    some = np.flatnonzero(counts)
    ends = np.array(edges, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": np.concatenate([keys[some], keys[ends[:, 0]]]),
                         "b": pd.array([None] * len(some) + keys[ends[:, 1]].tolist(), "Int64"),
                         "n": np.concatenate([counts[some], np.zeros(len(ends))]).astype(np.int64)})


def _found(classes: DataFrame, count: int, length: int, least: float) -> DataFrame:
    """``a, b, n`` of all classes, whose vectors have one ``length``: links that connect groups, and parts of the numbers of links."""
    spark = classes.sparkSession
    blocks = max(-(-count // BLOCK), -(-count * length // NUMBERS), min(FEW_BLOCKS, -(-count // SMALL_BLOCK)))
    size = -(-count // blocks)
    pivots = classes.select("embedding").orderBy(F.xxhash64("embedding")).limit(min(MOST_PIVOTS, blocks)).collect()
    pivots = _units(np.array([r[0] for r in pivots]))
    packets = staged(_packets(classes, pivots), "cells")
    before = F.sum("n").over(Window.partitionBy("cell").orderBy("first")) - F.col("n")
    places = staged(packets.select("cell", "first", "reach", "n", F.floor(before / size).alias("part")), "blocks")
    held = places.groupBy("cell", "part").agg(F.max("reach").alias("reach")).orderBy("cell", "part").collect()  # a row for each block
    cell, reach = np.array([r["cell"] for r in held]), np.array([r["reach"] for r in held])
    apart = np.linalg.norm(pivots[cell][:, None] - pivots[cell][None], axis=2)
    radius = math.sqrt(max(2 - 2 * least, 0)) + 1e-6
    pairs = np.argwhere(np.triu(apart <= reach[:, None] + reach + radius)).tolist()
    sides = [(held[block]["cell"], held[block]["part"], tile, block == left, block == right, held[right]["cell"])
             for tile, (left, right) in enumerate(pairs) for block in {left, right}]
    tiles = spark.createDataFrame(sides, "cell int, part bigint, tile int, is_left boolean, is_right boolean, pivot int")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        pivot, same = pivots[rows["pivot"].iloc[0]], bool((rows["is_left"] & rows["is_right"]).all())
        left = _joined(rows[rows["is_left"]], length, pivot)
        return _links_between(left, left if same else _joined(rows[rows["is_right"]], length, pivot), least, same)

    placed = packets.join(F.broadcast(places.select("cell", "first", "part")), ["cell", "first"]).join(F.broadcast(tiles), ["cell", "part"])
    return (placed.select("tile", "is_left", "is_right", "pivot", "n", "keys", "copies", "vectors")
            .repartition(min(len(pairs), 2000), "tile").groupBy("tile").applyInPandas(join, "a bigint, b bigint, n bigint"))


def links(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine in double precision is at least
    ``least``. Vectors that are null, empty or zero, or hold null or non-finite
    components, and vectors of different lengths link with nothing. Equal vectors are compared once.
    """
    whole = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(whole, lambda x: x != 0)
    valid = vectors.filter(F.coalesce(fine, F.lit(False))).select("vec_id", whole.alias("embedding"))
    classes = staged(valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .select(F.monotonically_increasing_id().alias("key"), "id", "copies", "embedding"), "vectors")
    lengths = classes.groupBy(F.size("embedding").alias("length")).count().collect()  # one row per vector length
    results = [_found(classes.filter(F.size("embedding") == row["length"]), row["count"], row["length"], least) for row in lengths]
    homes = classes.select("key", "id", F.col("embedding").alias("e"), "copies")
    if results:
        found = results[0]
        for more in results[1:]:
            found = found.union(more)
        found = staged(found, "links")
        groups = connected_components(found.filter("b IS NOT NULL").select("a", "b")).withColumnRenamed("id", "key")
        firsts = groups.join(classes.select("key", "id"), "key").groupBy("component").agg(F.min("id").alias("home"))
        groups = groups.join(firsts, "component").select("key", "home")
        counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
        homes = (homes.join(groups, "key", "left").join(counts, "key", "left")
                 .select("e", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("home", "id").alias("home")))
    else:
        homes = homes.select("e", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("home"))
    return (vectors.select("vec_id", whole.alias("embedding")).join(homes, F.col("embedding") == F.col("e"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("home", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def group_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return links(read(spark, location, "embeddings"))
