"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of vectors rounded to whole numbers, so they are exact.
Each row keeps its angles to a few reference directions. By the triangle inequality
they bound the angle between any two rows, and with the rows' lengths the score.
Rows are searched in windows of similar direction; a window is scored only for those
anchors whose bounds overlap the scores that can still count.

Anchors are a stated share of the rows, searched in blocks against all rows: a task holds
one block of searches and reads its share of the rows as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read, staged

DIRECTIONS = 8  # reference directions: rows of the table, sent to every task
LONGEST = 2.0**28  # of a rounded vector; products of longer ones with percentages may not fit a bigint
HELD = 1 << 22  # numbers in one block of searches, 32 MB
SHARE = 1 << 21  # rows that one task reads at most, about
WINDOW = 256  # rows that share their bounds
TILE = 1 << 20  # scores computed at once
SLACK = 1e-7  # radians, more than an arc cosine loses to rounding

ROW = "id bigint, label bigint, x array<int>, size double, home int, angles array<double>"
SEARCH = "anchor_id bigint, place int, positive_id bigint, positive_score bigint, low bigint, high bigint"


def matrix(lists: pd.Series | list, width: int, kind: type = np.float64) -> np.ndarray:
    """Lists as rows of one matrix; shorter ones end with zeros."""
    out = np.zeros((len(lists), width), kind)
    for at, values in enumerate(lists):
        out[at, :len(values)] = values
    return out


def rounded(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, x`` of the rows that take part, with ``x`` each component times ``scale``, rounded down."""
    value = F.col("embedding").cast("array<double>")
    fits = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
            & F.forall(value, lambda c: F.coalesce(F.abs(c * scale) < LONGEST, F.lit(False)) & ~F.isnan(c))
            & (F.aggregate(value, F.lit(0.0), lambda s, c: s + F.pow(F.abs(c * scale) + 1, F.lit(2.0))) < LONGEST**2))
    return rows.filter(fits).select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                                    F.transform(value, lambda c: F.floor(c * scale).cast("int")).alias("x"))


def with_angles(rows: DataFrame, width: int) -> DataFrame:
    """Adds the length of ``x``, its angles to the reference directions, and the number of the nearest one.

    The directions are the rows with the least hashes of their ids, of any table the same number.
    """
    drawn = rows.filter(F.exists("x", lambda c: c != 0)).orderBy(F.xxhash64("id"), "id", "x").limit(DIRECTIONS).collect()
    to = matrix([r.x for r in drawn], width) if drawn else np.ones((1, width))
    to /= np.maximum(np.linalg.norm(to, axis=1, keepdims=True), 1e-300)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = matrix(batch["x"], width)
            size = np.linalg.norm(x, axis=1)
            angles = np.arccos(np.clip(x @ to.T / np.maximum(size, 1)[:, None], -1, 1))
            yield batch.assign(size=size, home=angles.argmin(1).astype(np.int32), angles=list(angles))

    return rows.mapInPandas(measure, ROW)


class Searches:
    """Searches for the ``most`` highest-scoring rows of equal or other label between two scores; ties go to smaller ids."""

    def __init__(self, asked: pd.DataFrame, width: int, equal: bool, most: int):
        self.asked, self.width, self.equal, self.most = asked.sort_values(["id", "place"], ignore_index=True), width, equal, most
        asked = self.asked
        # Searches of one anchor share its vector.
        new = np.r_[True, asked["id"].to_numpy()[1:] != asked["id"].to_numpy()[:-1]] if len(asked) else np.zeros(0, bool)
        self.anchor = np.cumsum(new) - 1
        own = asked[new]
        self.x, self.size, self.angles = matrix(own["x"], width), own["size"].to_numpy(), np.array(own["angles"].to_list())
        self.id, self.label = asked["id"].to_numpy(), asked["label"].to_numpy()
        self.least, self.high = asked["low"].to_numpy().copy(), asked["high"].to_numpy()
        self.found = [np.zeros(0, np.int64)] * 3  # number of the search, score and id of what it found
        self.new: list[tuple[np.ndarray, ...]] = []

    def look(self, rows: pd.DataFrame) -> None:
        """Search some rows, which come sorted by label and direction."""
        x, ids, labels = matrix(rows["x"], self.width), rows["id"].to_numpy(), rows["label"].to_numpy()
        sizes, angles = rows["size"].to_numpy(), np.array(rows["angles"].to_list())
        for start in range(0, len(rows), WINDOW):
            own = slice(start, start + WINDOW)
            most, least = self.bounds(angles[own].min(0), angles[own].max(0), sizes[own].min(), sizes[own].max())
            worth = (most[self.anchor] >= self.least) & (least[self.anchor] <= self.high)
            if self.equal:
                worth &= (self.label >= labels[own].min()) & (self.label <= labels[own].max())
            worth = np.flatnonzero(worth)
            for part in np.array_split(worth, len(worth) * WINDOW // TILE + 1):
                if len(part):
                    self.score(part, x[own], ids[own], labels[own], sizes[own].max())

    def bounds(self, low: np.ndarray, high: np.ndarray, short: float, long: float) -> tuple[np.ndarray, np.ndarray]:
        """Most and least score of each anchor with any row whose angles and length lie in these ranges."""
        near = np.maximum(np.maximum(low - self.angles, self.angles - high).max(1) - SLACK, 0)
        far = np.minimum(np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(1) + SLACK, np.pi)
        most, least = np.cos(near) * self.size, np.cos(far) * self.size
        slack = 1 + 1e-9 * self.size * long
        return np.maximum(most * short, most * long) + slack, np.minimum(least * short, least * long) - slack

    def score(self, part: np.ndarray, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, long: float) -> None:
        anchors, at = np.unique(self.anchor[part], return_inverse=True)
        if self.size[anchors].max() * long < 2**52:
            scores = (self.x[anchors] @ x.T).astype(np.int64)  # every partial sum is a whole number that a double holds
        else:
            scores = self.x[anchors].astype(np.int64) @ x.T.astype(np.int64)
        scores = scores[at]
        counts = (scores >= self.least[part, None]) & (scores <= self.high[part, None]) & (ids != self.id[part, None])
        counts &= (labels == self.label[part, None]) == self.equal
        search, row = np.nonzero(counts)
        self.new.append((part[search], scores[search, row], ids[row]))
        if sum(len(n[0]) for n in self.new) >= TILE:
            self.settle()

    def settle(self) -> None:
        """Keep the best of what was found, and the least score that can still replace one of them."""
        search, score, ids = (np.concatenate(x) for x in zip(self.found, *self.new, strict=True))
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        last = place == self.most - 1
        self.least[search[last]] = score[last]
        self.found, self.new = [x[place < self.most] for x in (search, score, ids)], []

    def results(self) -> pd.DataFrame:
        self.settle()
        search, score, ids = self.found
        return self.asked.loc[search, ["anchor_id", "place", "positive_id", "positive_score"]].assign(other_id=ids, score=score)


def search(asked: DataFrame, rows: DataFrame, width: int, equal: bool, most: int) -> DataFrame:
    """What each search in ``asked`` finds among all ``rows``, best first from ``rank`` 1."""
    spark = rows.sparkSession
    n_asked, n_rows = asked.count(), rows.count()
    blocks = max(-(-n_asked * width // HELD), 1)
    shares = max(-(-2 * spark.sparkContext.defaultParallelism // blocks), -(-n_rows // SHARE))

    def copied(own: Column, copies: int, to) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda n: to(own, n).cast("int")))

    # Cell b * shares + s holds block b of the searches and share s of the rows.
    block, share = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shares))
    dealt = asked.withColumn("cell", copied(block, shares, lambda b, n: b * shares + n)).unionByName(
        rows.withColumn("cell", copied(share, blocks, lambda s, n: n * shares + s)), allowMissingColumns=True)
    dealt = dealt.repartitionById(blocks * shares, "cell").drop("cell").sortWithinPartitions(F.col("anchor_id").isNull(), "label", "home", F.col("angles")[0])
    result = "anchor_id bigint, place int, positive_id bigint, positive_score bigint, other_id bigint, score bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, searches = [], None
        for batch in batches:  # searches come before rows
            own = batch.filter(batch["anchor_id"].is_valid())
            if own.num_rows:
                held.append(own)
            others = batch.filter(batch["anchor_id"].is_null())
            if others.num_rows and held:
                if searches is None:
                    searches = Searches(pa.Table.from_batches(held).to_pandas(), width, equal, most)
                searches.look(others.select(["id", "label", "x", "size", "angles"]).to_pandas())
        if searches is not None:
            yield pa.RecordBatch.from_pandas(searches.results(), preserve_index=False)

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return dealt.mapInArrow(run, result).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score, positive_rank`` for anchors in ``rows``.

    ``rows`` has ``vec_id``, ``label`` (a whole number) and ``embedding``; ``anchor`` says which of them are anchors, by ``vec_id``.
    A score is the inner product of two vectors after each component was multiplied by ``scale`` and rounded
    down. An anchor's positives are the ``positives`` highest-scoring other rows of its label; its hard negatives for
    each are the ``negatives`` highest-scoring rows of other labels with ``least`` to ``most`` percent of the positive's
    score. Ties go to smaller ids. A negative score has no such range, so it has no negatives.

    Rows without id, label or vector, with a null or non-finite component, or too long for exact scores (``LONGEST``)
    take no part. A shorter vector counts as if zeros followed. Rows that repeat an id each count as a row, but never
    as a partner of an anchor with that id; an anchor's id that repeats is searched once, with the least of its labels and vectors.
    """
    rows = rounded(rows, scale)
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1
    rows = staged(with_angles(rows, width), "angles")
    one = F.min(F.struct("label", "x", "size", "home", "angles")).alias("r")
    anchors = rows.withColumnRenamed("id", "vec_id").filter(anchor).groupBy(F.col("vec_id").alias("id")).agg(one).select("id", "r.*")
    none = F.lit(None).cast("bigint")
    every = anchors.withColumns({"anchor_id": F.col("id"), "place": F.lit(0), "positive_id": none, "positive_score": none,
                                 "low": F.lit(-(2**62)), "high": F.lit(2**62)})
    near = staged(search(every, rows, width, True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    percent = F.col("positive_score").cast("decimal(38,0)")
    ranges = near.withColumns({"low": F.ceil(percent * least / 100).cast("bigint"), "high": F.floor(percent * most / 100).cast("bigint")})
    asked = staged(ranges.filter("low <= high").join(anchors, F.col("anchor_id") == F.col("id")), "searches")
    return search(asked, rows, width, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"), F.col("place").alias("positive_rank"))


def mine_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh row's label has moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, location, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
