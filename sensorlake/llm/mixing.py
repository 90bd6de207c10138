"""Mixing sources to target weights by dependent rounding.

Each source should give the mix a target number of words. A document is taken
``target / source size`` times on average, which is rarely a whole number. Two
documents with fractional copies trade probability mass, weighted by size,
until one of them is whole; the expected copies of each document and the words
of the source stay as they were. Groups of documents are rounded independently
and leave one fractional document each. Those meet in the next level of a
reduction tree, until one is left per source: the words taken from a source
miss its target by less than one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import let, read, staged, words

MAX_COPIES = 3
GROUP = 128  # fractional documents rounded by one call, and the fan-in of the tree


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` in words for each source.

    Sources in code-point order, null last, take the weights in turn. No target
    exceeds ``MAX_COPIES`` times the source's size; what is cut off is shared
    among the others by weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
               .withColumn("most", MAX_COPIES * F.col("source_size")))
    # Filling by weight: the sources that fill up first are those with the least room per weight.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (sources.withColumn("level", level)
            .withColumn("fits", F.col("level") * F.col("weight") <= F.col("most"))
            # The level at the first source that doesn't fill up holds for all after it.
            .withColumn("level", F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(
                by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("source", "source_size", "n_docs",
                    F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")),
                               F.col("most").cast("double")).alias("target")))


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Trade mass between documents until one at most is fractional; the order and the seed depend on the rows only."""
    rows = rows.sort_values(["pick", "doc_id", "size"], kind="stable").reset_index(drop=True)
    share, mass = rows["share"].to_numpy(copy=True), rows["mass"].to_numpy(dtype=float)
    draws = np.random.default_rng(int(rows["pick"].iloc[0]) & (2**63 - 1)).random(len(rows))
    held = 0
    for other in range(1, len(rows)):
        if share[held] in (0.0, 1.0):
            held = other
            continue
        a, b, ratio = share[held], share[other], mass[held] / mass[other]
        up, down = min(1 - a, b / ratio), min(a, (1 - b) / ratio)
        if draws[other] * (up + down) < down:
            a, b = (1.0, b - up * ratio) if 1 - a <= b / ratio else (a + up, 0.0)
        else:
            a, b = (0.0, b + down * ratio) if a <= (1 - b) / ratio else (a - down, 1.0)
        share[held], share[other] = a, min(max(b, 0.0), 1.0)
        if a in (0.0, 1.0):
            held = other
    rows["share"] = share
    return rows


def copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, n_rows, source_size, target, copies``: one row for
    each distinct ``doc_id``, ``source`` and word count; ``n_rows`` repeated rows are taken
    together. Null ids and sources are values like others. Texts without words are
    taken 0 times. The same documents give the same mix however they are partitioned.
    """
    size = let(words(F.col("text")), lambda w: F.size(w).cast("long"))
    sizes = staged(docs.select("doc_id", "source", size.alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
                   .withColumn("mass", F.col("size") * F.col("n_rows")), "mix-sizes")
    targets = staged(source_targets(sizes.select("source", F.col("mass").alias("size"))), "mix-targets")
    keep = ["doc_id", "source", "size", "n_rows", "mass", "source_size", "target"]
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(MAX_COPIES)))
    units = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", F.when(F.col("mass") > 0, rate).otherwise(0.0))
             .select(*keep, F.floor("rate").cast("long").alias("whole"), (F.col("rate") % 1).alias("share"),
                     F.xxhash64("doc_id", "source", "size").alias("pick"),
                     F.pmod(F.xxhash64("size", "doc_id"), F.ceil(F.col("n_docs") / GROUP)).alias("part")))
    done = [units.filter("share = 0")]
    left = units.filter("share > 0")
    groups = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP)
    while groups:
        level = staged(left.groupBy("source", "part").applyInPandas(_round_group, left.schema), "mix-level")
        done.append(level.filter("share IN (0, 1)"))
        left = level.filter("share > 0 AND share < 1").withColumn("part", F.floor(F.col("part") / GROUP))
        groups = 0 if groups == 1 else -(-groups // GROUP)
    # One fractional document per source is left: its own hash is the last draw.
    draw = F.pmod("pick", F.lit(1 << 20)) / float(1 << 20)
    done.append(left.withColumn("share", F.when(draw < F.col("share"), 1.0).otherwise(0.0)))
    every = done[0]
    for rows in done[1:]:
        every = every.unionByName(rows)
    return every.select("doc_id", "source", "size", "n_rows", "source_size", "target",
                        (F.col("whole") + F.col("share").cast("long")).alias("copies"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``."""
    taken = copies(docs).filter("copies > 0").select(
        *[F.col(c).alias(f"__{c}") for c in ("doc_id", "source", "size", "copies")])
    size = let(words(F.col("text")), lambda w: F.size(w).cast("long"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.col("source").eqNullSafe(F.col("__source"))
                      & (size == F.col("__size")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return (copies(read(spark, location, "documents"))
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))
