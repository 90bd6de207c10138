"""Near-duplicate documents by MinHash bands, odd sketches and exact shingle sets.

Documents with equal sets of word shingles are one class. Bands of MinHash
values bring similar classes together. An odd sketch holds the parity of the
hashed MinHash samples in a bitmap: the set bits of the XOR of two sketches
tell how many samples differ, most precisely for similar sets, so it discards
chance candidates before texts are read again. A second bitmap holds the parity
of the full set: it never shows more differences than there are, so it rules
pairs out for certain. What remains is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read, staged
from sensorlake.llm.components import connected_components

ROWS = 5
MISS = 1e-6  # chance that a pair at the threshold shares no band
SKETCH_WORDS = 8  # 64-bit words of an odd sketch
PARITY_WORDS = 16  # 64-bit words of a full set's parity bitmap


def band_count(threshold: float) -> int:
    """Bands needed for a pair at the threshold to share one but with a chance of ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold**ROWS))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; a text of fewer words is one shingle."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and the six ASCII separators only
    if not found:
        return np.empty(0, np.uint64)
    if len(known) > 1_000_000:
        known.clear()
    for word in set(found).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    h = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    width = min(width, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total + h[k:len(h) - width + 1 + k])
    return np.unique(total)


def _odd(hashes: np.ndarray, words: int) -> np.ndarray:
    """Parity bitmap: each hash flips one bit."""
    bits = (hashes % np.uint64(64 * words)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=64 * words) & 1).astype(np.uint8)).view(np.uint64)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64), kind))


def signatures(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per document the size and identity of its shingle set, its band keys and its two bitmaps."""
    bands = band_count(threshold)
    k = bands * ROWS
    rng = np.random.default_rng(7)
    factors, shifts = rng.integers(1, 2**63, k, np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, k, np.uint64)
    slots = np.arange(k, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            sizes, names, keys, sketches = [], [], [], []
            for text in batch["text"]:
                s = shingle_set(text.as_py(), width, known)
                sizes.append(len(s))
                if not len(s):
                    names.append(None)
                    keys.append(s)
                    sketches.append(s)
                    continue
                low = np.full(k, 2**64 - 1, np.uint64)
                for at in range(0, len(s), 512):
                    np.minimum(low, (s[at:at + 512, None] * factors + shifts).min(0), out=low)
                names.append(int(_mix(np.add.reduce(_mix(s + np.uint64(1)), keepdims=True))[0] >> np.uint64(1)))
                key = slots[:bands] + np.uint64(1)
                for row in low.reshape(bands, ROWS).T:
                    key = _mix(key + row)
                keys.append(key)
                sketches.append(np.r_[_odd(_mix(low + slots), SKETCH_WORDS), _odd(_mix(s), PARITY_WORDS)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                              _lists(keys, pa.int64()), _lists(sketches, pa.int64())],
                                             ["doc_id", "n_shingles", "name", "bands", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles bigint, name bigint, bands array<bigint>, sketch array<bigint>")


def _differing(a: Column, b: Column, words: range) -> Column:
    return reduce(lambda x, y: x + y, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in words])


def _alike(a: Column, b: Column, total: Column, percent: int) -> Column:
    """Whether two documents' bitmaps allow a link; ``total`` is the sum of their set sizes.

    The estimate from MinHash samples has six standard deviations of slack, so
    no true pair is lost; the bound from the full sets is exact.
    """
    threshold = percent / 100
    k, bits = band_count(threshold) * ROWS, 64 * SKETCH_WORDS
    lowest = threshold - 6 * math.sqrt(threshold * (1 - threshold) / k)
    most = math.ceil(bits / 2 * (1 - math.exp(-4 * k * (1 - lowest) / bits)))
    return ((_differing(a, b, range(SKETCH_WORDS)) <= most)
            & (_differing(a, b, range(SKETCH_WORDS, SKETCH_WORDS + PARITY_WORDS)) * (100 + percent) <= total * (100 - percent)))


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and full shingle set ``s`` of the documents in ``ids``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], _lists([shingle_set(t.as_py(), width, known) for t in part["text"]], pa.int64())], ["id", "s"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # The ids grow with the corpus, so they are joined by a shuffle at every size.
    return (docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(sets, f"id {kind}, s array<bigint>"))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` of document ids whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b")
            .withColumn("both", F.size(F.array_intersect("sa", "sb"))))
    return both.filter(100 * F.col("both") >= percent * (F.size("sa") + F.size("sb") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their shingle sets share ``percent`` of their union.
    ``component_id`` is the smallest id reachable over links; that document is kept.
    Texts without words link with nothing. Rows that share an id are one document.

    The classes of a band first meet the one of them that has most company over
    all bands, which is the one closest to what its near copies share. Only where
    a band still holds several components are those compared with each other,
    so a large group of near copies costs links, not pairs.
    """
    signed = staged(signatures(docs, width, percent / 100), "signatures")
    classes = staged(signed.filter("name IS NOT NULL").groupBy("name").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "classes")
    keyed = classes.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = staged(keyed.join(shared, "band"), "bands")
    company = keyed.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = keyed.join(company, "id").groupBy("band").agg(F.max_by("id", F.struct("company", "id")).alias("hub"))
    sets = staged(shingle_sets(docs, company.select(F.col("id").alias("doc_id")), width), "shingles")
    sketches = classes.groupBy("id").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))

    stars = (keyed.join(hubs, "band").filter("id != hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
             .join(sketches.withColumnsRenamed({"id": "a", "size": "m", "sketch": "x"}), "a")
             .join(sketches.withColumnsRenamed({"id": "b", "size": "n", "sketch": "y"}), "b")
             .filter(_alike(F.col("x"), F.col("y"), F.col("m") + F.col("n"), percent)).select("a", "b"))
    links = staged(confirm(stars, sets, percent), "links")
    groups = connected_components(links)
    placed = (keyed.join(groups.withColumnRenamed("id", "i"), F.col("id") == F.col("i"), "left")
              .select("band", "id", F.coalesce("component", "id").alias("group")))
    mixed = placed.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most")
    rest = staged(placed.join(mixed.select("band"), "band").join(sketches, "id"), "mixed")
    x, y = rest.alias("x"), rest.alias("y")
    across = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.group") < F.col("y.group"))
                     & _alike(F.col("x.sketch"), F.col("y.sketch"), F.col("x.size") + F.col("y.size"), percent))
              .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())
    more = confirm(staged(across, "pairs"), sets, percent)
    groups = connected_components(links.unionByName(more)).withColumnsRenamed({"id": "i"})
    homes = classes.select(F.col("name").alias("class"), "id").join(groups, F.col("id") == F.col("i"), "left").select(
        "class", F.coalesce("component", "id").alias("home"))
    return (signed.select("doc_id", "n_shingles", "name").join(homes, F.col("name") == F.col("class"), "left")
            .select("doc_id", "n_shingles", F.coalesce("home", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one whose id and text have the least hash.

    A document is an id and a text. Different texts that share an id, or have none, are documents of their own;
    repeated rows of one document stay once. Texts without words stay.
    """
    key = F.xxhash64("doc_id", "text")
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text")).filter("kept").select(F.col("doc_id").alias("__kept")).distinct()
    return (docs.withColumn("__key", key).join(kept, F.col("__key") == F.col("__kept"), "left_semi")
            .dropDuplicates(["__key", "doc_id"]).select(*docs.columns))


def group_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read(spark, location, "documents"), width=3, percent=85)
