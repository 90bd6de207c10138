"""Removing long byte strings that the corpus holds more than once.

Every 200-byte string has an anchor, the 32-byte string in it with the least
hash, so equal strings have equal anchors. Neighbouring strings with one
anchor are a run. Counting runs settles nearly all of them: an anchor found
once means no repeat, and equal runs repeat as a whole. Only runs that share
their anchor but not all of their bytes are sorted: their suffixes come in
buckets by anchor, one bucket at a time. Suffixes that agree in their first
73 bytes are told apart by the ranks of a difference-cover sample, so memory
is bounded by the size of a block of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read, staged

LENGTH, ANCHOR = 200, 32
BLOCK = 1 << 20  # string starts sorted at once
SCANNED = 1 << 18  # string starts whose anchors are found at once
WIDE = BLOCK // (LENGTH - ANCHOR + 1)  # a bucket of more different runs may outgrow a block: its strings are counted instead
PERIOD = 73
COVER = sorted({2**k % PERIOD for k in range(9)})  # every difference modulo 73 lies between two of these
STEP = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(11).integers(0, 2**64 - 1, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(STEP), n, 2**64))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32-byte and of the 200-byte strings at every start."""
    h, size, kept = BYTES[data], 1, {}
    while size < 128:
        h = h[:-size] * _power(size) + h[size:]
        size *= 2
        kept[size] = h
    n = len(data) - LENGTH + 1
    long = kept[128][:n] * _power(72) + kept[64][128:128 + n] * _power(8) + kept[8][192:192 + n]
    return kept[ANCHOR], _mix(long)


def find_runs(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with one anchor: document, first start, count, anchor hash and identity.

    ``data`` holds documents one after another, ``ends`` where each ends.
    """
    span = LENGTH - ANCHOR + 1
    for at in range(0, max(len(data) - LENGTH + 1, 0), SCANNED):
        part = data[at:at + SCANNED + LENGTH - 1]
        grams, whole = _hashes(part)
        # The place in the low bits makes the leftmost of equal hashes the anchor.
        least = (_mix(grams) & ~np.uint64(2 * SCANNED - 1)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(whole)], least[span - size:span - size + len(whole)])
        place = (least & np.uint64(2 * SCANNED - 1)).astype(np.int64)
        starts = np.arange(at, at + len(whole))
        doc = np.searchsorted(ends, starts, "right")
        fits = starts + LENGTH <= ends[np.minimum(doc, len(ends) - 1)]
        starts, doc, place, whole = starts[fits], doc[fits], place[fits], whole[fits]
        if not len(starts):
            continue
        first = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(doc) != 0)])
        last = np.r_[first[1:], len(starts)] - 1
        name = _mix(whole[first] + _mix(whole[last] + (last - first).astype(np.uint64)))
        yield doc[first], starts[first], last - first + 1, grams[place[first]], name


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts one after another, and where each text ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    return data[ends[0]:ends[-1]], ends[1:] - ends[0]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = _flat(batch["text"])
        begins = np.r_[0, ends[:-1]]
        for doc, start, count, anchor, name in find_runs(data, ends):
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(doc)), pa.array((start - begins[doc]).astype(np.int64)), pa.array(count.astype(np.int32)),
                 _signed(anchor), _signed(name)], ["key", "start", "n", "anchor", "name"])


def _offset_table() -> np.ndarray:
    """For places i, j modulo the period the least step that puts both on the cover."""
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for i in range(PERIOD):
        for j in range(PERIOD):
            table[i, j] = next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)
    return table


OFFSETS = _offset_table()


def repeated_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the ``starts`` begin a 200-byte string that another of them begins too.

    Suffixes are sorted by their first 73 bytes. Those that tie are sorted by
    the ranks of the cover sample at the step that takes both onto it.
    """
    data = np.r_[data, np.zeros(2 * LENGTH, np.uint8)]

    def strings(size: int, at: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(data, size)[at].view(f"S{size}").ravel()

    repeated = np.zeros(len(starts), bool)
    prefix = strings(PERIOD, starts)
    order = np.argsort(prefix, kind="stable")
    group = np.cumsum(np.r_[0, prefix[order][1:] != prefix[order][:-1]])
    del prefix
    sample = np.flatnonzero(np.isin(np.arange(len(data) - LENGTH) % PERIOD, COVER))
    text = strings(LENGTH, sample)
    by_text = np.argsort(text, kind="stable")
    rank = np.zeros(len(data), np.int64)
    rank[sample[by_text]] = np.cumsum(np.r_[0, text[by_text][1:] != text[by_text][:-1]])
    del text
    while len(order):  # a three-way quicksort of all ties at once
        first = np.r_[True, group[1:] != group[:-1]]
        heads = np.flatnonzero(first)
        size = np.diff(np.r_[heads, len(order)])
        alone = np.repeat(size == 1, size)
        order, group = order[~alone], group[~alone]
        if not len(order):
            break
        heads, size = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), size[size > 1]
        mine, pivot = starts[order], np.repeat(starts[order[heads + size // 2]], size)
        step = OFFSETS[mine % PERIOD, pivot % PERIOD]
        side = np.sign(rank[mine + step] - rank[pivot + step])
        # Strings that differ only after their 200th byte are equal too, and lie side by side.
        near = side != 0
        same = ~near
        same[near] = strings(LENGTH, mine[near]) == strings(LENGTH, pivot[near])
        many = np.repeat(np.add.reduceat(same.astype(np.int64), heads) > 1, size)
        repeated[order[same & many]] = True
        order, group, side = order[~same], group[~same], side[~same]
        again = np.argsort(group * 3 + side, kind="stable")
        order, group = order[again], (group * 3 + side)[again]
        group = np.cumsum(np.r_[0, group[1:] != group[:-1]]) if len(group) else group
    return repeated


def _sort_buckets(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches of the runs of some anchors, one block of buckets at a time."""
    rows = rows.sort_values("anchor", kind="stable")
    found, last = [], 0
    sizes, anchors = rows["n"].to_numpy().cumsum(), rows["anchor"].to_numpy()
    while last < len(rows):
        first, done = last, sizes[last - 1] if last else 0
        last = max(int(np.searchsorted(sizes, done + BLOCK // 4)), first + 1)
        last = int(np.searchsorted(anchors, anchors[last - 1], "right"))  # a bucket stays whole
        part = rows.iloc[first:last]
        data = np.frombuffer(b"".join(part["bytes"]), np.uint8)
        n = part["n"].to_numpy()
        begins = np.cumsum(np.r_[0, n[:-1] + LENGTH - 1])
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        again = repeated_suffixes(data, np.repeat(begins, n) + inside)
        found.append(pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), n), "start": np.repeat(part["start"].to_numpy(), n) + inside})[again])
    return _stretches(pd.concat(found))


def _stretches(starts: pd.DataFrame) -> pd.DataFrame:
    """Starts of repeated strings as stretches ``key, start, n`` of neighbours."""
    key, start = starts["key"].to_numpy(), starts["start"].to_numpy()
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)][:len(key)])
    return pd.DataFrame({"key": key[first], "start": start[first], "n": np.diff(np.r_[first, len(key)])})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key, start, n``: stretches of ``n`` starts of repeated strings, for documents ``key, text``."""
    runs = staged(docs.mapInArrow(_all_runs, "key bigint, start bigint, n int, anchor bigint, name bigint"), "runs")
    shared = (runs.groupBy(F.col("anchor").alias("a")).agg(F.count("*").alias("found"), F.min("name").alias("low"), F.max("name").alias("high"))
              .filter("found > 1").select("a", (F.col("low") == F.col("high")).alias("equal")))
    again = staged(runs.join(shared, F.col("anchor") == F.col("a")).drop("a"), "repeats")
    whole = again.filter("equal").select("key", "start", "n")
    mixed = again.filter("NOT equal")
    kinds = staged(mixed.groupBy("anchor", "name").agg(F.count("*").alias("found"), F.min(F.struct("key", "start", "n")).alias("one")), "kinds")
    twice = kinds.filter("found > 1").select(F.col("anchor").alias("a"), F.col("name").alias("b"))
    whole = whole.unionByName(mixed.join(twice, (F.col("anchor") == F.col("a")) & (F.col("name") == F.col("b"))).select("key", "start", "n"))
    wide = kinds.groupBy(F.col("anchor").alias("a")).agg((F.count("*") > WIDE).alias("wide"))
    picked = (kinds.join(wide, F.col("anchor") == F.col("a"))
              .groupBy(F.col("one.key").alias("k")).agg(F.collect_list(F.struct("anchor", "one.start", "one.n", "wide")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                data = text.encode()
                yield pa.RecordBatch.from_pylist([
                    {"anchor": r["anchor"], "key": key, "start": r["start"], "n": r["n"], "wide": r["wide"],
                     "bytes": data[r["start"]:r["start"] + r["n"] + LENGTH - 1]} for r in found],
                    pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("n", pa.int32()),
                               ("wide", pa.bool_()), ("bytes", pa.binary())]))

    pieces = staged(docs.join(picked, F.col("key") == F.col("k")).select("key", "text", "runs").dropDuplicates(["key"]).mapInArrow(
        cut, "anchor bigint, key bigint, start bigint, n int, wide boolean, bytes binary"), "pieces")
    total = pieces.filter("NOT wide").agg(F.sum("n")).first()[0] or 0
    shards = F.pmod(F.xxhash64("anchor"), F.lit(-(-total // BLOCK) * 4 + 1))
    sorted_ = pieces.filter("NOT wide").groupBy(shards.alias("shard")).applyInPandas(
        lambda rows: _sort_buckets(rows), "key bigint, start bigint, n int")
    # Strings of anchors in very many different runs: each start with its own string, counted before and after the shuffle.
    singles = pieces.filter("wide").select("key", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")).select(
        "key", (F.col("start") + F.col("i")).alias("start"), F.sha2(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)), 256).alias("s"))
    common = singles.groupBy(F.col("s").alias("t")).count().filter("count > 1")
    counted = singles.join(common, F.col("s") == F.col("t")).select("key", "start", F.lit(1).alias("n"))
    return whole.unionByName(sorted_).unionByName(counted)


def _remove(text: str | None, spans: list | None) -> tuple[bytes, int, int]:
    """The bytes left, the bytes removed and the number of stretches removed."""
    data = (text or "").encode()
    if not spans:
        return data, 0, 0
    left, at, removed = [], 0, []
    for start, end in sorted((s["start"], s["start"] + s["n"] + LENGTH - 1) for s in spans):
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], end)
        else:
            removed.append([start, end])
    for start, end in removed:
        left.append(data[at:start])
        at = end
    left.append(data[at:])
    kept = b"".join(left)
    return kept, len(data) - len(kept), len(removed)


def _with_cuts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` of its text."""
    key = F.xxhash64("doc_id", "text")
    spans = (repeated_spans(docs.filter(F.octet_length("text") >= LENGTH).select(key.alias("key"), "text"))
             .groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("start", "n")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_remove(t, s) for t, s in zip(batch["row"].field("text").to_pylist(), batch["spans"].to_pylist(), strict=True)]
            numbers = [pa.array([m[i] for m in made], pa.int64()) for i in (1, 2)]
            left = pa.array([m[0] for m in made], pa.binary())
            before = pa.array([len(m[0]) + m[1] for m in made], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], left, before, *numbers], ["row", "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    joined = rows.join(spans, F.col("key") == F.col("of"), "left").select("row", "spans")
    result = rows.select("row").schema.add("kept_bytes", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(remove, result)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``, in place of columns with these names.

    A byte goes if a 200-byte string over it begins anywhere else too, in the
    same document or another; no string reaches over the end of a document.
    Null texts are empty, and repeated rows are copies of each other like any.
    """
    new = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    return _with_cuts(docs).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new], *new)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; a character that lost some of its bytes goes too."""
    text, cut = F.col("row.text"), F.col("n_removed") > 0
    valid = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    left = F.when(F.contains(text, F.lit("�")), valid).otherwise(F.regexp_replace(valid, "�", ""))
    new = {"text": F.when(cut, left).otherwise(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut, F.length(left).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return _with_cuts(docs).select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def remove_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus holds twice."""
    cut = without_repeats(read(spark, location, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
