"""A quality classifier: how surprising a text is to a model of trusted text.

The model is an interpolated modified Kneser-Ney model over strings of five
characters. It's a table with a row for each string in the corpus, so it grows
with the corpus, and it's never gathered in one place. Documents are dealt to
parts; each part asks the table for the strings that its documents hold,
each string once, and scores the documents with the answers. The parts form two
folds, and trusted text of one fold makes the model for the other: no text is
judged by a model that has seen it, so trusted and other text compare. A document
is rejected if its perplexity lies outside the range of trusted text in its language.

A string is one number: twelve bits for each character. The scripts below code
point 4096, from Latin to Tibetan, keep their characters apart; later characters share
those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import let_go, read, staged

ORDER = 5
BITS = 12  # for each character
OUTSIDE = 0.001  # share of trusted text that may lie beyond either end of a language's range
PRIOR = 300  # characters of average text added to each document, so that short ones aren't judged by chance
TOGETHER = 1 << 20  # characters whose strings are numbered at once
PACKED = 1 << 24  # bytes of rows that a task packs at once
PART = 1 << 26  # characters in a part, about; a task holds the different strings of one part


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different strings of five characters, and the number of the one that ends at each character of the texts.

    Every text starts after four spaces.
    """
    pad = " " * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = (points ^ (points >> BITS) * 2654435761) & ((1 << BITS) - 1)
    size = len(points) - len(pad)
    keys = np.zeros(size, np.int64)
    for at in range(ORDER):
        keys = keys << BITS | points[at:at + size]
    sizes = [len(text) for text in texts]
    # Between two texts stand the spaces before the second one.
    numbers, different = pd.factorize(keys[np.arange(sum(sizes)) + np.repeat(np.arange(len(texts)) * len(pad), sizes)])
    return different, numbers


def pack(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each packet, one packet at a time, and the part they belong to."""
    for batch in batches:
        for part, packet in zip(batch["part"].to_pylist(), batch["packet"], strict=True):
            yield part, pa.ipc.open_stream(packet.as_buffer()).read_all()


def packets(rows: DataFrame) -> DataFrame:
    """``part, packet``: ``rows`` packed by their column ``part``."""
    names = [c for c in rows.columns if c != "part"]

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        part = table["part"].to_numpy()
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        each = [pack(table.select(names).take(pa.array(at))) for at in np.split(order, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(each, pa.binary())], ["part", "packet"])

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(x.nbytes for x in held) >= PACKED:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return rows.mapInArrow(by_part, "part int, packet binary")


def deal(first: DataFrame, second: DataFrame, parts: int) -> DataFrame:
    """Packets of both, each at the partition that its ``part`` names, with those of ``first`` before those of ``second``.

    Everything here stays with DataFrames: steps on RDDs have Python workers of their own,
    which an executor would hold in memory beside those of all other steps.
    """
    both = packets(first).withColumn("turn", F.lit(0)).unionByName(packets(second).withColumn("turn", F.lit(1)))
    return both.repartitionById(parts, "part").sortWithinPartitions("turn").select("part", "packet")


def together(packets: Iterator[pa.Table]) -> Iterator[tuple[pa.Table, list[str]]]:
    """The documents of each packet, and their texts, some at a time."""
    for packet in packets:
        texts = [text or "" for text in packet["text"].to_pylist()]
        groups = np.cumsum([len(text) for text in texts]) // TOGETHER
        starts = np.unique(groups, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
            yield packet.slice(start, end - start), texts[start:end]


def added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, each once, with the sums of their counts."""
    keys, numbers = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(numbers, np.concatenate([c for _, c in found]), len(keys))


def count_grams(dealt: DataFrame) -> DataFrame:
    """``part, gram, c``: the strings in each part's documents and how often trusted ones hold them, which may be never.

    ``dealt`` has the ids ``t`` of trusted documents before the documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        good: set = set()
        part = 0

        def documents() -> Iterator[pa.Table]:
            nonlocal part
            for part, rows in unpacked(batches):
                if "text" in rows.column_names:
                    yield rows
                else:
                    good.update(rows["t"].to_pylist())

        found: list[tuple[np.ndarray, np.ndarray]] = []
        for docs, texts in together(documents()):
            different, numbers = grams(texts)
            weights = np.repeat([float(x in good) for x in docs["doc_id"].to_pylist()], [len(x) for x in texts])
            found.append((different, np.bincount(numbers, weights, len(different))))
            if sum(len(k) for k, _ in found[1:]) > max(1 << 20, len(found[0][0])):
                found = [added(found)]
        if found:
            keys, counts = added(found)
            own = pa.table({"part": np.full(len(keys), part, np.int32), "gram": keys, "c": counts.astype(np.int64)})
            yield from own.to_batches(1 << 16)

    return dealt.mapInArrow(count, "part int, gram bigint, c bigint")


def train(counts: DataFrame) -> DataFrame:
    """``fold, gram, surprise``: nats of the last character after the others, for every string in ``counts``.

    ``counts`` has ``fold``, ``gram`` and ``c``, 0 for strings that the fold's trusted text doesn't hold.
    Each fold has a model of its own. Without any trusted text every character is equally likely.
    """
    def end(order: int) -> Column:
        """The last ``order`` characters of a string."""
        return F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))

    levels = [staged(counts, "grams")]
    for order in range(ORDER - 1, 0, -1):  # shorter strings count the different characters before them
        shorter = levels[-1].groupBy("fold", end(order).alias("gram")).agg(F.count_if(F.col("c") > 0).alias("c"))
        levels.append(staged(shorter, "grams"))
    characters = max(levels[-1].select("gram").distinct().count(), 1)
    likely = None
    for order, counted in enumerate(reversed(levels), 1):
        n = [x or 0 for x in counted.agg(*[F.count_if(F.col("c") == k) for k in (1, 2, 3, 4)]).first()]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
        cut = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) if n[k - 1] else y for k in (1, 2, 3)]
        off = F.when(F.col("c") == 0, 0.0).when(F.col("c") == 1, cut[0]).when(F.col("c") == 2, cut[1]).otherwise(cut[2])
        context = Window.partitionBy("fold", F.shiftright("gram", BITS))  # at most 4096 characters follow one
        rows = counted.withColumn("off", off).withColumns({"total": F.sum("c").over(context), "spread": F.sum("off").over(context)})
        rows = rows.withColumn("end", end(order - 1))
        rows = rows.withColumn("less", F.lit(1 / characters)) if likely is None else rows.join(likely, ["fold", "end"])
        seen = (F.col("c") - F.col("off") + F.col("spread") * F.col("less")) / F.col("total")
        likely = rows.select("fold", F.col("gram").alias("end"), F.when(F.col("total") > 0, seen).otherwise(F.col("less")).alias("less"))
    return likely.select("fold", F.col("end").alias("gram"), (-F.log(F.greatest("less", F.lit(1e-12)))).cast("float").alias("surprise"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, mark, n, surprise``: characters of each document and their summed surprise to a model of other, ``trusted`` ones.

    ``mark`` tells rows with one id and different texts or languages apart.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(2 * docs.sparkSession.sparkContext.defaultParallelism, characters // PART)
    kind = docs.schema["doc_id"].dataType

    def part(*of: Column) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(parts)).cast("int").alias("part")

    # Documents without an id are dealt by their text, so that they don't meet in one part.
    documents = docs.select(part("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), "doc_id", "lang", row_mark(), "text")
    labels = trusted.select(F.col("t").cast(kind).alias("t")).select(part("t", F.lit(None).cast("string")), "t")
    asked = staged(count_grams(deal(labels, documents, parts)), "part-grams", free=True)
    fold = F.col("part") % 2
    counts = asked.groupBy("gram").agg(*[F.sum(F.when(fold != k, F.col("c")).otherwise(0)).alias(f"c{k}") for k in (0, 1)])
    model = train(counts.select("gram", F.posexplode(F.array("c0", "c1")).alias("fold", "c")))
    answers = asked.select("part", fold.alias("fold"), "gram").join(model, ["fold", "gram"]).select("part", "gram", "surprise")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        held: list[pa.Table] = []
        keys, surprise = np.zeros(0, np.int64), np.zeros(0, np.float32)  # a part may hold empty texts only
        for _, rows in unpacked(batches):  # answers come before documents
            if "text" not in rows.column_names:
                held.append(rows)
                continue
            if held:
                table = pa.concat_tables(held)
                held.clear()
                order = np.argsort(table["gram"].to_numpy())
                keys, surprise = table["gram"].to_numpy()[order], table["surprise"].to_numpy()[order]
            for own, texts in together(iter([rows])):
                different, numbers = grams(texts)
                sizes = np.array([len(x) for x in texts], np.int64)
                each = surprise[np.searchsorted(keys, different)].astype(np.float64)[numbers] if len(different) else np.zeros(0)
                sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), each, len(sizes)).astype(np.float64)  # whole numbers if all are empty
                yield from own.drop_columns("text").append_column("n", pa.array(sizes)).append_column("surprise", pa.array(sums)).to_batches()

    return deal(answers, documents, parts).mapInArrow(
        score, f"doc_id {kind.simpleString()}, lang string, mark bigint, n bigint, surprise double")


def row_mark() -> Column:
    return F.xxhash64("lang", "text").alias("mark")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``classify`` with the ``mark`` of each row."""
    trusted = labels.filter("quality = 1").select(F.col("doc_id").alias("t")).distinct()
    scores = staged(perplexities(docs, trusted).join(trusted, F.col("doc_id") == F.col("t"), "left"), "perplexities", free=True)
    good = scores.filter("t IS NOT NULL AND n > 0")
    mean = good.agg(F.sum("surprise") / F.sum("n")).first()[0] or 0.0
    level = (F.col("surprise") + PRIOR * mean) / (F.col("n") + PRIOR)
    ends = F.percentile_approx(level, F.array(F.lit(OUTSIDE), F.lit(1 - OUTSIDE)), F.lit(100_000))
    every = good.agg(ends.alias("e")).first()[0] or [None, None]
    ranges = good.groupBy(F.col("lang").alias("l")).agg(ends.alias("e"))
    low, high = (F.coalesce(F.get("e", F.lit(i)), F.lit(every[i]).cast("double")) for i in (0, 1))
    return (scores.join(ranges, F.col("lang") == F.col("l"), "left")
            .select("doc_id", "lang", "mark", F.when(F.col("n") > 0, F.exp(level)).alias("perplexity"), F.exp(low).alias("lowest"), F.exp(high).alias("highest"))
            .withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, lowest, highest, kept`` for every row of ``docs``.

    Trusted text is that of all documents with ``quality`` 1 in ``labels``. A language
    without any, null included, takes the range of all trusted text; without
    labels every text is kept. Null and empty texts have no perplexity and are rejected.

    ``perplexity`` is that of the text with ``PRIOR`` characters of average trusted text added, which pulls
    short texts towards the mean.
    """
    return judge(docs, labels).drop("mark")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents. Rows that share an id, or have none, are judged one by one."""
    gone = judge(docs, labels).filter("NOT kept").select(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")) & (row_mark() == F.col("__mark")), "left_anti")


def classify_documents(spark: SparkSession, location: str) -> DataFrame:
    """The perplexity of every document and whether it's like trusted text in its language."""
    return classify(read(spark, location, "documents"), read(spark, location, "labels"))
