"""Byte-pair encoding and decoding of whole texts.

A text splits into words, and a word's bytes form a doubly linked list of
symbols. A priority queue holds the rank and place of each pair that can merge.
The best pair becomes one symbol and its neighbours form new pairs; an entry
whose pair has changed since is skipped when it comes up. Decoding joins the
bytes that each id stands for.

A word's ids don't depend on what stands around it, so a Python worker remembers
those of short words, up to a bound, and merges only what is new to it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.common import read

# Contractions, then letters, digits or other signs after at most one space, then white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1_000_000  # words whose ids a Python worker keeps, about 150 MB
LONG_WORD = 40  # longer words are rare and not remembered
TOGETHER = 1 << 20  # characters of text encoded at once; a longer text is encoded by itself
PLACE = 40  # bits of a queue entry for the place in the word


def byte_marks() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it prints, else the next from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairs:
    """The merges and vocabulary of a byte-level BPE model in a tokenizer's JSON file."""

    def __init__(self, content: bytes):
        stored = json.loads(content)
        model, split = stored["model"], stored["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or stored["normalizer"]:
            raise ValueError("only byte-level BPE models that leave texts as they are can be used")
        ids, marks = model["vocab"], byte_marks()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.rank = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.first = [ids[mark] for mark, _ in sorted(marks.items(), key=lambda x: x[1])]
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, at in ids.items():
            self.bytes[at] = bytes(map(marks.__getitem__, token))
        for token, at in self.special.items():
            self.bytes[at] = token.encode()
        self.word = regex.compile(WORD)
        self.marked = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        rank, first = self.rank.get, self.first
        symbols = [first[b] for b in word]
        size = len(symbols)
        queue = []
        for at in range(size - 1):
            best = rank(symbols[at] << 32 | symbols[at + 1])
            if best is not None:
                queue.append(best << PLACE | at)
        if not queue:
            return symbols
        heapify(queue)
        after, before, here = list(range(1, size + 1)), list(range(-1, size - 1)), (1 << PLACE) - 1
        while queue:
            entry = heappop(queue)
            at = entry & here
            second = after[at]
            if second >= size or symbols[at] < 0 or rank(symbols[at] << 32 | symbols[second]) != entry >> PLACE:
                continue  # one of the two has merged with another since
            new = symbols[at] = self.merged[entry >> PLACE]
            symbols[second] = -1
            third = after[at] = after[second]
            if third < size:
                before[third] = at
                best = rank(new << 32 | symbols[third])
                if best is not None:
                    heappush(queue, best << PLACE | at)
            prior = before[at]
            if prior >= 0:
                best = rank(symbols[prior] << 32 | new)
                if best is not None:
                    heappush(queue, best << PLACE | prior)
        return [symbol for symbol in symbols if symbol >= 0]

    def words(self, text: str) -> list[str]:
        """The words of a text; one of the model's own control strings is a word by itself."""
        if self.marked is None or not self.marked.search(text):
            return self.word.findall(text)
        found, start = [], 0
        for control in self.marked.finditer(text):
            found += [*self.word.findall(text[start:control.start()]), control.group()]
            start = control.end()
        return found + self.word.findall(text[start:])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        known, coded, long_words = self.known, [], []
        if len(known) > REMEMBERED:
            known.clear()
        if not known:
            known.update({control: np.array([at], np.uint32).tobytes() for control, at in self.special.items()})
        for text in texts:
            found = self.words(text) if text else []
            for word in set(found).difference(known):
                known[word] = np.array(self.merge(word.encode("utf-8", "surrogatepass")), np.uint32).tobytes()
                if len(word) > LONG_WORD:
                    long_words.append(word)
            coded.append(np.frombuffer(b"".join(map(known.__getitem__, found)), np.uint32))
            for word in long_words:
                del known[word]
            long_words.clear()
        return coded

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _loaded(content: bytes) -> BytePairs:
    """The model, kept by a Python worker from task to task."""
    return BytePairs(content)


def pieces_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, so many at a time that their texts have about ``TOGETHER`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    starts = np.unique(np.cumsum(sizes, dtype=np.int64) // TOGETHER, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield batch.slice(start, end - start)


def encoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[tuple[pa.Array, list[np.ndarray], list[str]]]:
    """Document ids, token ids and decoded texts of some rows at a time."""
    pairs = _loaded(content)
    for batch in batches:
        for part in pieces_of(batch):
            ids = pairs.encode(part["text"].to_pylist())
            yield part["doc_id"], ids, [pairs.decode(own) for own in ids]


def model_content(path: str | None = None) -> bytes:
    """A tokenizer's JSON file; by default the 50,000-merge model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs``, repeated ids and null ids included.

    Null counts as an empty text, which has no ids. Control strings of the model in a text get the model's
    ids for them. The model file is read once here and sent along with the tasks; it has the size of a vocabulary.
    """
    content = model_content(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, texts in encoded(batches, content):
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``, to compare encodings without keeping them.

    The ids are hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    """
    content = model_content(model)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, texts in encoded(batches, content):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([len(own) for own in ids], pa.int64()),
                 pa.array([hashlib.sha256(own.astype("<u4").tobytes()).hexdigest() for own in ids], pa.string()),
                 pa.array([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def digest_documents(spark: SparkSession, location: str) -> DataFrame:
    """Digests of the byte-pair encoding of every document, and of the text it decodes to."""
    return encoding_digests(read(spark, location, "documents"))
