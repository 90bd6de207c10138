"""SentencePiece encoding and decoding over words that share prefixes.

A text splits into marked words, over whose ends no piece reaches. The
distinct words of a batch are sorted, which walks their trie depth-first: a
forward table holds the best last piece for each prefix, and a word reuses the
table of its predecessor as far as the two agree. For unigram models the best
piece gives the highest sum of scores. For BPE models it's the one piece that
merging by rank leaves next to its predecessor, so the result is what merging
the whole word gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.common import kept, read

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
LONG_WORD = 64  # longer words are rare and not remembered
REMEMBERED = 400_000  # words whose ids a Python worker keeps, about 100 MB


class Pieces:
    """A SentencePiece model's vocabulary, encoding words in sorted order."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as format_

        proto = format_.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts as they are can be read back exactly")
        self.merges = proto.trainer_spec.model_type == format_.TrainerSpec.BPE
        self.prefix = MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self.score, self.id, self.bytes, self.byte_id, unknown = {}, {}, [], {}, 0
        kinds = format_.ModelProto.SentencePiece
        for at, piece in enumerate(proto.pieces):
            text = piece.piece.replace(MARK, " ").encode()
            if piece.type == kinds.BYTE:
                text = bytes([int(piece.piece[3:5], 16)])
                self.byte_id[text[0]] = at
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.id[piece.piece], self.score[piece.piece] = at, piece.score
            elif piece.type == kinds.UNKNOWN:
                text, unknown = " ⁇ ".encode(), at
            else:
                text = b""
            self.bytes.append(text)
        self.unknown = unknown
        self.tails = self.endings()
        self.least = min(self.score.values(), default=0.0) - 10
        self.stays = lru_cache(1 << 18)(self._stays)
        self.known: dict[str, bytes] = {}

    def endings(self) -> dict[str, bytes]:
        """Every string that a piece ends with, and its ids if it's a piece itself."""
        return {piece[at:]: b"" for piece in self.id for at in range(1, len(piece))} | {piece: self.ids_of(piece) for piece in self.id}

    def merge(self, word: str) -> list[str]:
        """Join the neighbours that make the best piece, leftmost first, until none do."""
        none, parts = -np.inf, list(word)
        scores = [self.score.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.score.get(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = self.score.get(parts[at] + parts[at + 1], none)
        return parts

    def _stays(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole, next to ``before``."""
        if before and before + piece in self.score:
            return False
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def ids_of(self, piece: str) -> bytes:
        """The ids of one piece or, where the vocabulary lacks it, of its bytes, as int32 bytes."""
        if piece in self.id:
            ids = [self.id[piece]]
        else:
            ids = [self.byte_id.get(b, self.unknown) for b in piece.encode("utf-8", "surrogatepass")] if self.byte_id else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode_words(self, found: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as int32 bytes."""
        last, ids, total, previous = [""], [b""], [0.0], ""  # of each prefix: its last piece, its ids and its score
        score, tails, stays = self.score, self.tails, self.stays
        for word in sorted(found):
            same = 0
            for x, y in zip(word, previous):
                if x != y:
                    break
                same += 1
            del last[same + 1:], ids[same + 1:], total[same + 1:]
            for end in range(same + 1, len(word) + 1):
                start, fits = end - 1, []
                while start >= 0 and (coded := tails.get(piece := word[start:end])) is not None:
                    if coded:
                        fits.append((start, piece, coded))
                    start -= 1
                before, best, most = end - 1, "", total[end - 1] + self.least
                if self.merges:
                    for start, piece, coded in reversed(fits):
                        if stays(last[start], piece):
                            before, best = start, piece
                            ids.append(ids[start] + coded)
                            break
                else:
                    for start, piece, _ in fits:
                        if total[start] + score[piece] > most:
                            before, best, most = start, piece, total[start] + score[piece]
                    if best:
                        ids.append(ids[before] + tails[best])
                if not best:
                    best = word[before]
                    ids.append(ids[before] + self.ids_of(best))
                last.append(best)
                total.append(most)
            yield word, ids[-1]
            previous = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        split = [WORD.findall(self.prefix + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {word for found in split for word in found}.difference(self.known)
        self.known.update(self.encode_words(new))
        coded = [np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32) for found in split]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return coded

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def model_file(path: str | None = None) -> str:
    """A model's path; by default the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids, exact`` for every row of ``docs``.

    ``exact`` says whether decoding the ids gives the text back; a text that holds
    the model's own space mark doesn't, and null counts as empty. The model file
    is read once here and sent along with the tasks; it has the size of a vocabulary.
    """
    with open(model_file(model), "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept(("pieces", content), lambda: Pieces(content))  # the vocabulary and the words met so far
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = part["text"].to_pylist()
                ids = pieces.encode(texts)
                exact = [pieces.decode(i) == (text or "") for i, text in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(ends).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(exact)],
                    ["doc_id", "n_tokens", "token_ids", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, token_ids array<int>, exact boolean")


def tokenize_documents(spark: SparkSession, location: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    return encode_documents(read(spark, location, "documents"))
