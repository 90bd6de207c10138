"""Byte-pair encoding against the public library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from sensorlake.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Made-up texts: odd white space, control strings, scripts, broken words and one long run of letters.
TEXTS = ["", None, " ", "a", "it's  we'll\n\n\tend  ", "x" * 70_000, "ab<|endoftext|><|endoftext|> c", "é漢字😀‍́ ٣٤ 12345", "\x00\x1c\x85  a",
         "the cat the cat the cat", "the cat the cat the cat", "antidisestablishmentarianism" * 3]


def test_ids_and_texts_match_the_library(spark, library):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (3, "a")], "doc_id bigint, text string")
    got = byte_pairs.encode_documents(docs).collect()
    assert len(got) == len(TEXTS) + 2
    digests = byte_pairs.encoding_digests(docs).collect()
    for row, digest, text in zip(got, digests, [*TEXTS, "no id", "a"], strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == (text or "") == library.decode(ids, skip_special_tokens=False)
        assert (digest.doc_id, digest.n_tokens) == (row.doc_id, len(ids))
        assert digest.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pairs.encode_documents(docs.filter("false")).collect() == []


def test_random_words_match_the_library(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)  # forgotten again and again
    pairs, draw = byte_pairs.BytePairs(byte_pairs.model_content()), random.Random(5)
    for _ in range(40):
        texts = ["".join(draw.choice("aeinrst hé' 漢1\n") for _ in range(draw.randint(0, 60))) for _ in range(25)]
        assert [ids.tolist() for ids in pairs.encode(texts)] == [library.encode(t).ids for t in texts]
    assert pairs.decode(np.array(pairs.merge("é".encode()[:1]))) == "�"


def test_other_models_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.BytePairs(b'{"model": {"type": "WordPiece"}, "pre_tokenizer": null, "normalizer": null}')
