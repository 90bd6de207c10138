"""Finding licence notices in texts.

Texts are cut into overlapping windows about twice as long as a notice. A
window and a notice in it share a MinHash value with high probability, which
retrieves the notice; the share of its five-word shingles in the window then
decides exactly. Statements of fewer words, such as "MIT License", are found as
whole word sequences.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.common import read

WIDTH = 5
MISS = 1e-6  # chance that a whole notice isn't retrieved
BANDS = math.ceil(math.log(MISS) / math.log(2 / 3))  # one value each; a notice fills a third of its window at least
WORD = re.compile(r"[^\W_]+")
MOST_NOTICES = 10_000  # notices are sent to every task

# Licence -> notices by which texts state it.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met", "Use of this source code is governed by a BSD-style license"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Licence -> short statements and identifiers.
MARKS = {
    "MIT": ["MIT License", "SPDX-License-Identifier: MIT"], "Apache-2.0": ["Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["SPDX-License-Identifier: BSD"], "ISC": ["ISC License", "SPDX-License-Identifier: ISC"],
    "GPL-3.0": ["SPDX-License-Identifier: GPL-3.0"], "GPL-2.0": ["SPDX-License-Identifier: GPL-2.0"], "LGPL": ["SPDX-License-Identifier: LGPL"],
    "AGPL-3.0": ["SPDX-License-Identifier: AGPL-3.0"], "MPL-2.0": ["SPDX-License-Identifier: MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License", "SPDX-License-Identifier: EPL-2.0"], "Zlib": ["zlib License", "SPDX-License-Identifier: Zlib"],
    "BSL-1.0": ["Boost Software License", "SPDX-License-Identifier: BSL-1.0"], "Unlicense": ["SPDX-License-Identifier: Unlicense"],
}
Notices = tuple[tuple[str, str], ...]
KNOWN: Notices = tuple((name, text) for table in (NOTICES, MARKS) for name, texts in table.items() for text in texts)


def word_hashes(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Hashes of the words of a text in order, case and punctuation aside."""
    import xxhash

    found = WORD.findall((text or "").lower())
    if len(known) > 1_000_000:
        known.clear()
    for word in set(found).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
    return np.fromiter(map(known.__getitem__, found), np.uint64, len(found))


def shingles(h: np.ndarray) -> np.ndarray:
    """Hashes of the five-word strings of a text, from those of its words."""
    if len(h) < WIDTH:
        return np.empty(0, np.uint64)
    total = np.zeros(len(h) - WIDTH + 1, np.uint64)
    for k in range(WIDTH):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - WIDTH + 1 + k]
    return total ^ (total >> np.uint64(32))


def _factors() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _half(size: int) -> int:
    """Half a window: the size of a notice, rounded up to a power of two or one and a half of it."""
    power = 1 << (size - 1).bit_length()
    return power * 3 // 4 if power >= 4 and size <= power * 3 // 4 else power


@lru_cache(1)
def _index(notices: Notices) -> tuple[dict[int, list[tuple[str, np.ndarray, np.ndarray]]], list[tuple[str, np.ndarray]]]:
    """By half window size: licence, shingles and MinHash values of notices; then licence and words of those too short for shingles."""
    by_size, short, factors = defaultdict(list), [], _factors()
    for name, text in notices:
        said = word_hashes(text, {})
        own = np.unique(shingles(said))
        if len(own):
            by_size[_half(len(own))].append((name, own, (own[:, None] * factors).min(0)))
        elif len(said):
            short.append((name, said))
    return by_size, short


def find_short(words: np.ndarray, doc: np.ndarray, notices: Notices) -> Iterator[tuple[int, str, int]]:
    """Document, licence and place of each statement shorter than a shingle; ``doc`` tells whose each word is."""
    for name, said in _index(notices)[1]:
        at = np.flatnonzero(words[:max(len(words) - len(said) + 1, 0)] == said[0])
        for k in range(1, len(said)):
            at = at[words[at + k] == said[k]]
        at = at[doc[at] == doc[at + len(said) - 1]]
        ones, first = np.unique(doc[at], return_index=True)
        yield from ((int(one), name, int(place)) for one, place in zip(ones, at[first], strict=True))


def find_notices(found: np.ndarray, doc: np.ndarray, least: float, known: Notices) -> Iterator[tuple[int, str, int, float]]:
    """Document, licence, place and share of each notice; ``doc`` tells whose each shingle is."""
    if not len(found):
        return
    factors = _factors()
    for half, notices in _index(known)[0].items():
        cuts = np.arange(0, len(found), half)
        likely = [set() for _ in notices]
        for band in range(BANDS):
            low = np.minimum.reduceat(found * factors[band], cuts)
            low[:-1] = np.minimum(low[:-1], low[1:])  # each window is two neighbouring blocks
            for mine, (_, _, values) in zip(likely, notices, strict=True):
                mine.update(np.flatnonzero(low == values[band]).tolist())
        for mine, (name, own, _) in zip(likely, notices, strict=True):
            for window in sorted(mine):
                at = np.arange(window * half, min((window + 2) * half, len(found)))
                at = at[np.isin(found[at], own)]
                for one in np.unique(doc[at]):
                    here = at[doc[at] == one]
                    share = len(np.unique(found[here])) / len(own)
                    if share >= least:
                        yield int(one), name, int(here[0]), share


def scan(docs: DataFrame, least: float = 0.8, notices: DataFrame | None = None) -> DataFrame:
    """``doc_id, license, first_word, share`` for each licence that a row of ``docs`` states.

    ``notices`` (``license, notice``) can hold whole licence texts, 10,000 rows at most; by default
    common notices and identifiers are looked for. ``share`` is the part of the best matching notice
    that the text holds, ``first_word`` the place of the first match. Notices shorter than five words
    have to occur whole. Null and empty texts state nothing. Repeated rows each report their own.
    """
    wanted = KNOWN
    if notices is not None:
        wanted = tuple((r[0], r[1]) for r in notices.select("license", "notice").limit(MOST_NOTICES + 1).collect())
        if len(wanted) > MOST_NOTICES:
            raise ValueError(f"more than {MOST_NOTICES} notices")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                said = [word_hashes(text, known) for text in part["text"]]
                best: dict[tuple[int, str], tuple[int, float]] = {}

                def owners(each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
                    sizes = np.array([len(one) for one in each])
                    return np.cumsum(sizes) - sizes, np.repeat(np.arange(len(each)), sizes)

                begins, doc = owners(said)
                for one, name, place in find_short(np.concatenate(said), doc, wanted):
                    first, _ = best.get((one, name), (place - begins[one], 1.0))
                    best[one, name] = min(first, place - begins[one]), 1.0
                each = [shingles(h) for h in said]
                begins, doc = owners(each)
                for one, name, place, share in find_notices(np.concatenate(each), doc, least, wanted):
                    first, most = best.get((one, name), (place - begins[one], share))
                    best[one, name] = min(first, place - begins[one]), max(most, share)
                yield pd.DataFrame([(part["doc_id"].iloc[one], name, place, share) for (one, name), (place, share) in best.items()],
                                   columns=["doc_id", "license", "first_word", "share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(look, f"doc_id {kind}, license string, first_word bigint, share double")


def scan_documents(spark: SparkSession, location: str) -> DataFrame:
    """The licences that documents state."""
    return scan(read(spark, location, "documents"))
