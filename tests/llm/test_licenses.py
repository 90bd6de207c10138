"""Licence notices against a plain search for shared word strings."""

from __future__ import annotations

import random
import re

from sensorlake.llm import licenses

DOCS = "doc_id bigint, text string"


def strings(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def test_notices_of_a_table(spark):
    draw = random.Random(4)
    words = ["grant", "use", "copy", "work", "notice", "terms", "law", "source", "party", "claim", "right", "code"]
    prose = lambda n: " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))
    notices = [("Long", prose(900)), ("Other", prose(150)), ("Brief", "Brief Terms"), ("Empty", ""), ("Null", None)]
    cut = lambda text, share: " ".join(text.split()[:round(len(text.split()) * share)])
    texts = [prose(50) + " " + cut(n, share) + " " + prose(300) for _, n in notices[:2] for share in (1, 0.9, 0.7, 0.3)]
    texts += ["brief -- TERMS", "the brief", "terms and more", "Briefterms", "", None, prose(2000)]
    got = {(r.doc_id, r.license): r.share for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(1), notices=spark.createDataFrame(
        notices, "license string, notice string")).collect()}
    want = {(8, "Brief"): 1.0}
    for name, notice in notices[:2]:
        own = set(strings(notice))
        for n, text in enumerate(texts):
            share = len(own & set(strings(text or ""))) / len(own)
            if share >= 0.8:
                want[n, name] = share
    assert got == want and len(want) == 5


def test_identifiers_and_short_names(spark):
    texts = ["MIT License", "// SPDX-License-Identifier: MIT\nint x;", "# SPDX-License-Identifier: Apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later", "mit", "license mit"]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in got} == {(0, "MIT", 0), (1, "MIT", 0), (2, "Apache-2.0", 0), (3, "GPL-3.0", 0)}
