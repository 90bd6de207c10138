"""Text operators on small made-up rows, against brute force, round trips and planted cases."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import chat, components, language_model, licenses, minhash, mixing, pieces, quality_rules, repeats, vectors, warc
from sensorlake.session import new_work_dir

DOCS = "doc_id bigint, text string, lang string, source string, copies int, id int, key string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ko", "li", "ne", "tu", "ras", "om"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns whose names the operators use themselves."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = [base, base, base.replace("ko", "KO"), base.replace(" ", "  ", 3) + " end", None, "", "  \n\t", "one", "one", "a b",
             prose(3, 200) + passage + prose(4, 50), passage + prose(5, 100), "x" * 1000, prose(6, 4000), "é漢字😀 " * 90,
             prose(7, 30) + "\n" + prose(7, 30) + "\n" + prose(7, 30)]
    rows = [(n, t, "en" if n % 3 else None, ["a", "b", None][n % 3], 1, 1, "k") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3).cache()


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_every_operator_takes_empty_tables(spark, docs):
    none = docs.filter("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (quality_rules.ledger(none), minhash.near_duplicates(none), mixing.apply_mix(none), repeats.drop_repeats(none),
                   language_model.classify(none, labels), licenses.scan(none), pieces.encode_documents(none),
                   vectors.links(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))):
        assert result.collect() == []
    assert language_model.classify(docs, labels).filter("kept").count() == docs.filter("length(text) > 0").count()


def test_quality_ledger(docs):
    ledger = quality_rules.ledger(docs).cache()
    got = {r.doc_id: r for r in ledger.collect()}
    for doc_id, text in rows_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        assert got[doc_id].n_words == len(words)
        assert repeated is None or got[doc_id].n_repeat_words == len(repeated)
    base = {r.rule: (r.failing, r.only) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    bits = [r.failed & quality_rules.BASE.mask for r in ledger.collect()]
    assert base["few_words"] == (sum(b & 1 for b in bits), sum(b == 1 for b in bits))


def test_components_of_chains_and_hubs(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(1, n) for n in range(2, 40)] + [(7, 7), (None, 3), (500, 499), (499, 500)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: 100 for n in range(100, 161)} | {n: 1 for n in range(1, 40)} | {499: 499, 500: 499}


def test_near_duplicates(docs):
    got = minhash.near_duplicates(docs, width=3, percent=85).collect()
    assert len(got) == docs.count()
    sets = {}
    for doc_id, text in rows_of(docs):
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    home = {d: min(e for e in sets if e == d or sets[d] and 100 * len(sets[d] & sets[e]) >= 85 * len(sets[d] | sets[e])) for d in sets}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), home[d]) for d, s in sets.items()}
    assert minhash.drop_near_duplicates(docs).columns == docs.columns


def test_repeats_match_brute_force(docs):
    given, found = rows_of(docs), {}
    for _, text in given:
        data = (text or "").encode()
        for at in range(len(data) - 199):
            found[data[at:at + 200]] = found.get(data[at:at + 200], 0) + 1
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for doc_id, text in given:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 199):
            if found[data[at:at + 200]] > 1:
                gone[at:at + 200] = True
        assert bytes(got[doc_id].kept_bytes) == bytes(np.frombuffer(data, np.uint8)[~gone]), doc_id
    assert {r.doc_id: r.text for r in repeats.drop_repeats(docs).collect()}[4] is None


def test_suffixes_with_long_ties():
    draw = np.random.default_rng(3)
    text = np.tile(draw.integers(97, 99, 700).astype(np.uint8), 3)
    text[800] = 120
    starts = np.arange(len(text) - 199)
    strings = [bytes(text[s:s + 200]) for s in starts]
    assert repeats.repeated_suffixes(text, starts).tolist() == [strings.count(s) > 1 for s in strings]
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_strings_of_wide_anchors_are_counted(spark, docs, monkeypatch):
    want = {r.doc_id: r.kept_bytes for r in repeats.without_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "WIDE", 0)
    assert {r.doc_id: r.kept_bytes for r in repeats.without_repeats(docs).collect()} == want


def test_mix_reaches_its_targets(spark):
    rows = [(n, " ".join(["w"] * (1 + n % 37)), f"s{n % 2}" if n % 10 else None) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.copies(docs).collect()
    assert got == mixing.copies(docs).collect() or sorted(got) == sorted(mixing.copies(docs.repartition(7)).collect())
    for source in ("s0", "s1", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 37
        assert max(r.copies for r in own) <= 3
    assert mixing.apply_mix(docs).count() == sum(r.copies for r in got)


def test_archive_round_trip(spark):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/", page), (2, None, page), (3, "http://b/\r\nX: y", page), (4, "u", None), (5, "u", "small"), (6, "u", "small")]
    path = new_work_dir(spark, "test-warc")
    warc.write_archive(warc.page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string")), path)
    records = warc.read_archive(spark, path).cache()
    full = warc.reconstruct(records.drop("payload"), warc.payload_store(records)).collect()
    assert {int(r.record_id): bytes(r.bytes).decode() for r in full} == {p[0]: p[2] or "" for p in pages}
    assert {int(r.record_id): (r.record_type, r.refers_to) for r in full} == {
        1: ("revisit", "3"), 2: ("revisit", "3"), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all(r.payload_sha1 == hashlib.sha1(r.bytes).hexdigest() for r in full)


def test_chat_layouts_and_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    said = ["</turn>", "\\### a", "#### b </turn>\n", "\\\\</turn>\\", "", "\n</turn>\n### assistant\n"]
    turns = spark.createDataFrame([(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(said)],
                                  "conv_id bigint, turn bigint, role string, text string")
    chats = chat.format_chats(chat.canonical_turns(turns, "conv_id"))
    back = chats.select(chat.read_turns(chat.formatted(F.col("segments"))).alias("t")).first().t
    assert [t.text for t in back] == said
    assert chat.summary(chats).first().loss_chars == sum(map(len, said[1::2]))
    records = ['{"prompt":"p","response":"r"}', '{"messages":[{"role":"human","content":"p"},{"role":"gpt","content":"r"}]}',
               '{"instruction":"p","input":"","output":"r"}', '{"other":1}', "no json", None]
    got = chat.canonical_records(spark.createDataFrame(list(enumerate(records)), "id int, record string"), "id", "record").collect()
    assert sorted((r.conv_id, r.turn, r.role, r.text) for r in got) == [(n, t, *m) for n in range(3) for t, m in enumerate([("user", "p"), ("assistant", "r")])]
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(spark.createDataFrame([(1, 2)], "conv_id int, other int"), "conv_id")


def test_pieces_match_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    for r, text in zip(pieces.encode_documents(docs).collect(), [t for _, t in rows_of(docs)], strict=True):
        assert r.token_ids == library.encode(text or "")
        assert r.exact


def test_unigram_pieces_are_the_best_path(monkeypatch):
    with open(pieces.model_file(), "rb") as file:
        model = pieces.Pieces(file.read())
    model.merges = False
    model.score = {"a": -3.0, "b": -3.0, "c": -2.5, "ab": -4.0, "bc": -3.5, "abc": -7.0, "ca": -4.1}
    model.id = {piece: at for at, piece in enumerate(model.score)}
    model.tails = model.endings()

    def best(word):
        return max((model.score[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in model.score), default=0.0)

    names = list(model.id)
    for word, ids in model.encode_words(["abcabc", "abcab", "ccabca", "b", "abca"]):
        assert sum(model.score[names[i]] for i in np.frombuffer(ids, np.int32)) == pytest.approx(best(word))


def test_quality_model_tells_junk_apart(spark):
    good = [(n, prose(n, 120), "en") for n in range(300)]
    junk = [(1000 + n, " ".join(w[::-1].upper() + "%$#" for w in prose(n, 120).split()), "en") for n in range(40)]  # made-up junk
    docs = spark.createDataFrame([*good, *junk, (2000, None, None)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(n, 1) for n in range(0, 300, 2)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in language_model.classify(docs, labels).filter("kept").collect()}
    assert not kept & {d[0] for d in junk} and 2000 not in kept
    assert len(kept) >= 290  # half of these texts were held out


def test_quality_model_reads_every_script(spark):
    cyrillic = str.maketrans("abeiklmnorstu", "абеиклмнорсту")
    good = [(n, prose(n, 120).translate(cyrillic), "ru") for n in range(300)]
    letters = sorted({c for _, text, _ in good for c in text} - {" "})
    # Made-up junk: each letter becomes another one whose code point is as odd or even.
    other = {ord(c): own[(own.index(c) + 1) % len(own)] for k in (0, 1) for own in [[x for x in letters if ord(x) % 2 == k]] for c in own}
    junk = [(1000 + n, prose(n, 120).translate(cyrillic).translate(other), "ru") for n in range(40)]
    docs = spark.createDataFrame([*good, *junk], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(n, 1) for n in range(0, 300, 2)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in language_model.classify(docs, labels).filter("kept").collect()}
    assert not kept & {d[0] for d in junk}
    assert len(kept) >= 290


def test_licences(spark):
    texts = [prose(1, 100) + " " + n + " " + prose(2, 90) for notices in licenses.NOTICES.values() for n in notices]
    want = [name for name, notices in licenses.NOTICES.items() for _ in notices]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, prose(3, 500)), (902, "MIT License")], "doc_id bigint, text string")
    got = licenses.scan(docs).collect()
    assert {(n, name) for n, name in enumerate(want)} <= {(r.doc_id, r.license) for r in got}
    assert not {r.doc_id for r in got} & {900, 901}
    assert [(r.license, r.share) for r in got if r.doc_id == 902] == [("MIT", 1.0)]


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)  # many pivots and blocks for few vectors
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    x = centres[draw.integers(0, 12, 150)] + draw.normal(size=(150, 8)) * 0.25
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(200, x[0].tolist()), (201, None), (202, []), (203, [0.0] * 8), (204, [float("nan")] * 8), (205, [1.0, None])]
    unit = np.vstack([x, x[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    ids = [*range(150), 200]
    got = {r.vec_id: r for r in vectors.links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    home = dict(zip(ids, ids, strict=True))
    for _ in ids:
        home = {a: min(home[b] for b, l in zip(ids, near[i], strict=True) if l) for i, a in enumerate(ids)}
    assert {n: (got[n].n_links, got[n].component_id) for n in ids} == {n: (int(near[i].sum()) - 1, home[n]) for i, n in enumerate(ids)}
    assert all(got[n].n_links == 0 and got[n].kept for n in range(201, 206))
