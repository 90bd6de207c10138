"""Every stage of the corpus pipeline on odd documents, with each one that goes accounted for."""

from __future__ import annotations

from collections import Counter

import pytest

from sensorlake.llm import language_model, minhash, repeats
from tests.llm.test_text_operators import prose

# Extra columns have names that the operators use themselves.
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_removed int, kept boolean, component_id string, key string, `row` int"


def table(spark, rows):
    return spark.createDataFrame([(n, t, lang, source, len(t or ""), 1, True, "c", "k", 2) for n, t, lang, source in rows], DOCS)


def ids(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_near_duplicates_lose_no_other_text(spark):
    base = prose(1, 200)
    copies = [(10, base, "en", "a"), (11, base + " end", "en", "b"), (None, base, None, None), (10, base, "en", "a")]
    others = [(None, prose(2, 50), "en", "a"), (None, prose(3, 50), "en", "a"), (5, prose(4, 50), "en", "a"), (5, prose(5, 50), "en", "a"),
              (6, None, "en", "a"), (7, "", "en", "a"), (8, "one", None, "a")]
    docs = table(spark, copies + others)
    got = minhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    left = ids(got)
    assert {o[:2] for o in others} <= set(left)
    assert len(left - Counter(o[:2] for o in others)) == 1 and left.total() == len(others) + 1


def test_rejecting_a_row_leaves_others_with_its_id(spark):
    good = [(n, prose(n, 120), "en", "a") for n in range(200)]
    odd = [(1, None, "en", "a"), (None, None, "en", "a"), (None, prose(500, 120), "en", "a"), (2, "", "en", "a")]
    labels = spark.createDataFrame([(n, 1) for n in range(0, 200, 2)], "doc_id bigint, quality int")
    left = ids(language_model.drop_low_quality(table(spark, good + odd), labels))
    assert not {o[:2] for o in odd if not o[1]} & set(left)
    assert {(1, good[1][1]), (2, good[2][1]), odd[2][:2]} <= set(left)


def test_quality_model_needs_no_second_set_of_python_workers(spark, monkeypatch):
    """Steps on RDDs run in Python workers of their own, which stay in an executor's memory beside the others."""
    docs = table(spark, [(n, prose(n, 120), "en", "a") for n in range(40)])
    labels = spark.createDataFrame([(n, 1) for n in range(0, 40, 2)], "doc_id bigint, quality int")

    def rdd(self):
        raise AssertionError("a step on an RDD")

    monkeypatch.setattr(type(docs), "rdd", property(rdd))
    assert language_model.classify(docs, labels).count() == 40


def test_repeats_keep_every_row_and_column(spark):
    passage = prose(9, 80)
    docs = table(spark, [(1, prose(1, 40) + passage, "en", "a"), (None, passage + prose(2, 40), "en", None), (3, None, None, None), (3, "short", "en", "a")])
    got = repeats.drop_repeats(docs)
    assert got.schema == docs.schema
    rows = {(r.doc_id, r.source): r for r in got.collect()}
    assert len(rows) == 4 and rows[3, None].text is None and rows[3, "a"].text == "short"
    assert all(passage[20:-20] not in (r.text or "") and r.n_chars == len(r.text or "") and r.n_removed == 1 for r in rows.values())
    assert {r.n_bytes for r in repeats.without_repeats(docs).collect()} == {len((r.text or "").encode()) for r in docs.collect()}


def test_pipeline_accounts_for_every_document(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    good = [(n, prose(n, 150), ["en", None][n % 9 == 0], ["a", "b", "c", None][n % 4]) for n in range(240)]
    shared = prose(900, 60)
    good += [(300 + n, prose(700 + n, 100) + " " + shared, "en", "a") for n in range(3)]
    copies = [(400 + n, good[n][1], "en", "b") for n in range(5)]
    junk = [(500 + n, " ".join(w[::-1].upper() + "%$#" for w in prose(n, 120).split()), "en", "a") for n in range(20)]  # made-up junk
    odd = [(600, None, "en", "a"), (601, "", None, None), (None, prose(950, 150), "en", "a")]
    table(spark, good + copies + junk + odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1) for n in range(0, 240, 2)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        path = f"{tmp_path}/{name.replace(' ', '-')}.parquet"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        seen.append(docs)
    quality, near, cut, mixed, tokens = seen
    assert all(x.columns == quality.columns for x in (near, cut, mixed))
    kept = {r.doc_id for r in quality.collect()}
    assert not kept & {*(j[0] for j in junk), 600, 601}
    assert len(kept) >= 240 and None in kept  # few trusted texts leave narrow ranges
    groups = [{n, 400 + n} & kept for n in range(5)]
    stay = [r.doc_id for r in near.collect()]
    assert len(stay) == len(set(stay)) and all(len(g & set(stay)) == 1 for g in groups if g)
    assert set(stay) | set().union(*groups) == kept  # only copies went
    assert sorted(map(str, stay)) == sorted(str(r.doc_id) for r in cut.collect())
    assert not [r for r in cut.collect() if shared[20:-20] in r.text]
    assert {r.doc_id for r in mixed.collect()} <= set(stay)
    assert tokens.count() == mixed.count() and tokens.filter("NOT exact").count() == 0
    assert pipeline.run(spark, str(tmp_path)).count() == tokens.count()
