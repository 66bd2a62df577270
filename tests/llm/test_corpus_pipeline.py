"""Corpus stages on made-up rows whose ids are missing or used for several texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as corpus

WORDS = "the of and harbour stone river walked slowly under grey light while boats came home".split()
PASSAGE = "nine copper kettles hung above every quiet doorway along our lane"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(6)
    return [" ".join(rng.choices(WORDS, k=200)) for _ in range(8)]


def left(spark, stage, rows, folder="") -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_only_rejected_rows_are_dropped(spark, texts):
    good = [(i if i > 2 else [None, 7, 7][i], t, "en") for i, t in enumerate(texts)]
    junk = [(None, "same words " * 60, "en"), (7, "too short", "en")]
    assert left(spark, corpus.keep_good_texts, good + junk) == sorted(((i, t) for i, t, _ in good), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, texts):
    a, b, c, d = texts[:4]
    rows = [(None, a), (None, a), (5, b), (5, c), (9, b), (None, b), (5, b), (3, d), (2, d)]
    got = left(spark, corpus.keep_one_of_near_duplicates, [(i, t, "en") for i, t in rows])
    assert got == sorted([(None, a), (5, b), (5, c), (2, d)], key=str)


def test_texts_stay_in_place_when_few_are_near_duplicates(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS, k=12))) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (4000, rows[0][1])], "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2000b")  # room for the numbers of the rows that go, not for those of all that stay
    try:
        found = corpus.keep_one_of_near_duplicates(spark, docs, "")
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.where("doc_id = 4000").isEmpty()
    finally:
        spark.conf.set(limit, before)


def test_only_rows_with_benchmark_passages_are_dropped(spark, texts, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, texts[0]), (None, f"{texts[1]} {PASSAGE}"), (4, texts[2]), (4, f"{PASSAGE} {texts[3]}")]
    got = left(spark, corpus.drop_benchmark_passages, [(i, t, "en") for i, t in rows], scratch)
    assert got == sorted([(None, texts[0]), (4, texts[2])], key=str)


def test_secrets_are_marked_whatever_the_other_columns(spark, texts):
    key = "AKIA" + "Q7" * 9  # made up for the test
    docs = spark.createDataFrame([(1, f"{texts[0]} {key} end"), (None, texts[1]), (3, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "length(text) AS n_chars", "'a' AS id", "'b' AS spans", "'c' AS formats", "'d' AS strings", "'e' AS own_text")
    got = sorted((tuple(r) for r in corpus.redact_secrets(spark, docs, "").collect()), key=str)
    rest = ("a", "b", "c", "d", "e")
    clean = f"{texts[0]} [secret] end"
    assert got == sorted([(1, clean, len(clean), *rest), (None, texts[1], len(texts[1]), *rest), (3, None, None, *rest)], key=str)


def test_all_stages_run_one_after_another(spark, texts, scratch):
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate([*texts, texts[0], "too short", f"{texts[1]} {PASSAGE}"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted({r.id for r in corpus.run(spark, scratch).collect()}) == list(range(8))
