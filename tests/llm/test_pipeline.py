"""The stages one after another over invented documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import WORDS, sentence


def test_each_stage_keeps_clean_documents(spark, frame, odd_rows):
    rng = random.Random(9)
    vocabulary = [f"{a}{b}" for a in ("wa", "lo", "mi", "tu") for b in ("ter", "nger", "ddle", "rn", "x")]
    clean = [(100 + i, sentence(rng, vocabulary, 70), "en") for i in range(12)]
    docs = frame(clean + [(300, clean[0][1] + " end", "en"), (301, "### " * 90, "en"), *odd_rows])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "").checkpoint()
        assert after.columns == docs.columns
        docs = after
    assert {r.doc_id for r in docs.collect()} == {i for i, *_ in clean}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {i for i, *_ in clean}


def test_texts_in_no_learned_language_go(spark, frame):
    rng = random.Random(10)
    known = [(i, sentence(rng, WORDS[lang], 30), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    foreign = [(50, "Комитет опубликует ежегодный отчёт о расходах", None), (51, "Hallitus julkaisee vuosikertomuksen menoista", None)]
    unnamed = [(60, sentence(rng, WORDS["en"], 30), None)]
    left = corpus_pipeline.in_known_language(spark, frame(known + foreign + unnamed), "")
    assert {r.doc_id for r in left.collect()} == {*range(40), 60}


def test_documents_stay_where_no_language_is_named(spark, frame):
    docs = frame([(1, "some text"), (2, "einige Worte")])
    assert corpus_pipeline.in_known_language(spark, docs, "").count() == 2


def test_verdicts_belong_to_rows_not_ids(spark, frame):
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("wa", "lo", "mi", "tu") for b in ("ter", "nger", "ddle", "rn", "x")]
    a, b, c, d = (sentence(rng, vocabulary, 70) for _ in range(4))
    docs = frame([(1, a, "en"), (1, b, "en"), (1, "### " * 90, "en"), (None, c, "en"), (None, d, "en"), (None, a, "en"), (2, "12 34", "en")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, a), (1, b), (0, c), (0, d)])
