"""Quality, language and URL operators: worked cases and held-out accuracy."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest

from grantscope.llm import chat_turns, language, quality_classifier, quality_rules, url_filter
from grantscope.llm.statistics import MEASURES, measure
from tests.llm.conftest import WORDS, sentence


def measured(text: str) -> dict[str, int]:
    return dict(zip(MEASURES, measure(text)))


def test_measurements_by_hand():
    m = measured("a b c a b c\na b c a b c\n\n \nx# |y")
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"]) == (14, 16, 2, 1)
    assert m["n_repeat_words"] == 12
    assert measured("é\u00a0b c")["n_words"] == 2
    assert set(measure("")) == {0}


def test_rules_policies_and_ablation(frame, odd_rows):
    rng = random.Random(1)
    good = sentence(rng, [f"w{i}" for i in range(500)], 80)
    rows = [(100, good), (101, "### " * 80 + good), (102, good.upper() + " !!"), *odd_rows]
    found = quality_rules.ledger(frame(rows))
    kept = {r.doc_id for r in found.where(quality_rules.passes("v2")).collect()}
    assert kept == {100}
    assert 102 in {r.doc_id for r in found.where(quality_rules.passes("base")).collect()}
    effect = {r.rule: r for r in quality_rules.ablation(found, "v1").collect()}
    assert effect["capitals"].failed_alone == 1 and effect["few_words"].failed == len(odd_rows) - 1


def test_languages_are_learned_from_every_text(frame):
    rows = [(i, "the " * (i % 7 + 1) + "and" * (i % 9 == 0), "en") for i in range(1800)]
    model = language.fit(frame(rows))
    pieces = language.read_pieces(model.vocabulary)
    the, conj = (model.probabilities[pieces.index(f"{language.SPACE}{w}"), 0] for w in ("the", "and"))
    times = sum(i % 7 + 1 for i in range(1800))
    assert the / conj == pytest.approx((times + 0.05) / (200 + 0.05), rel=1e-12)
    evidence = [r.evidence for r in language.predict(frame(rows), model).collect()]
    assert language.least_evidence(frame(rows), model)["en"] == pytest.approx(median(evidence) - language.UNLIKE, rel=1e-12)


def test_language_of_unseen_texts(frame, odd_rows):
    rng = random.Random(2)
    rows = [(i, sentence(rng, WORDS[lang], 12), lang) for i in range(100, 260) for lang in [("en", "de")[i % 2]]]
    model = language.fit(frame(rows[:120] + odd_rows))
    assert model.languages == ["de", "en"]
    held_out = rows[120:]
    found = {r.doc_id: r.lang_pred for r in language.predict(frame(held_out), model).collect()}
    assert sum(found[i] == lang for i, _, lang in held_out) >= 0.95 * len(held_out)
    odd = {r.doc_id: r for r in language.predict(frame(odd_rows), model).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == odd[10].lang_pred == "und" and odd[1].score == 0
    assert {r.lang_pred for r in language.predict(frame(rows), language.fit(frame([]))).collect()} == {"und"}


def test_forward_sums_every_segmentation(frame):
    """Against spelling out all segmentations of a short word."""
    model = language.fit(frame([(1, "the other there these", "en"), (2, "der die und", "de")]))
    scores = language.WordScores(model)
    pieces = {p: i for i, p in enumerate(scores.finder.pieces)}

    def total(rest: str, k: int) -> float:
        if not rest:
            return 1.0
        return sum(
            model.probabilities[pieces[rest[:n]], k] * total(rest[n:], k) for n in range(1, len(rest) + 1) if rest[:n] in pieces
        )

    found = scores.forward(["there", "und"])
    for row, word in zip(found, ("▁there", "▁und")):
        for k in range(2):
            assert abs(row[k] - math.log(total(word, k))) < 1e-9


def test_quality_scores_of_unseen_texts(frame, odd_rows, spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda bad: sentence(rng, ["$$$", "!!!", "BUY"] if bad else vocabulary, rng.randint(20, 90))
    rows = [(i, text(i % 3 == 0)) for i in range(100, 500)]
    stats = quality_classifier.statistics(frame(rows))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows if i < 400] + [(400, None)], "doc_id long, label int")
    model = quality_classifier.fit(stats.join(labels, "doc_id"))
    found = {r.doc_id: r.score for r in quality_classifier.predict(stats, model).collect()}
    right = [(found[i] >= 0.5) == (i % 3 > 0) for i, _ in rows if i >= 400]
    assert sum(right) >= 0.95 * len(right)
    odd = quality_classifier.predict(quality_classifier.statistics(frame(odd_rows)), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.fit(stats.join(labels.limit(0), "doc_id")) is None


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_url_parts_and_longest_rule(spark):
    urls = [
        "HTTP://WWW.Example.NET/en/1?x=/de/", "http://example.net/EN/", "http://notexample.net/en/1", "http://example.com/de/x#y",
        "http://net", "no scheme", None, "a://b.com://c/d", "http://É.com/é\nb",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages, RULES, None).collect()}
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("www.example.net", "/en/1", "example.net/en/")
    assert [rows[i].rule for i in range(1, 7)] == ["net/", "net/", "example.com/de/", None, None, None]
    assert (rows[6].host, rows[6].path, rows[6].verdict) == ("", "", "allow")
    assert (rows[7].host, rows[7].path) == ("b.com:", "//c/d")
    assert (rows[8].host, rows[8].path) == ("É.com", "/é\nb")


def test_url_grams_by_hand(spark):
    parts = spark.createDataFrame([("ab12", "/")], "host string, path string")
    found = parts.select(url_filter._grams().alias("grams")).first().grams
    assert found == ["h^ab", "hab0", "hb0$", "h^ab0", "hab0$", "h^ab0$", "p^/$", "p^/$", "p^/$"]


def test_url_judgement_is_learned(spark):
    """Invented sites: those with a casino in their name are blocked."""
    rows = [(i, f"https://{'casino' if i % 2 else 'garden'}{i % 7}.org/p/{i}", "block" if i % 2 else "allow") for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    model = url_filter.fit(pages.where("page_id < 40"))
    found = url_filter.judge(pages, {}, model).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)
    assert url_filter.fit(pages.where("verdict is null")) is None


def test_roles_without_markers_are_recovered(spark):
    """Made-up transcripts: every third answer lacks its marker."""
    rows = []
    for i in range(60):
        answer = "It is so and stays so for a long time to come, as everybody knows."
        lines = [f"User: Is it {i}?", ("" if i % 3 else "Assistant: ") + answer, "More of it, in a second line.", "User: Why?"]
        rows.append((i, "\n".join(lines), ["user", "assistant", "assistant/more", "user"]))
    table = spark.createDataFrame(rows + [(90, None, None), (91, "", ["user"]), (92, "x", [None])], "doc_id long, text string, states array<string>")
    found = {r.doc_id: r for r in chat_turns.format_chats(table, chat_turns.fit(table.where("doc_id >= 20"))).collect()}
    assert all(found[i].roles == ["user", "assistant", "user"] for i in range(20))
    assert found[0].chat.startswith("<|im_start|>user\nIs it 0?<|im_end|>\n<|im_start|>assistant\nIt is so")
    assert (found[90].n_turns, found[90].chat) == (0, "") and found[92].n_turns == 1


def test_turns_without_a_marker_keep_their_whole_text(spark):
    """Made-up transcripts; some answers have a colon near their start."""
    answers = ["See http://a.org/x", "Short answer: no", "It is so, as everybody knows.", "Assistant: It is so, as everybody knows."]
    rows = [(i, f"User: Is it {i}?\n{answers[max(2, i % 4)]}", ["user", "assistant"]) for i in range(80)]
    model = chat_turns.fit(spark.createDataFrame(rows, "doc_id long, text string, states array<string>"))
    asked = spark.createDataFrame([(i, f"User: Is it so?\n{a}") for i, a in enumerate(answers)], "doc_id long, text string")
    found = {r.doc_id: r.chat for r in chat_turns.format_chats(asked, model).collect()}
    for i, answer in enumerate(answers):
        said = answer.removeprefix("Assistant: ")
        assert found[i] == f"<|im_start|>user\nIs it so?<|im_end|>\n<|im_start|>assistant\n{said}<|im_end|>\n"
