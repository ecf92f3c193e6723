"""Small invented tables with the odd rows every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string, length string"


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


WORDS = {
    "en": "the of and thing which there other about would these people water long little".split(),
    "de": "der die und nicht eine auch werden schön über während können straße immer zeit".split(),
}


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from (id, text) or (id, text, lang), with columns whose names clash."""

    def make(rows):
        return spark.createDataFrame([(*r, None)[:3] + ("src", "x", "y", "z") for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated and very long texts, and letters of many kinds."""
    long_text = "word " * 20_000 + "x" * 5_000
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Ein Satz, über 日本 🙂.\n\n  Noch einer\t!\r\n"),
        (6, long_text), (7, "same text here"), (7, "same text here"), (8, "same text here"), (None, "no id"),
        (9, "▁ <0x0A> <|endoftext|> a\u3000b \x1c c"), (10, "?!?! 123 \u0378 '"),
    ]
