"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming carries the best score up to there and the
number of pieces on that path. Ties go as in sentencepiece: of equally good
paths the one whose last piece starts first. A character no piece covers is
spelled in bytes, one token each, at the lowest score less 10.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from grantscope.llm.texts import Memo, map_texts, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> list[str]:
    """The text pieces of a sentencepiece model, most frequent first."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [
        model.id_to_piece(i)
        for i in ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law on the rank, in sixteenths.

    Sixteenths add up without rounding, so a score does not depend on the
    order of additions and ties are real ties.
    """
    return {p: -round(16 * math.log(rank + 2)) / 16 for rank, p in enumerate(pieces)}


class UnigramCounter:
    """Counts the tokens of a text's best segmentation under ``scores``."""

    def __init__(self, scores: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        # a word starts where no piece can reach across: at a blank after something else
        self.by_word = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in scores)
        self.memo = Memo(lambda w: self.best(w if w[:1] == "\n" else SPACE + w)[1])

    def best(self, text: str) -> tuple[float, int]:
        """Score and number of tokens of the best path through ``text``."""
        n, single, unknown = len(text), self.single, self.unknown
        score, count, at = [0.0] + [-math.inf] * n, [0] * (n + 1), 0

        def close(until: int) -> None:
            for i in range(at, until):
                if text[i] not in single and score[i] + unknown > score[i + 1]:
                    score[i + 1], count[i + 1] = score[i] + unknown, count[i] + len(text[i].encode())

        for end, (size, gain) in self.automaton.iter(text):
            if at < end:
                close(end)
                at = end
            start = end + 1 - size
            total = score[start] + gain
            if total > score[end + 1]:
                score[end + 1], count[end + 1] = total, count[start] + 1
        close(n)
        return score[n], count[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return self.best((" " + text).replace(" ", SPACE))[1]
        if text[0] == " " or "  " in text:
            return sum(self.best(w.replace(" ", SPACE))[1] for w in re.findall(" +[^ ]*", " " + text))
        return sum(map(self.memo.__getitem__, text.replace("\n", " \n").split(" ")))


@lru_cache(maxsize=2)
def load(path: str) -> UnigramCounter:
    return UnigramCounter(zipf_scores(read_pieces(path)))


def _count(path: str):
    counter = load(path)
    return lambda text: (len(text), counter.count(text))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, **columns: str) -> DataFrame:
    """(id, n_chars, n_tokens) of every whole text; null and empty texts have 0."""
    path = vocabulary or tokenizer_file(None, VOCABULARY)
    return map_texts(docs, _count, (path,), {"n_chars": "long", "n_tokens": "long"}, **columns)
