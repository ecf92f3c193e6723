"""Language of texts by unigram piece probabilities, summed over segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to spell it in pieces, found by
the forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.texts import tokenizer_file
from grantscope.llm.token_counts import SPACE, VOCABULARY, read_pieces
from grantscope.operators.quantiles import exact_median

UNDETERMINED = "und"
#: Longer words are scored in parts of this many letters, so no product underflows.
PART = 48
WORD = regex.compile(rf"\p{{L}}{{1,{PART}}}")
#: New words are scored together for so many texts.
TEXTS_AT_ONCE = 256
#: A letter that no piece covers, alike in every language.
UNCOVERED = 1e-6
#: How much less likely per letter, as a logarithm, than its language's usual text a
#: text may be. Junk within a language stays above this, related languages fall below.
UNLIKE = 1.5
#: Different words that are counted before their pieces are looked up.
WORDS_AT_ONCE = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """``probabilities[i, k]``: of piece ``i`` in language ``k``."""

    vocabulary: str
    languages: list[str]
    probabilities: np.ndarray


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class PieceFinder:
    """Lists every occurrence of a vocabulary's pieces."""

    def __init__(self, path: str):
        self.pieces = read_pieces(path)
        self.sizes = np.array([len(p) for p in self.pieces] + [1])  # the last for uncovered letters
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def find(self, text: str) -> np.ndarray:
        """Rows of (position of the last letter, piece)."""
        return np.fromiter(chain.from_iterable(self.automaton.iter(text)), "i8").reshape(-1, 2)


def fit(
    docs: DataFrame,
    vocabulary: str | None = None,
    smoothing: float = 0.05,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Piece probabilities of each language named in ``lang_col``.

    All texts count, with every occurrence of a piece in a word. Rows without a
    text or language teach nothing.
    """
    path = vocabulary or tokenizer_file(None, VOCABULARY)
    known = _labelled(docs, text_col, lang_col)
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(path, [], np.zeros((0, 0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PieceFinder(path)
        found: dict[str, np.ndarray] = {}
        held: dict[str, Counter[str]] = {}

        def look_up() -> None:
            for lang, times in held.items():
                counts = found.setdefault(lang, np.zeros(len(finder.pieces)))
                last, piece = finder.find(SPACE + SPACE.join(times)).T
                per_letter = np.repeat(list(times.values()), [len(w) + 1 for w in times])
                counts += np.bincount(piece, per_letter[last], len(counts))
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if fresh := words(text.as_py()):
                    held.setdefault(lang, Counter()).update(fresh)
            if sum(map(len, held.values())) > WORDS_AT_ONCE:
                look_up()
        look_up()
        for lang, counts in found.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                ["lang", "piece", "n"],
            )

    totals = known.mapInArrow(count, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    counts = np.full((len(read_pieces(path)), len(languages)), smoothing)
    for row in totals.toLocalIterator():  # at most vocabulary x languages
        counts[row["piece"], languages.index(row["lang"])] += row["n"]
    return LanguageModel(path, languages, counts / counts.sum(axis=0))


def _labelled(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, text) of the texts whose language is named."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())


def least_evidence(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """By language, the evidence under which a text isn't in it.

    That is ``UNLIKE`` less than the median of all texts in ``docs`` that are
    named as being in the language. Languages without any word are left out.
    """
    if not model.languages:
        return {}
    judged = predict(_labelled(docs, text_col, lang_col), model, id_col="lang")
    return {r["lang"]: r["usual"] - UNLIKE for r in exact_median(judged, ["lang"], "evidence", "usual").collect()}


class WordScores:
    """Log-probabilities of words in each language, kept for words seen before."""

    def __init__(self, model: LanguageModel, limit: int = 400_000):
        self.finder = PieceFinder(model.vocabulary)
        self.probabilities = np.vstack([model.probabilities, np.full(len(model.languages), UNCOVERED)])
        self.known: dict[str, int] = {}
        self.table = np.zeros((limit, len(model.languages)))

    def forward(self, fresh: list[str]) -> np.ndarray:
        """Each word summed over its segmentations, all words a letter at a time."""
        letters = SPACE + SPACE.join(fresh)
        sizes = np.array([len(w) + 1 for w in fresh])
        first = np.cumsum(sizes) - sizes
        last, piece = self.finder.find(letters).T
        covered = np.zeros(len(letters), bool)
        covered[last[self.finder.sizes[piece] == 1]] = True
        gaps = np.flatnonzero(~covered)
        last, piece = np.append(last, gaps), np.append(piece, np.full_like(gaps, len(self.finder.pieces)))
        word = np.repeat(np.arange(len(fresh)), sizes)[last]
        end, size = last - first[word] + 1, self.finder.sizes[piece]
        step = end * (PART + 2) + size  # a word has one piece of each size ending at a letter
        order = np.argsort(step, kind="stable")
        word, end, size, piece, step = (x[order] for x in (word, end, size, piece, step))
        total = np.zeros((int(sizes.max()) + 1, len(fresh), self.table.shape[1]))
        total[0] = 1.0
        bounds = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
        for a, b in zip(bounds, bounds[1:]):
            w = word[a:b]
            total[end[a], w] += total[end[a] - size[a], w] * self.probabilities[piece[a:b]]
        return np.log(total[sizes, np.arange(len(fresh))])

    def totals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The summed log-probabilities of each list of words."""
        fresh = list(set().union(*texts).difference(self.known))
        if len(self.known) + len(fresh) > len(self.table):
            self.known.clear()
            fresh = list(set().union(*texts))
            if len(fresh) > len(self.table):
                half = len(texts) // 2
                if half:
                    return self.totals(texts[:half]) + self.totals(texts[half:])
                self.table = np.zeros((len(fresh), self.table.shape[1]))
        if fresh:
            start = len(self.known)
            self.table[start : start + len(fresh)] = self.forward(fresh)
            self.known.update(zip(fresh, range(start, start + len(fresh))))
        row = self.known.__getitem__
        return [self.table[list(map(row, found))].sum(axis=0) if found else np.zeros(0) for found in texts]


def predict(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, lang_pred, score, evidence) of every whole text.

    ``score`` is the probability of the predicted language against the other
    learned ones; ``evidence`` is the text's log-probability in it per letter,
    word ends included, and null for ``und``. Texts that are null or have no letter are ``und`` with
    score 0, as is every text where nothing was learned; ties go to the first
    language by name.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = source.select(id_col, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("evidence")).schema

    def judge(total: np.ndarray, found: list[str]) -> tuple[str, float, float | None]:
        if not len(total):
            return UNDETERMINED, 0.0, None
        odds = np.exp(total - total.max())
        letters = len(found) + sum(map(len, found))
        return model.languages[int(total.argmax())], float(1 / odds.sum()), float(total.max() / letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model) if model.languages else None
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [words(t.as_py() or "") for t in part.column(1)]
                totals = scores.totals(texts) if scores else [np.zeros(0)] * len(texts)
                found, score, evidence = zip(*map(judge, totals, texts))
                numbers = [pa.array(x, pa.float64()) for x in (score, evidence)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string()), *numbers], schema.names)

    return source.mapInArrow(run, schema)
