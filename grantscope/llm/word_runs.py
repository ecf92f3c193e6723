"""Stretches of words that repeat with a fixed period, found in each whole text.

The suffixes of a text's words, in order, form a tree of intervals by the
number of words they share. Going from the deepest interval up, each one lists
where its suffixes start, in text order, each with the word to its left. Two
neighbours in such a list that come together at a common length of l words and
have different words to their left are a maximal pair. If they lie no more than
l words apart, they bound a run: it can't be extended, and the distance is its
smallest period, since a smaller one would put another suffix between them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame

from grantscope.llm.texts import map_texts

#: Words of the shortest run.
SHORTEST = 12
#: Two suffixes that bound a run share at least so many words.
SHARED = SHORTEST // 2
MIX = np.uint64(0x9E3779B97F4A7C15)


def may_repeat(words: np.ndarray) -> bool:
    """Whether some ``SHARED`` words in a row occur twice; without them there is no run."""
    count = len(words) - SHARED + 1
    if count < 2:
        return False
    total = np.zeros(count, "u8")
    for i in range(SHARED):
        total = (total ^ (total >> np.uint64(29))) * MIX + words[i : i + count].astype("u8")
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``words`` in order, by doubling compared prefixes."""
    n, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype("i8")
    while True:
        after = np.zeros(n, "i8")
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        placed = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(placed[1:] != placed[:-1])])
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


def shared_with_next(words: list[int], order: list[int]) -> list[int]:
    """How many words each suffix shares with the next one in order."""
    n = len(words)
    place = [0] * n
    for at, start in enumerate(order):
        place[start] = at
    shared, length = [0] * n, 0
    for i in range(n):
        at = place[i] + 1
        if at == n:
            length = 0
            continue
        j = order[at]
        end = n - max(i, j)
        while length < end and words[i + length] == words[j + length]:
            length += 1
        shared[at - 1] = length
        length = max(length - 1, 0)
    return shared


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in this order."""
    if not may_repeat(words):
        return []
    order = suffix_order(words).tolist()
    words = words.tolist()
    runs = []

    def merged(a: list[int], b: list[int], length: int) -> list[int]:
        """Both lists as one; pairs that now become neighbours share ``length`` words."""
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        for start in small:
            insort(large, start)
        new = set(small)
        for start in small:
            at = bisect_left(large, start)
            for i, j in zip(large[max(at - 1, 0) : at + 1], large[max(at, 1) : at + 2]):
                period = j - i
                if (i in new) == (j in new) or period > length or period + length < SHORTEST:
                    continue
                if i == 0 or words[i - 1] != words[j - 1]:
                    runs.append((i, period + length, period))
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    for start, shared in zip(order, shared_with_next(words, order)):
        starts = [start]
        while open_intervals and open_intervals[-1][0] >= max(shared, SHARED):
            length, held = open_intervals.pop()
            starts = merged(held, starts, length)
        if shared >= SHARED:
            open_intervals.append((shared, starts))
    return sorted(runs)


def _collapse():
    def one(text: str) -> tuple:
        pieces = text.encode().split()
        ids: dict[bytes, int] = {}
        words = np.fromiter((ids.setdefault(w, len(ids)) for w in pieces), "i8", len(pieces))
        runs = find_runs(words)
        if runs:
            dropped = np.zeros(len(words) + 1, "i8")
            for start, length, period in runs:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            pieces = [pieces[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        starts, lengths, periods = zip(*runs) if runs else ((), (), ())
        return len(words), starts, lengths, periods, b" ".join(pieces).decode()

    return one


def collapse_runs(docs: DataFrame, **columns: str) -> DataFrame:
    """(id, n_words, starts, lengths, periods, collapsed) of each whole text.

    Words are parted by ASCII white space and numbered from 0. A run is a
    stretch of at least 12 words, and of two periods, in which words one period
    apart are equal; neither neighbouring word extends it. ``collapsed`` keeps
    only the first period of every run, with one blank between words. A null
    text, like an empty one, has no words and no runs.
    """
    fields = {"n_words": "long", "starts": "array<long>", "lengths": "array<long>", "periods": "array<long>", "collapsed": "string"}
    return map_texts(docs, _collapse, (), fields, **columns)
