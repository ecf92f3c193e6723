"""Runs of words against sliding every period over the text."""

from __future__ import annotations

import random

import numpy as np

from grantscope.llm import word_runs


def slid(words):
    """(start, length, period) of every run, trying each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_are_those_found_by_sliding():
    rng = random.Random(5)
    for _ in range(3000):
        n, kinds = rng.randrange(70), rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randrange(1, 9)
            for i in range(start + period, n):
                words[i] = words[i - period]
        assert word_runs.find_runs(np.array(words, "i8")) == slid(words)


def test_each_run_keeps_its_first_period(frame, odd_rows):
    docs = [(20, "x a b c " + "a b c\n" * 4 + "end"), (21, "a b " * 6), (22, "a b " * 5), *odd_rows]
    found = {r.doc_id: r for r in word_runs.collapse_runs(frame(docs)).collect()}
    assert tuple(found[20])[1:] == (17, [1], [15], [3], "x a b c end")
    assert tuple(found[21])[1:] == (12, [0], [12], [2], "a b")
    assert tuple(found[22])[1:] == (10, [], [], [], "a b a b a b a b a b")
    assert tuple(found[6])[1:] == (20_001, [0], [20_000], [1], "word " + "x" * 5_000)
    assert tuple(found[1])[1:] == tuple(found[3])[1:] == (0, [], [], [], "")
    assert len(word_runs.collapse_runs(frame(docs)).collect()) == len(docs)
    assert word_runs.collapse_runs(frame([])).count() == 0
