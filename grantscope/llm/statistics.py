"""Counts over one whole text, shared by the quality operators.

Words are runs of characters other than the six ASCII blanks.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"

#: What ``measure`` returns, in order.
MEASURES = (
    "n_words",
    "word_chars",  # characters in words
    "n_symbols",
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in a window of three words that occurs again
    "n_lines",  # lines with a word
    "n_upper",  # A to Z
    "n_lower",  # a to z
    "n_digits",
    "n_marks",  # exclamation and question marks
    "n_distinct_words",
    "n_doubled_words",  # words equal to the one before
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three that occur at least twice, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, reach = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def measure(text: str) -> tuple[int, ...]:
    """``MEASURES`` of a text; all 0 for an empty one."""
    raw = text.encode()
    words = raw.split()
    seen, lines, repeated = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            lines += 1
            repeated += line in seen
            seen.add(line)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        without(SYMBOLS.encode()),
        repeated,
        repeated_words(words),
        lines,
        without(UPPER),
        without(LOWER),
        without(DIGITS),
        without(b"!?"),
        len(set(words)),
        sum(map(eq, words, words[1:])),
    )
