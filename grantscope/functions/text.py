"""Text cleaning expressions: the trims, case folding and accent folding.

Three different notions of "whitespace" meet in the feeds, so each has its
own expression:

* ``trim_spaces`` removes Unicode space separators (U+0020, U+00A0, U+202F,
  ...) at both ends and keeps tabs and line breaks. It is the trim of the
  SQL-loaded feeds and of the context tables.
* ``strip_whitespace`` removes every whitespace character at both ends, tabs
  and line breaks included. It is the strip of the green-fund rows and of
  beneficiary names.
* ``squeeze_whitespace`` turns each inner run of whitespace into one space.

All are JVM-side string functions (``btrim``, ``translate``,
``regexp_replace``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (general category Zs).
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u202f\u205f\u3000"
)

# Every character that Python's str.isspace accepts: the space separators,
# the ASCII controls tab to carriage return, the four information
# separators, next line, and the line and paragraph separators.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\u2028\u2029" + SPACE_SEPARATORS

_WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode space separators, keep tabs."""
    return F.btrim(c, F.lit(SPACE_SEPARATORS))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.btrim(c, F.lit(WHITESPACE))


def squeeze_whitespace(c: Column) -> Column:
    """Turn every run of whitespace into a single plain space."""
    return F.regexp_replace(c, _WHITESPACE_CLASS + "+", " ")


def blank_to_null(c: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(c != "", c)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    The table is derived from the Unicode database by a rule, not written
    out: each code point of the Basic Multilingual Plane whose NFD form,
    with combining marks dropped, is a single other character maps to that
    character, and combining marks map to nothing.
    """
    source, target, dropped = [], [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        base = "".join(
            d for d in unicodedata.normalize("NFD", ch) if not unicodedata.combining(d)
        )
        if base != ch and len(base) == 1:
            source.append(ch)
            target.append(base)
    return "".join(source) + "".join(dropped), "".join(target)


def remove_accents(c: Column) -> Column:
    """Drop accents: canonical decomposition without its combining marks."""
    matching, replace = _accent_table()
    return F.translate(c, matching, replace)


def fold_for_search(c: Column) -> Column:
    """Upper-case, then remove accents: the comparison key of the searches."""
    return remove_accents(F.upper(c))


def fold_text(text: str) -> str:
    """The same folding as ``fold_for_search``, for a Python string."""
    upper = text.upper()
    return "".join(
        d for d in unicodedata.normalize("NFD", upper) if not unicodedata.combining(d)
    )


def name_variant_key(c: Column) -> Column:
    """Key under which spellings differing in case, accents or spacing meet."""
    return squeeze_whitespace(fold_for_search(c))


assert sys.maxunicode > 0xFFFF
