"""Byte-pair ids of whole texts from a memo of short segments.

The split pattern of these tokenizers puts at most the last blank of a run
before a visible character in one string with it. A text can therefore be cut
before that blank and each segment encoded by itself. Words repeat, so most
segments come from the memo.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from grantscope.llm.texts import Memo

RUN = re.compile(r"\s\s")
SEGMENT = re.compile(r"\s+(?=\s\S)|\s?\S+|\s+")
#: White space to Python's patterns, but not to the tokenizers'.
UNSETTLED = re.compile(r"[\x1c-\x1f]")


def segment_encoder(encode: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """A function from a text to its packed ids, given one for any string.

    ``encode`` returns ids as little-endian unsigned 32-bit integers.
    """
    memo = Memo(lambda s: encode(s if s[:1] == "\n" else " " + s))
    get = memo.__getitem__

    def one(segment: str) -> bytes:
        if segment[0] == "\n":
            return get(segment)
        return get(segment[1:]) if segment[0] == " " and segment[1:2] != "\n" else encode(segment)

    def run(text: str) -> bytes:
        if not RUN.search(text):
            first, *rest = text.replace("\n", " \n").split(" ")
            return encode(first) + b"".join(map(get, rest))
        if UNSETTLED.search(text):
            return encode(text)
        return b"".join(map(one, SEGMENT.findall(text)))

    return run
