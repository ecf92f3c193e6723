"""Byte-level BPE through a sentencepiece model written from the vocabulary.

Every byte is mapped to one character of its own, so each ranked byte string
becomes a piece, scored by its negative rank: sentencepiece then merges the
same pairs in the same order as the ranks say. The model is serialised
directly (a few protobuf fields), with identity normalisation.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.segments import segment_encoder
from grantscope.llm.texts import map_texts, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Splits a text into the strings that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that stand for the bytes 0 to 255: letters without blanks or controls.
BYTE_CHARS = {b: chr(0x4E00 + b) for b in range(256)}

#: Kinds of pieces and of models in the serialised form.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: a varint, a 32-bit float or a byte string."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(pieces: list[tuple[str, float]], model_type: int, spell_bytes: bool = False) -> bytes:
    """A serialised model: ``pieces`` with ids in order, then the unknown piece.

    With ``spell_bytes`` characters that no piece covers become byte pieces,
    blanks become U+2581 and a text starts with one.
    """
    entries = [(p, s, NORMAL) for p, s in pieces] + [("<unk>", 0.0, UNKNOWN)]
    if spell_bytes:
        entries += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)]
    body = b"".join(
        _field(1, _field(1, p.encode()) + _field(2, float(s)) + _field(3, kind)) for p, s, kind in entries
    )
    trainer = _field(3, model_type) + _field(40, len(pieces))
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no begin, end or padding piece
    if spell_bytes:
        trainer += _field(35, 1)
    blanks = int(spell_bytes)
    normalizer = _field(1, b"identity") + _field(3, blanks) + _field(4, 0) + _field(5, blanks)
    return body + _field(2, trainer) + _field(3, normalizer)


class BytePairs:
    """Encodes texts to ids and back by the ranks in a file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        by_rank = sorted(self.ranks, key=self.ranks.get)
        self.ids = np.array([self.ranks[t] for t in by_rank], dtype="<u4")
        self.token = {self.ranks[t]: t for t in by_rank}
        pieces = [(self._mapped(t), -float(self.ranks[t])) for t in by_rank]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces, BPE))
        self.split = regex.compile(SPLIT)
        self.encode = segment_encoder(self._encode)

    @staticmethod
    def _mapped(token: bytes) -> str:
        return token.decode("latin-1").translate(BYTE_CHARS)

    def _encode(self, text: str) -> bytes:
        out = []
        for part in self.split.findall(text):
            raw = part.encode()
            rank = self.ranks.get(raw)
            if rank is None:
                out.append(self.ids[self.model.encode(self._mapped(raw))].tobytes())
            else:
                out.append(struct.pack("<I", rank))
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    return BytePairs(path)


def _ids(path: str):
    pairs = load(path)
    return lambda text: (np.frombuffer(pairs.encode(text), "<u4").astype("<i4"),)


def _digest(path: str):
    pairs = load(path)

    def one(text: str) -> tuple:
        packed = pairs.encode(text)
        restored = pairs.decode(packed)
        return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(restored).hexdigest()

    return one


def encode(docs: DataFrame, ranks_path: str | None = None, **columns: str) -> DataFrame:
    """(id, ids): the token ids of every whole text; a null text has none."""
    return map_texts(docs, _ids, (ranks_path or tokenizer_file(None, RANKS),), {"ids": "array<int>"}, **columns)


def decode(encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with its ids turned back into ``text``; null ids give null.

    Ids that end inside a character, as a cut sequence may, leave a U+FFFD there.
    """
    path = ranks_path or tokenizer_file(None, RANKS)

    @F.pandas_udf("string")
    def restored(ids: pd.Series) -> pd.Series:
        pairs = load(path)
        return ids.map(
            lambda x: None if x is None else pairs.decode(np.asarray(x, "<u4").tobytes()).decode(errors="replace")
        )

    return encoded.withColumn("text", restored(F.col(ids_col).cast("array<int>")))


def round_trip_digest(docs: DataFrame, ranks_path: str | None = None, **columns: str) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    The ids are hashed as little-endian unsigned 32-bit integers and then
    decoded; a text is restored exactly where ``decoded_sha256`` is the
    SHA-256 of its UTF-8 bytes. Null and empty texts have no ids.
    """
    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(docs, _digest, (ranks_path or tokenizer_file(None, RANKS),), fields, **columns)
