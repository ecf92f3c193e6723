"""Token operators against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from grantscope.llm import byte_pairs, packing, token_counts
from grantscope.llm.texts import tokenizer_file

ALPHABET = "ab 'sé\n\t  \r12.!_\x1c\x85 日本🙂the ation"


@pytest.fixture(scope="module")
def texts(odd_rows):
    rng = random.Random(3)
    made = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    return [t for _, t in odd_rows if t] + made


def test_unigram_counts_are_those_of_sentencepiece(texts):
    path = tokenizer_file(None, token_counts.VOCABULARY)
    scores = token_counts.zipf_scores(token_counts.read_pieces(path))
    model = byte_pairs.sentencepiece_model(list(scores.items()), byte_pairs.UNIGRAM, spell_bytes=True)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.UnigramCounter(scores)
    assert [counter.count(t) for t in texts] == [len(reference.encode(t)) for t in texts]


def test_ties_go_to_the_longest_last_piece():
    counter = token_counts.UnigramCounter({"▁": -1.0, "a": -1.0, "aa": -2.0, "aaa": -2.0})
    assert counter.best("aaa") == (-2.0, 1)
    assert counter.best("aa") == (-2.0, 1)
    assert counter.best("é") == (-12.0, 2)


def test_counts_of_odd_rows(frame, odd_rows):
    found = {r.doc_id: r for r in token_counts.count_tokens(frame(odd_rows)).collect()}
    assert found[1].n_tokens == found[2].n_tokens == 0 and found[4].n_tokens > 0
    assert token_counts.count_tokens(frame(odd_rows)).count() == len(odd_rows)


def test_byte_pairs_are_those_of_tiktoken_and_decode(frame, odd_rows, texts):
    path = tokenizer_file(None, byte_pairs.RANKS)
    reference = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={}
    )
    pairs = byte_pairs.BytePairs(path)
    for text in texts:
        packed = np.array(reference.encode_ordinary(text), "<u4").tobytes()
        assert pairs.encode(text) == packed
        assert pairs.decode(packed) == text.encode()
    for row, (_, text) in zip(byte_pairs.round_trip_digest(frame(odd_rows)).collect(), odd_rows):
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    restored = byte_pairs.decode(byte_pairs.encode(frame(odd_rows)))
    assert [r.text for r in restored.collect()] == [t or "" for _, t in odd_rows]


def test_best_fit_plan_places_every_piece_once():
    rng = random.Random(5)
    histogram = {length: rng.randint(1, 60) for length in rng.sample(range(1, 101), 60)}
    used, placed = defaultdict(list), defaultdict(int)
    for length, a, b, first, offset in packing.plan(histogram, 100):
        placed[length] += b - a
        for i in range(b - a):
            used[first + i].append((offset, length))
    assert placed == histogram
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    room: list[int] = []  # best fit one piece at a time
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            fitting = [(free, i) for i, free in enumerate(room) if free >= length]
            if fitting:
                room[min(fitting)[1]] -= length
            else:
                room.append(100 - length)
    assert len(used) == len(room)


def test_packed_pieces_hold_the_tokenizer_ids(frame, odd_rows):
    reference = Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json"))
    rows = packing.pack(frame(odd_rows), capacity=64).collect()
    ids = {i: reference.encode(t or "", add_special_tokens=False).ids + [0] for i, t in odd_rows}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.offset + r.length <= 64
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, _ in odd_rows)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert packing.pack(frame([])).count() == 0
