"""The queries over whole tables against plain versions of what they promise."""

from __future__ import annotations

import os
import re
import struct
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from grantscope.llm import byte_pairs, queries
from grantscope.llm.texts import tokenizer_file

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def labels(spark, odd):
    return {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect() if r.quality is not None}


def by_id(rows):
    return {r[0]: r for r in rows.collect()}


def test_quality_rules(spark, odd, documents):
    rows = by_id(queries.document_quality_rules(spark, odd))
    assert set(rows) == set(documents)
    for i, doc in documents.items():
        text, row = doc.text or "", rows[i]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        repeated = {k for at, w in enumerate(windows) if seen[w] > 1 for k in (at, at + 1, at + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_scores(spark, odd, documents, labels):
    rows = by_id(queries.document_quality_scores(spark, odd))
    assert set(rows) == set(documents)
    for i, row in rows.items():
        assert row.held_out == (crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    judged = [rows[i].predicted == quality for i, quality in labels.items() if i in rows and rows[i].held_out]
    assert sum(judged) >= 0.9 * len(judged)


def test_languages(spark, odd, documents):
    rows = by_id(queries.document_languages(spark, odd))
    assert set(rows) == set(documents)
    for i, row in rows.items():
        assert row.held_out == (crc32(str(i).encode()) % 4 == 2)
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in documents[i].text or ""))
        assert 0 <= row.score <= 1
    judged = [rows[i].lang_pred == d.lang for i, d in documents.items() if d.lang and rows[i].held_out and rows[i].lang_pred != "und"]
    assert sum(judged) >= 0.95 * len(judged)


def test_nearest_embeddings(spark, odd):
    table = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    usable = {r.vec_id: r.embedding for r in table if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    whole = {i: np.floor(64 * np.array(v, "f8")).astype("i8") for i, v in usable.items()}
    want = set()
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query and len(v) == len(whole[query]))
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    assert {tuple(r)[:4] for r in queries.nearest_embeddings(spark, odd).collect()} == want


@needs_tokenizers
def test_byte_pairs(spark, odd, documents):
    ranks = byte_pairs.read_ranks(tokenizer_file(None, "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = by_id(queries.document_byte_pairs(spark, odd))
    for i, doc in documents.items():
        ids = plain.encode_ordinary(doc.text or "")
        want = (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha256((doc.text or "").encode()).hexdigest())
        assert tuple(rows[i])[1:4] == want


@needs_tokenizers
def test_packing(spark, odd, documents):
    tokenizer = Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0] for i, d in documents.items()}
    pieces, sequences = {}, {}
    for r in queries.packed_documents(spark, odd).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == crc32(struct.pack(f"<{len(part)}I", *part))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for i, parts in pieces.items():
        parts.sort()
        assert [p for p, *_ in parts] == list(range(len(parts))) and len(parts) == -(-len(ids[i]) // 2048)
        assert [s for _, s, _ in parts] == [0, *np.cumsum([n for *_, n in parts])[:-1]] and all(n == 2048 for *_, n in parts[1:])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 2048
    assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / 2048 + 1


def test_equal_documents(spark, odd, documents):
    groups = {}
    for i, doc in documents.items():
        groups.setdefault(doc.text or "", []).append(i)
    rows = by_id(queries.equal_documents(spark, odd))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(rows[i])[1:] == (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())
