"""Groups of equal texts against a dictionary of all texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from grantscope.llm import exact_copies


def grouped(rows):
    """What ``group_equal`` returns, by comparing whole texts."""
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    found = []
    for text, ids in groups.items():
        keep, free = max(ids, key=lambda i: -1 if i is None else i), True
        for i in ids:
            found.append((i, keep, len(ids), i == keep and free, sha256(text.encode()).hexdigest()))
            free = free and i != keep
    return sorted(found, key=str)


def rows_with_copies(rng):
    texts = ["", None, "a", "a ", "A", "\0a", "é", "é", "z" * 200_000, "z" * 199_999 + "y", "hot copy"]
    return [(i, rng.choice(texts)) for i in range(150)] + [(200 + i, "hot copy") for i in range(300)]


def test_groups_are_those_of_whole_texts(frame, odd_rows):
    rows = rows_with_copies(random.Random(6)) + [(None, "hot copy"), (None, "only here"), (None, "only here"), *odd_rows]
    assert sorted(map(tuple, exact_copies.group_equal(frame(rows)).collect()), key=str) == grouped(rows)
    assert exact_copies.group_equal(frame([])).count() == 0


def test_colliding_fingerprints_join_nothing(frame, monkeypatch):
    rows = [(i, text) for i, text in enumerate(["ab", "ba", "cd", "ab", "dc", "ba", "ab", "ba"])]
    monkeypatch.setattr(exact_copies, "_fingerprint", lambda points: lambda text: (b"same",))
    assert sorted(map(tuple, exact_copies.group_equal(frame(rows)).collect()), key=str) == grouped(rows)


def test_hashes_of_parts_combine():
    rng = np.random.default_rng(7)
    data = rng.integers(0, 256, 3 * exact_copies.CHUNK + 77, "u1").tobytes()
    hasher = exact_copies.Hasher((1234567, 7654321, 1000003, 998244353))
    plain = [0] * 4
    for byte in data:
        plain = [(h * x + byte) % p for h, x, p in zip(plain, hasher.points, exact_copies.PRIMES)]
    assert hasher(data).tolist() == plain
    for cut in (0, 1, exact_copies.CHUNK, 100_000, len(data)):
        assert hasher.join(hasher(data[:cut]), hasher(data[cut:]), len(data) - cut).tolist() == plain
