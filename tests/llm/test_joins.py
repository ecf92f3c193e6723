"""Similarity join and vector search against comparing everything."""

from __future__ import annotations

import random

import numpy as np
import pytest

from grantscope.llm import nearest_vectors, similar_texts


def brute_force(rows, threshold=0.8):
    """(id, least linked id, links) of each row by comparing all pairs."""
    shingles = similar_texts.Shingler()
    sets = [set(shingles(t or "").tolist()) for _, t in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], least[g], n) for r, g, n in zip(rows, group, links))


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocabulary) for _ in range(90)]
    rows = [(1000 + i, " ".join(rng.choice(vocabulary) for _ in range(60))) for i in range(40)]
    for i in range(60):  # copies with up to four changed words
        copy = list(base)
        for _ in range(i % 5):
            copy[rng.randrange(90)] = rng.choice(vocabulary)
        rows.append((i + 20, " ".join(copy)))
    return rows


def test_links_and_classes_are_those_of_all_pairs(frame, near_copies, odd_rows, monkeypatch):
    rows = near_copies + [r for r in odd_rows if r[0] is not None]
    want = brute_force(rows)
    assert sorted(map(tuple, similar_texts.link_similar(frame(rows)).collect())) == want
    classes = similar_texts.link_similar(frame(rows), count_links=False).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links > 0) for r in classes) == [(i, c, n > 0) for i, c, n in want]
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 16)  # large nodes are compared in blocks
    assert sorted(map(tuple, similar_texts.link_similar(frame(rows)).collect())) == want


def test_one_document_of_each_class_stays(frame, near_copies, odd_rows):
    rows = near_copies + odd_rows
    left = similar_texts.keep_first(frame(rows))
    ids = [r.doc_id for r in left.collect()]
    assert len(ids) == len(set(ids)) and left.columns == frame(rows).columns
    assert set(ids) == {c for _, c, _ in brute_force([r for r in rows if r[0] is not None])} | {None}
    assert similar_texts.link_similar(frame([])).count() == 0


def test_kept_rows_stay_as_they_were(spark):
    rows = [(2, "one two three", "mine", {"a": 1}), (1, "one two three", None, None), (1, "one two three", None, None), (None, "four", "x", {"b": 2})]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _row string, name map<string,int>")
    assert sorted(map(tuple, similar_texts.keep_first(docs).collect()), key=str) == sorted([rows[1], rows[3]], key=str)


def test_longest_common_prefixes_come_first():
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, (60, 8), "u2")
    pairs = np.triu(rng.random((60, 60)) < 0.7, 1)
    shared = (labels[:, None] == labels).cumprod(axis=2).sum(axis=2)
    seen = [shared[part] for part in similar_texts._by_prefix(labels, pairs)]
    assert [set(part.tolist()) for part in seen] == [{n} for n in range(8, -1, -1)]
    assert sum(map(len, seen)) == pairs.sum()


def test_connected_texts_are_not_compared_again():
    sets = [np.arange(100, dtype="u8") for _ in range(50)]
    pairs = np.triu(np.ones((50, 50), bool), 1)
    assert similar_texts._overlaps(sets, iter([pairs]), 0.8, True).sum() == 50 * 49 / 2
    assert similar_texts._overlaps(sets, iter([pairs]), 0.8, False).sum() == 49


def test_prefix_is_shortened_for_the_recall():
    n = similar_texts.prefix_length(0.8, 0.995)
    recall = lambda length: 1 - (1 - 0.8**length) ** similar_texts.TREES
    assert recall(n) >= 0.995 > recall(n + 1)
    with pytest.raises(ValueError):
        similar_texts.prefix_length(0.2, 0.995)


def test_nearest_vectors_are_those_of_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CELL_QUERIES", 10)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(nearest_vectors, "BLOCK_DATA", 50)
    monkeypatch.setattr(nearest_vectors, "SAMPLE", 60)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (300, 4)) + 5 * rng.integers(-1, 2, (300, 1))
    vectors[100:200] = vectors[100]  # a third of all rows are copies
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "id long, vector array<long>")
    found = nearest_vectors.top_products(data, data.where("id % 5 = 0"), 7).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for query in range(0, 300, 5):
        others = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:7]
        assert [got[query, k + 1] for k in range(7)] == [(i, -s) for s, i in others]
    assert len(found) == 60 * 7
    few = spark.createDataFrame([(1, [1]), (2, [2, 3])], "id long, vector array<long>")
    assert [tuple(r) for r in nearest_vectors.top_products(few, few).orderBy("query_id").collect()] == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert nearest_vectors.top_products(few.limit(0), few).count() == 0
