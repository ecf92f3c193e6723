"""Texts that share most of their five-word shingles, by a forest of MinHash tries.

Every text gets a signature of 128 values, eight in each of 16 trees. A tree is
a sorted trie of signatures: texts meet under the prefixes that they share.
Texts with the longest common prefix are compared first; then prefixes are
shortened by one value at a time until pairs at the threshold meet with the
recall asked for. Where only classes matter, a text's prefixes are followed no
further than they lead to texts outside its class, so many near copies of one
text cost little. Texts are compared by their whole sets of shingles.

Texts with equal sets are joined only once, under the least id among them.
Large nodes are compared in blocks, so no task holds one whole, and what
leaves a block is one row per text, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StructField, StructType

from grantscope.llm.texts import Memo, map_texts
from grantscope.operators.components import connected_components
from grantscope.sources.store import ensure_checkpoint_dir

SHINGLE = 5
TREES = 16
LONGEST = 8
#: Members and shingles of a block: what a task holds of a node at once.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1_000_000
#: Pairs whose signatures agree this much less than the threshold aren't compared:
#: over four standard deviations.
MARGIN = 0.18

_random = np.random.default_rng(11)
WINDOW = _random.integers(1, 1 << 63, SHINGLE, dtype="u8") | np.uint64(1)
HASHES = _random.integers(1, 1 << 63, (TREES * LONGEST, 1), dtype="u8") | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, recall: float) -> int:
    """How far prefixes are shortened until pairs at ``threshold`` meet with ``recall``."""
    for length in range(LONGEST, 0, -1):
        if 1 - (1 - threshold**length) ** TREES >= recall:
            return length
    raise ValueError(f"pairs with a similarity of {threshold} can't be found with a probability of {recall}")


def _word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


class Shingler:
    """The set of a text's shingles, as sorted 64-bit hashes.

    Words are parted by white space and compared in small letters. A text of
    fewer than five words is one shingle; one without words has none.
    """

    def __init__(self):
        self.hash = Memo(_word_hash).__getitem__

    def __call__(self, text: str) -> np.ndarray:
        words = text.lower().split()
        values = np.fromiter(map(self.hash, words), "u8", len(words))
        width = min(SHINGLE, len(values))
        if not width:
            return values
        count = len(values) - width + 1
        total = np.full(count, width, "u8")
        for i in range(width):
            total = (total ^ (total >> np.uint64(29))) * MIX + values[i : i + count] * WINDOW[i]
        total ^= total >> np.uint64(32)
        return np.unique(total * MIX)


def _sketch(length: int):
    shingles = Shingler()
    tree = np.arange(TREES, dtype="u8")

    def one(text: str) -> tuple:
        found = shingles(text)
        if not len(found):
            return None, 0, None, None
        least = np.full(len(HASHES), np.iinfo("u8").max, "u8")
        for at in range(0, len(found), 4096):
            np.minimum(least, (HASHES * found[at : at + 4096]).min(axis=1), out=least)
        least >>= np.uint64(16)
        node = tree
        for value in least.reshape(TREES, LONGEST)[:, :length].T:
            node = (node ^ (node >> np.uint64(31))) * MIX + value
        return xxhash.xxh3_128_digest(found.tobytes()), len(found), node.view("i8"), least.astype("u2").tobytes()

    return one


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows with equal first ``keys`` columns, from sorted batches."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        values = np.column_stack([table.column(i).to_numpy() for i in range(keys)])
        bounds = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for a, b in zip(bounds, bounds[1:]):
            yield table.slice(a, b - a)
        held = table.slice(bounds[-1])
    if held is not None:
        yield held


KEYS = ["node", "low", "high"]


def _tree(group: pa.Table) -> int:
    """The first tree in which the texts of a group meet."""
    nodes = np.array(group.column("nodes").combine_chunks().flatten()).reshape(-1, TREES)
    return int(np.flatnonzero((nodes == group.column("node")[0].as_py()).all(axis=0))[0])


def _signatures(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("signature").to_pylist()), "u2").reshape(group.num_rows, -1)


def _maybe_similar(group: pa.Table, threshold: float) -> np.ndarray:
    """Which pairs (i < j) of a group to compare, as a matrix.

    Their signatures agree nearly enough, their sizes allow the threshold, and
    they met under no earlier tree, where they would be compared already.
    """
    n = group.num_rows
    column = lambda name: group.column(name).combine_chunks()
    size = column("size").to_numpy()
    nodes = np.array(column("nodes").flatten()).reshape(n, TREES)
    signature = _signatures(group)
    pairs = np.triu(np.ones((n, n), bool), 1)
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    if low != high:
        part = column("part").to_numpy()
        pairs &= part[:, None] != part[None, :]
    pairs &= np.minimum.outer(size, size) >= threshold * np.maximum.outer(size, size)
    for t in range(_tree(group)):
        pairs &= nodes[:, t][:, None] != nodes[:, t][None, :]
    i, j = np.nonzero(pairs)
    for at in range(0, len(i), 1 << 16):
        a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
        pairs[a, b] = (signature[a] == signature[b]).mean(axis=1) >= threshold - MARGIN
    return pairs


def _candidates(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, len(KEYS)):
            pairs = _maybe_similar(group, threshold)
            kept = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
            if len(kept):
                yield from group.take(pa.array(kept)).combine_chunks().to_batches()

    return run


def _by_prefix(labels: np.ndarray, pairs: np.ndarray) -> Iterator[np.ndarray]:
    """``pairs`` in parts: those with the longest common prefix first, then the next shorter."""
    order = np.lexsort(labels.T[::-1])
    common = (labels[order[1:]] == labels[order[:-1]]).cumprod(axis=1).sum(axis=1)
    prefix, left = np.zeros(len(labels), int), pairs
    for length in range(labels.shape[1], -1, -1):
        prefix[order[1:]] = np.cumsum(common < length)
        meet = left & (prefix[:, None] == prefix)
        if meet.any():
            yield meet
            left = left & ~meet


def _overlaps(sets: list[np.ndarray], parts: Iterator[np.ndarray], threshold: float, every: bool) -> np.ndarray:
    """Pairs whose sets have a Jaccard similarity of ``threshold`` or more.

    ``parts`` are the pairs to compare, one matrix after the other. Unless
    ``every`` pair is asked for, those that links already connect are left out.
    """
    sizes = np.array(list(map(len, sets)))
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(place, np.cumsum(sizes)[:-1])
    marked, similar = np.zeros(len(values), bool), np.zeros((len(sets), len(sets)), bool)
    group = np.arange(len(sets))
    for pairs in parts:
        for i in np.flatnonzero(pairs.any(axis=1)):
            others = np.flatnonzero(pairs[i] & (every | (group != group[i])))
            if not len(others):
                continue
            marked[places[i]] = True
            common = np.array([np.count_nonzero(marked[places[j]]) for j in others])
            marked[places[i]] = False
            found = others[common >= threshold * (sizes[i] + sizes[others] - common)]
            similar[i, found] = True
            group[np.isin(group, group[found])] = group[i]
    return similar


def _names(column: pa.Array) -> list:
    """Ids that Python can put in order, those of several parts as tuples."""
    return [tuple(v.values()) if isinstance(v, dict) else v for v in column.to_pylist()]


def _verified(threshold: float, every: bool):
    """From groups with texts: each text's linked rows and the least text it hangs on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        for group in _groups(batches, len(KEYS)):
            labels = _signatures(group).reshape(-1, TREES, LONGEST)[:, _tree(group)]
            parts = _by_prefix(labels, _maybe_similar(group, threshold))
            pairs = _overlaps([shingles(t.as_py()) for t in group.column("text")], parts, threshold, every)
            linked = pairs | pairs.T
            kept = np.flatnonzero(linked.any(axis=1))
            if not len(kept):
                continue
            linked = linked[np.ix_(kept, kept)]
            rows = np.array(group.column("rows").combine_chunks())[kept]
            first = group.column("first").combine_chunks().take(pa.array(kept))
            names = _names(first)
            order = np.array(sorted(range(len(names)), key=names.__getitem__))
            rank = np.argsort(order)
            root, before = rank, None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
                root = np.minimum(root, root[order[root]])
            yield pa.RecordBatch.from_arrays(
                [first, pa.array(linked @ rows), first.take(pa.array(order[root]))], ["first", "links", "root"]
            )

    return run


def link_similar(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """(id, class_id, n_links): one row per row of ``docs``.

    Two rows are linked if their shingle sets have a Jaccard similarity of
    ``threshold`` or more. ``n_links`` counts a row's linked rows, equal ones
    included; ``class_id`` is the least id that links lead to. Texts without a
    word, and null ones, are linked to nothing. A row with a null id is left
    out, as it can be named by nothing. Without ``count_links`` texts of one
    class are only compared until it holds together, and ``n_links`` tells no
    more than whether there are any.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    fields = {"content": "binary", "size": "int", "nodes": "array<long>", "signature": "binary"}
    length = prefix_length(threshold, recall)
    sketches = map_texts(texts, _sketch, (length,), fields, id_col="id").checkpoint()

    distinct = (
        sketches.where("size > 0")
        .groupBy("content")
        .agg(F.min(F.struct("id", "size", "nodes", "signature")).alias("s"), F.count(F.lit(1)).alias("rows"))
        .select(F.col("s.id").alias("first"), "rows", "s.size", "s.nodes", "s.signature", "content")
        .checkpoint()
    )
    under = distinct.select("first", "size", F.explode("nodes").alias("node"))
    shared = under.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    members = (
        under.join(shared.select("node", blocks.alias("blocks")), "node")
        .withColumn("part", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "first")
        .join(distinct.drop("content"), "first")
        .select(*KEYS, "part", "first", "rows", "size", "nodes", "signature")
    )
    candidates = members.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_candidates(threshold), members.schema)
    candidates = candidates.checkpoint()
    wanted = candidates.select("first").distinct()
    whole = texts.join(wanted.withColumnRenamed("first", "id"), "id", "left_semi").dropDuplicates(["id"])
    linked = StructType([StructField("first", texts.schema["id"].dataType), StructField("links", LongType())]).add("root", texts.schema["id"].dataType)
    compared = candidates.join(whole.withColumnRenamed("id", "first"), "first").select(*members.columns, "text")
    verified = (
        compared.repartition(*KEYS)
        .sortWithinPartitions(*KEYS)
        .mapInArrow(_verified(threshold, count_links), linked)
        .checkpoint()
    )
    classes = connected_components(verified, "first", "root")
    links = verified.groupBy("first").agg(F.sum("links").alias("links"))
    found = (
        distinct.select("content", "first", "rows")
        .join(links, "first", "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "content",
            F.coalesce("component", "first").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
        )
    )
    return sketches.select("id", "content").join(found, "content", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_first(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each class of similar texts: that of the least id.

    Rows are told apart by their whole contents, so different texts under one
    id all stay, as do those without an id; a row with an id goes before one
    without. Of rows equal in every column one stays.
    """
    flat = [F.to_json(f.name) if isinstance(f.dataType, (StructType, ArrayType, MapType)) else F.col(f.name) for f in docs.schema]
    name = F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        *[F.xxhash64(F.lit(seed), *flat).alias(f"contents_{seed}") for seed in (1, 2)],
    )
    rows = docs.select(name.alias("name"), F.struct("*").alias("row"), F.col(text_col).alias("text"))
    first = link_similar(rows, threshold, id_col="name", count_links=False).select("class_id").distinct()
    kept = rows.select("name", "row").join(first.withColumnRenamed("class_id", "name"), "name", "left_semi")
    return kept.dropDuplicates(["name"]).select("row.*")
