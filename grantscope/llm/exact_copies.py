"""Groups of equal texts, found by fingerprints and proved by comparing.

A fingerprint is a polynomial over a text's bytes, taken modulo four primes at
points drawn anew for each run. A text is hashed in chunks of equal length, all
at once; the hash of two neighbours is the first one's, shifted by the length
of the second, plus the second one's. Texts under one fingerprint are then
compared chunk by chunk with one of them, so that even a collision of
fingerprints never joins different texts.
"""

from __future__ import annotations

import secrets

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.texts import map_texts
from grantscope.sources.store import ensure_checkpoint_dir

CHUNK = 1 << 16
#: The four greatest primes below 2**31.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
#: Parts that the rows of one large group are dealt to when it is counted.
PARTS = 64
#: Texts compared with one copy of their group's first text.
COMPARED = 512


class Hasher:
    """Polynomial hashes at ``points``, one for each prime."""

    def __init__(self, points: tuple[int, ...]):
        self.primes = np.array(PRIMES, "u8")
        self.points = points
        powers = np.ones((1, len(PRIMES)), "u8")
        while len(powers) < CHUNK:
            powers = np.concatenate([self.shift(powers, len(powers)), powers])
        self.powers = powers

    def shift(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the same bytes with ``length`` zero bytes after them."""
        return hashes * np.array([pow(x, length, p) for x, p in zip(self.points, PRIMES)], "u8") % self.primes

    def join(self, first: np.ndarray, second: np.ndarray, length: int) -> np.ndarray:
        """The hash of two neighbours, the second of which has ``length`` bytes."""
        return (self.shift(first, length) + second) % self.primes

    def __call__(self, data: bytes) -> np.ndarray:
        values = np.frombuffer(data, "u1")
        whole = len(values) // CHUNK * CHUNK
        rest = len(values) - whole
        found = np.zeros(len(PRIMES), "u8")
        for chunk in values[:whole].reshape(-1, CHUNK):
            found = self.join(found, chunk.astype("u8") @ self.powers % self.primes, CHUNK)
        return self.join(found, values[whole:].astype("u8") @ self.powers[CHUNK - rest :] % self.primes, rest)


def _fingerprint(points: tuple[int, ...]):
    hasher = Hasher(points)

    def one(text: str) -> tuple:
        data = text.encode()
        return (hasher(data).astype("<u4").tobytes() + len(data).to_bytes(8, "little"),)

    return one


def _with_groups(rows: DataFrame) -> DataFrame:
    """``rows`` with the greatest row of their group, its members and its size.

    Groups are first counted in parts, and joined by part, so that no task
    receives a large group whole.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)))
    groups = (
        dealt.groupBy("fingerprint", "layer", "part")
        .agg(F.max("row").alias("first"), F.count(F.lit(1)).alias("members"), F.sum("copies").alias("size"))
        .groupBy("fingerprint", "layer")
        .agg(F.max("first").alias("first"), F.sum("members").alias("members"), F.sum("size").alias("size"), F.collect_list("part").alias("parts"))
        .withColumn("part", F.explode("parts"))
        .drop("parts")
    )
    return dealt.join(groups, ["fingerprint", "layer", "part"]).drop("part")


def _unlike_first(texts: DataFrame, grouped: DataFrame) -> DataFrame:
    """Rows whose text differs in some chunk from that of their group's first row."""
    copies = F.ceil(F.col("members") / COMPARED).cast("int")
    data = F.col("text").cast("binary")
    chunks = F.sequence(F.lit(0), F.expr(f"int((octet_length(text) - 1) div {CHUNK})"))
    pieces = texts.join(grouped.where("members > 1").select("row", "first", copies.alias("copies")), "row").select(
        "row", "first", "copies", F.posexplode(F.transform(chunks, lambda i: F.substring(data, i * CHUNK + 1, F.lit(CHUNK)))).alias("at", "chunk")
    ).checkpoint()  # read twice below
    led = (
        pieces.where(F.col("row") == F.col("first"))
        .select("first", "at", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "chunk")
        .groupBy("first", "at", "copy")
        .agg(F.max("chunk").alias("expected"))
    )
    others = pieces.where(F.col("row") != F.col("first")).withColumn("copy", (F.pmod(F.xxhash64("row"), "copies") + 1).cast("int"))
    return others.join(led, ["first", "at", "copy"]).where(F.col("chunk") != F.col("expected")).select("row").distinct()


def group_equal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Texts are equal if all their characters are; a null text counts as empty.
    Of equal texts the row with the greatest id is kept, one without an id
    only if none has one. Of rows that are equal in id and text, one is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.sha2(text, 256).alias("sha256")).alias("row"), text.alias("text"))
    points = tuple(secrets.randbelow(p - 256) + 256 for p in PRIMES)
    rows = (
        map_texts(texts, _fingerprint, (points,), {"fingerprint": "binary"}, id_col="row")
        .groupBy("row", "fingerprint")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("layer", F.lit(0))
        .checkpoint()
    )
    layer = 0
    while True:
        grouped = _with_groups(rows).checkpoint()
        unlike = _unlike_first(texts, grouped.where(F.col("layer") == layer)).checkpoint()
        if unlike.isEmpty():
            break
        layer += 1  # different texts under one fingerprint: these form groups of their own
        rows = rows.join(unlike.withColumn("_next", F.lit(layer)), "row", "left").select(
            "row", "fingerprint", "copies", F.coalesce("_next", "layer").alias("layer")
        )
    return grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("row.id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        ((F.col("row") == F.col("first")) & (F.col("copy") == 1)).alias("kept"),
        F.col("row.sha256").alias("text_sha256"),
    )
