"""Best-fit packing of token sequences, planned on a histogram of lengths.

Only a document's first piece can be shorter than a sequence, so what must be
fitted together is described by how many pieces have each length: at most
``capacity`` numbers, however many documents there are. Best fit runs on those
counts and yields slots, each a run of equally long pieces in consecutive
sequences. A piece then finds its slot by its rank among the pieces of its
length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantscope.llm.byte_pairs import SPLIT, read_ranks
from grantscope.llm.segments import segment_encoder
from grantscope.llm.texts import map_texts
from grantscope.sources.store import ensure_checkpoint_dir

VOCABULARY = "byte_bpe_50k"
#: Letters below this code point are split alike by every version of Unicode.
SETTLED = "ɐ"
#: Pieces are ranked within this many parts, dealt by a hash.
PARTS = 2048

PIECES = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


@lru_cache(maxsize=2)
def load(folder: str):
    """Text to packed ids, as ``tokenizers`` gives them for the JSON vocabulary.

    Segments of Latin text go through the same vocabulary's rank file, which
    is about twice as fast and gives the same ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    full = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
    special = tuple(t.content for t in full.get_added_tokens_decoder().values())
    latin = tiktoken.Encoding(
        VOCABULARY,
        pat_str=SPLIT,
        mergeable_ranks=read_ranks(os.path.join(folder, f"{VOCABULARY}.tiktoken")),
        special_tokens={},
    )

    def encode(text: str) -> bytes:
        if max(text, default="") < SETTLED and not any(s in text for s in special):
            ids = latin.encode_ordinary(text)
        else:
            ids = full.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    by_segment = segment_encoder(encode)
    return lambda text: encode(text) if any(s in text for s in special) else by_segment(text)


def cut(folder: str, capacity: int, end_id: int):
    """A function from a text to its pieces: number, start, length, CRC-32 of the ids."""
    encode, end = load(folder), np.array([end_id], "<u4").tobytes()

    def pieces(text: str) -> list[tuple]:
        packed = encode(text) + end
        n = len(packed) // 4
        cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
        return [
            (i, a, b - a, zlib.crc32(packed[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]

    return pieces


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first rank, end rank, first sequence, offset) by best fit.

    Longest pieces first; each goes to the fullest open sequences that still
    hold it, else to new ones. Sequences with equal room are handled as one
    run, and a length splits at most one run, so the work depends on
    ``capacity`` and not on the counts.
    """
    slots, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, how many)
    sizes: list[int] = []  # keys of ``room``, ascending

    def put_back(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                room[free] = []
                insort(sizes, free)
            room[free].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                put_back(capacity, sequences, max(1, (total - rank) // each))
                sequences += max(1, (total - rank) // each)
                at = len(sizes) - 1
            free = sizes[at]
            first, count = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            taken = min(count, total - rank)
            slots.append((length, rank, rank + taken, first, capacity - free))
            rank += taken
            put_back(free, first + taken, count - taken)
            put_back(free - length, first, taken)
    return slots


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    A document is its tokens and ``end_id``, so null and empty texts have one
    token. Longer ones than ``capacity`` are cut; only the first piece is then
    shorter than a sequence. Columns: the id, piece, start, length, ids_crc32,
    sequence_id and offset. Repeated rows are packed as documents of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = map_texts(
        docs, cut, (folder, capacity, end_id), PIECES, many=True, id_col=id_col, text_col=text_col
    ).checkpoint()

    part = F.pmod(F.xxhash64(id_col, "piece"), F.lit(PARTS)).cast("int")
    dealt = pieces.withColumn("_part", part)
    counts = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy(id_col, "piece")
    ranked = (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(before, ["length", "_part"])
        .withColumn("_rank", F.col("_before") + F.col("_row"))
    )

    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(histogram, capacity),
        "length long, _from long, _to long, _first long, offset long",
    )
    return (
        ranked.join(F.broadcast(slots), "length")  # at most some slots for each of ``capacity`` lengths
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .select(
            id_col, "piece", "start", "length", "ids_crc32",
            (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
            "offset",
        )
    )
