"""Exact top-k search by inner product, as a join of Voronoi cells.

Some queries serve as pivots, and every query and every data vector joins the
cell of its nearest one. A cell is summed up by its size, its radius and a score
that all its queries are sure to reach, found on a sample of the data. From the
summaries follows which cells of queries and data have to meet at all. A data
vector goes only to cells of queries where it could reach the sure score itself;
there it is compared in blocks, and each query keeps its best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.ranking import top_per_group
from grantscope.sources.store import ensure_checkpoint_dir

#: Queries of a cell on average, and at most so many cells.
CELL_QUERIES, MOST_CELLS = 512, 512
#: Data vectors on which the sure scores are found.
SAMPLE = 4096
#: Queries and data vectors compared in one task at once, about.
BLOCK_QUERIES, BLOCK_DATA = 4096, 16384
#: Vectors placed at once, and queries scored at once.
SLICE = 1024


def usable(vector: Column) -> Column:
    """Not null, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """One row for each vector, packed as numbers of ``kind``."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(float)


def _packed(size: int, kind: np.dtype):
    """Fills vectors up with zeros and writes them as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.array(batch.column(1).value_lengths(), int)
            filled = np.zeros((len(batch), size), kind)
            filled[np.arange(size) < length[:, None]] = np.array(batch.column(1).flatten())
            packed = pa.array([row.tobytes() for row in filled], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "vector"])

    return run


def _sample(rows: DataFrame, size: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``size`` rows, the same ones each time."""
    found = rows.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()
    return np.array(found["id"].combine_chunks()), _matrix(found["vector"], kind)


PLACED = "id long, vector binary, cell int, radius double, sure double"


def _placed(pivots: np.ndarray, kind: np.dtype, sample_ids: np.ndarray, sample: np.ndarray, k: int):
    """Adds to each vector its cell, its distance to the pivot and the score of the ``k`` th best of a sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                ids, x = np.array(part.column(0)), _matrix(part.column(1), kind)
                apart = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
                sure = np.full(len(x), -np.inf)
                if len(sample) >= k:
                    score = np.where(ids[:, None] == sample_ids, -np.inf, x @ sample.T)
                    sure = np.partition(score, -k, axis=1)[:, -k]
                radius = np.sqrt(np.maximum(apart.min(axis=1), 0))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(apart.argmin(axis=1), pa.int32()), pa.array(radius), pa.array(sure)],
                    ["id", "vector", "cell", "radius", "sure"],
                )

    return run


class Summary:
    """Size, radius and least sure score of each cell."""

    def __init__(self, placed: DataFrame, cells: int):
        self.rows, self.radius, self.sure = np.zeros(cells, int), np.zeros(cells), np.full(cells, np.inf)
        for c in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("radius"), F.min("sure")).collect():
            self.rows[c[0]], self.radius[c[0]], self.sure[c[0]] = c[1:]


def _most(x: np.ndarray, x_radius: np.ndarray | float, pivots: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """The most that a product can be of vectors within ``x_radius`` of ``x`` and ``radius`` of a pivot."""
    far, norm = np.linalg.norm(x, axis=1) + x_radius, np.linalg.norm(pivots, axis=1)
    slack = 1e-9 * np.outer(far, norm + radius) + 0.5  # for rounded sums
    return x @ pivots.T + np.outer(far, radius) + np.outer(np.broadcast_to(x_radius, len(x)), norm) + slack


def _reached(pivots: np.ndarray, kind: np.dtype, asking: Summary):
    """For each data vector the cells of queries where it may be among the best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                row, cell = np.nonzero(_most(_matrix(part.column(1), kind), 0.0, pivots, asking.radius) >= asking.sure)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell, pa.int32())], ["id", "vector", "other", "cell"])

    return run


def _best(k: int, kind: np.dtype):
    """The best ``k`` of a block of data for each query of a block."""

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and data.num_rows:
            ids, vectors = np.array(data["id"].combine_chunks()), _matrix(data["vector"], kind).T
            for at in range(0, queries.num_rows, SLICE):
                part = queries.slice(at, SLICE)
                for query, score in zip(part["id"].to_pylist(), _matrix(part["vector"], kind) @ vectors):
                    others = np.flatnonzero(ids != query)
                    if len(others) > k:
                        others = others[score[others] >= np.partition(score[others], -k)[-k]]
                    first = others[np.lexsort((ids[others], -score[others]))[:k]]
                    out.append((np.full(len(first), query), ids[first], score[first].astype("i8")))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, "i8")] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_products(data: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query.

    Both tables hold (id, vector) with whole ids and arrays of whole numbers,
    small enough that a product stays under 2**53. Null vectors take no part;
    shorter ones count as filled up with zeros. Rows with the query's own id
    are never its answer, ties go to the smaller id, and a query with fewer
    than ``k`` others gets all of them.
    """
    spark = data.sparkSession
    ensure_checkpoint_dir(spark)

    def whole(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
        return named.where("id is not null and vector is not null")

    data, queries = whole(data), whole(queries)
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    (n_data, *of_data), (n_queries, *of_queries) = [
        rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), largest).first() for rows in (data, queries)
    ]
    if not n_data or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size, highest = (max(a or 0, b or 0, 1) for a, b in zip(of_data, of_queries))
    kind = np.min_scalar_type(-highest - 1)  # the narrowest that holds every component
    data, queries = (rows.mapInArrow(_packed(size, kind), "id long, vector binary") for rows in (data, queries))

    _, pivots = _sample(queries, min(MOST_CELLS, -(-n_queries // CELL_QUERIES)), kind)
    sample = _sample(data, SAMPLE, kind)
    queries = queries.mapInArrow(_placed(pivots, kind, *sample, k), PLACED).checkpoint()
    data = data.mapInArrow(_placed(pivots, kind, sample[0][:0], sample[1][:0], k), PLACED).checkpoint()
    asking, answering = Summary(queries, len(pivots)), Summary(data, len(pivots))
    blocks, chunks = -(-asking.rows // BLOCK_QUERIES), -(-answering.rows // BLOCK_DATA)
    meet = _most(pivots, asking.radius, pivots, answering.radius) >= asking.sure[:, None]
    cell, other = np.nonzero(meet & (asking.rows > 0)[:, None] & (answering.rows > 0))
    columns = [pa.array(c, pa.int32()) for c in (cell, other, blocks[cell], chunks[other])]
    meetings = F.broadcast(spark.createDataFrame(pa.table(columns, ["cell", "other", "blocks", "chunks"])))  # MOST_CELLS**2 rows at most

    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    unit = ["cell", "other", "block", "chunk"]
    asked = queries.join(meetings, "cell").select("id", "vector", "cell", "other", part("blocks").alias("block"), every("chunks").alias("chunk"))
    reached = data.select("id", "vector", "cell").mapInArrow(_reached(pivots, kind, asking), "id long, vector binary, other int, cell int")
    answers = reached.join(meetings, ["cell", "other"]).select(
        "id", "vector", "cell", "other", every("blocks").alias("block"), part("chunks").alias("chunk")
    )
    found = asked.groupBy(*unit).cogroup(answers.groupBy(*unit)).applyInArrow(
        _best(k, kind), "query_id long, vec_id long, score long"
    )
    best = top_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id")], k, "rank")
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
