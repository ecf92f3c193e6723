"""Text quality from document statistics by a kernel method that adds up.

Random Fourier features approximate a Gaussian kernel over standardised
statistics. Ridge regression on them needs only sums over rows, which tasks
build from their own rows. Isotonic regression on other labelled rows then
turns the raw score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.statistics import MEASURES, measure
from grantscope.llm.texts import map_texts
from grantscope.sources.store import ensure_checkpoint_dir

FEATURES = 192
#: Each partition of labelled rows gives one sum; these are added in so many tasks.
PARTS = 16
#: Raw scores are counted in bins this wide before calibration.
BIN = 1 / 512
SMOOTHING = 1.0


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray  # raw scores, ascending
    levels: np.ndarray  # calibrated scores at the knots


def _ratios(text: str) -> tuple[list[float]]:
    m = dict(zip(MEASURES, measure(text)))
    words, lines, chars = max(m["n_words"], 1), max(m["n_lines"], 1), max(m["word_chars"], 1)
    letters = max(m["n_upper"] + m["n_lower"], 1)
    return (
        [
            np.log1p(m["n_words"]),
            m["word_chars"] / words,
            min(m["n_symbols"] / words, 2.0),
            m["n_dup_lines"] / lines,
            m["n_repeat_words"] / words,
            np.log(words / lines),
            m["n_upper"] / letters,
            m["n_digits"] / chars,
            min(m["n_marks"] / words, 2.0),
            m["n_distinct_words"] / words,
            m["n_doubled_words"] / words,
        ],
    )


def statistics(docs: DataFrame, **columns: str) -> DataFrame:
    """(id, stats) of every whole text; a null text is an empty one."""
    return map_texts(docs, lambda: _ratios, (), {"stats": "array<double>"}, **columns)


def _fourier(x: np.ndarray, mean, scale, directions, phases) -> np.ndarray:
    waves = np.cos((x - mean) / scale @ directions + phases) * np.sqrt(2 / directions.shape[1])
    return np.hstack([waves, np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def _isotonic(score: np.ndarray, good: np.ndarray, all_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators; the middle score and the smoothed share of each block."""
    blocks: list[list[float]] = []  # good, all, weighted sum of scores
    for s, g, n in zip(score, good, all_):
        blocks.append([g, n, s * n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top)]
    g, n, s = np.array(blocks).T
    return s / n, (g + SMOOTHING / 2) / (n + SMOOTHING)


def fit(rows: DataFrame, kernel_width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Learn from rows of (stats, label), label 1 for good and 0 for bad.

    A quarter of the rows, chosen by a hash of their statistics, is kept for
    calibration. Rows with a null label are left out; without any, there is
    no model.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    known = rows.where(F.col("label").isin(0, 1)).select(
        "stats", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("stats"), F.lit(4)).alias("part")
    ).checkpoint()
    size = len((known.first() or [[]])[0])
    if not size:
        return None
    moments = known.select(
        *[f(F.col("stats")[i]).alias(f"{name}{i}") for i in range(size) for name, f in (("m", F.avg), ("s", F.stddev_pop))]
    ).first()
    mean = np.array([moments[f"m{i}"] for i in range(size)])
    scale = np.array([moments[f"s{i}"] or 1.0 for i in range(size)])
    random = np.random.default_rng(seed)
    directions = random.normal(size=(size, FEATURES)) / kernel_width
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    basis = (mean, scale, directions, phases)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = _fourier(_matrix(batch.column(0)), *basis)
                total += z.T @ np.hstack([z, np.array(batch.column(1))[:, None]])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(t.as_py()) for batch in batches for t in batch.column(0)), np.zeros((FEATURES + 1) * (FEATURES + 2)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    learn = (
        known.where("part > 0").select("stats", "label").mapInArrow(sums, "total binary")
        .repartition(PARTS).mapInArrow(added, "total binary")
    )
    total = sum(np.frombuffer(r["total"]) for r in learn.toLocalIterator()).reshape(FEATURES + 1, FEATURES + 2)
    gram, target = total[:, :-1], total[:, -1]
    count = max(gram[-1, -1], 1.0)
    weights = np.linalg.solve(gram + ridge * count * np.eye(FEATURES + 1) / FEATURES, target)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = _fourier(_matrix(batch.column(0)), *basis) @ weights
                bins = np.floor(np.clip(score, -1, 2) / BIN).astype("i8")
                yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "label"])

    binned = (
        known.where("part = 0").select("stats", "label").mapInArrow(raw, "bin long, label double")
        .groupBy("bin").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    )  # at most 3 / BIN rows
    if binned:
        bins, good, n = (np.array([r[i] for r in binned], float) for i in range(3))
        knots, levels = _isotonic((bins + 0.5) * BIN, good, n)
    else:
        knots, levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return QualityModel(*basis, weights, knots, levels)


def predict(rows: DataFrame, model: QualityModel | None, id_col: str = "doc_id") -> DataFrame:
    """(id, score) from rows of (id, stats): the probability of label 1.

    Between the blocks of the calibration scores are interpolated. Without a
    model every score is 0.5.
    """
    source = rows.select(id_col, "stats")
    if model is None:
        return source.select(id_col, F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(0)
            if len(batch):
                x = _fourier(_matrix(batch.column(1)), model.mean, model.scale, model.directions, model.phases)
                score = np.interp(x @ model.weights, model.knots, model.levels)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], [id_col, "score"])

    schema = source.withColumn("score", F.lit(0.0)).drop("stats").schema
    return source.mapInArrow(run, schema)
