"""Run a function over every whole text, in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

ARROW = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


class Memo(dict):
    """Values computed on first use; emptied when full, so memory is bounded."""

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(
    docs: DataFrame,
    build: Callable[..., Callable],
    args: tuple,
    fields: dict[str, str],
    many: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and what ``build(*args)`` makes of its text.

    ``build`` runs in the Python worker and returns a function from a text to
    a tuple of ``fields`` (name: type), or to a list of such tuples with
    ``many``. A null text counts as empty. Other columns of ``docs`` are not
    read, so their names cannot clash with ``fields``.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = StructType(
        [source.schema[0], *(StructField(k, _parse_datatype_string(v)) for k, v in fields.items())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_text = build(*args)
        for batch in batches:
            ids, texts = batch.columns
            rows = [per_text(t.as_py() or "") for t in texts]
            if many:
                ids = ids.take(pa.array([i for i, r in enumerate(rows) for _ in r], pa.int64()))
                rows = [r for found in rows for r in found]
            columns = list(zip(*rows)) or [()] * len(fields)
            arrays = [pa.array(c, ARROW[kind]) for c, kind in zip(columns, fields.values())]
            yield pa.RecordBatch.from_arrays([ids, *arrays], schema.names)

    return source.mapInArrow(run, schema)
