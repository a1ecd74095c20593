"""Helpers for passing texts to Python workers as flat, size-bounded byte buffers."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import tallyhouse
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.session import apply_defaults

CHUNK_BYTES = 2 << 20
# With Spark's default limit, every task would hold several copies of a 64 MB batch off-heap.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the last run's end index."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def iter_text_chunks(texts: pa.Array) -> Iterator[Texts]:
    """Split an array without nulls into chunks of whole texts, about ``CHUNK_BYTES`` each."""
    if len(texts):
        for start, end in pairwise(
            run_bounds(Texts.of(texts).offsets[:-1] // CHUNK_BYTES)
        ):
            yield Texts.of(texts[start:end])


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_arrow_arrays(
    column: Column, func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str
) -> Column:
    """Apply ``func``, which yields arrays of ``return_type``, to each Arrow batch of a column."""
    _prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    return process_batches(column)


def map_text_chunks(
    text: ColumnOrName, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each chunk of texts, producing a column of ``return_type``."""
    return map_arrow_arrays(
        to_utf8_bytes(text),
        lambda batch: map(func, iter_text_chunks(batch)),
        return_type,
    )


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add the driver's package root to the workers' PYTHONPATH."""
    apply_defaults(spark, ARROW_SETTINGS)
    root = str(Path(tallyhouse.__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
