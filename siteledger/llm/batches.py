"""Helpers for processing text in Python workers, using size-limited Arrow batches and per-worker model caching."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from siteledger.functions import ColumnOrName, as_column
from siteledger.session import set_defaults

# Maximum bytes of text per worker batch. A single text over the limit is still processed in full.
BATCH_BYTES = 2**23

Source = TypeVar("Source")
Built = TypeVar("Built")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets its own limit."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES})


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for the operators by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def make_batch_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `batch_fn` to each size-limited batch of values."""
    limit_arrow_batches(SparkSession.active())

    def process_batch(values: pa.Array) -> pa.Array:
        return batch_fn(values)

    return arrow_udf(process_batch, return_type)


def cache_per_worker(
    source: Source, factory: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast `source`, which must be of fixed size, and return a getter that tasks call for `factory(source)`.

    Workers retain broadcasts between tasks, so each worker builds the object and warms its caches only once.
    """
    broadcast = SparkSession.active().sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build


def as_bytes(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return values.cast(pa.large_binary()).to_pylist()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as one contiguous byte array, with their start offsets and the final end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per slice of `items` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_by_field(records: np.ndarray, field: str) -> Iterator[tuple[int, np.ndarray]]:
    """Group records by an integer field, yielding (value, records) pairs."""
    records = records[np.argsort(records[field], kind="stable")]
    for start, end in pairwise(run_offsets(records[field])):
        yield int(records[field][start]), records[start:end]
