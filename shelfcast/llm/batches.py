"""Helpers for running NumPy and Arrow code on a task's rows, in chunks to limit memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most ``MAX_CHUNK_BYTES``. A larger value gets its own chunk and is never split."""
    if len(values) > 1 and values.nbytes > MAX_CHUNK_BYTES:
        yield from iter_chunks(values[: len(values) // 2])
        yield from iter_chunks(values[len(values) // 2 :])
    elif len(values):
        yield values


def with_arrow_columns(
    df: DataFrame,
    input_col: Column | str,
    schema: str,
    init_task: Callable[[], Callable[[pa.Array], Columns]],
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``input_col`` without a shuffle.

    ``init_task`` runs once per task and returns the function to apply to each chunk of values.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_task()
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield pa.RecordBatch.from_pydict(
                    process_chunk(chunk), arrow_schema
                ).to_struct_array()

    # The UDF is marked nondeterministic only to stop Spark from evaluating it again for a filter on its result.
    results = arrow_udf(process_batches, spark_schema).asNondeterministic()(input_col)
    struct_col = spark_schema.names[0]
    return df.withColumn(struct_col, results).withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    )


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of :func:`texts_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count the occurrences of the ASCII ``characters`` in each text."""
    data, offsets = texts_to_buffers(texts)
    byte_mask = np.isin(np.arange(256), list(characters.encode("ascii")))
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def get_run_slices(*keys: np.ndarray) -> list[slice]:
    return [
        slice(start, end)
        for start, end in pairwise(find_run_boundaries(*keys).tolist())
    ]
