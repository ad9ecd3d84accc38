"""Skew mitigation for lookup joins and streaming deduplication, where Spark would send a hot key to a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on ``keys``, to a lookup ``table`` with one row per key.

    Equivalent to a plain equi-join, but the join key is a single hash of the keys, for two reasons.
    First, adaptive execution splits a skewed partition only if both sides come directly from a shuffle, and a table
    just aggregated by the same keys would not be reshuffled. Second, one integer is much faster to sort, or to probe
    in a broadcast table, than a string or two columns. ``between`` rules out hash collisions without becoming a join key.
    """
    lookup_keys = {
        f"table_{key}": col(key).try_cast(rows.schema[key].dataType) for key in keys
    }
    join_condition = xxhash64(*keys) == xxhash64(*lookup_keys)
    for key, lookup_key in zip(map(col, keys), map(col, lookup_keys), strict=True):
        join_condition &= key.between(lookup_key, lookup_key)
    return rows.join(
        table.withColumns(lookup_keys).drop(*keys), join_condition, how
    ).drop(*lookup_keys)


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch (a few thousand rows) of a stream, without a shuffle or state.

    Batch ``dropDuplicates`` performs similar map-side deduplication before its shuffle; the streaming version does not.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
