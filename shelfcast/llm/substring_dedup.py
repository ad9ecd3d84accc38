"""Corpus-wide substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned once into blocks of a few megabytes, which are then read in three passes:

1. Build a sparse sketch of each block's word windows: a 32-bit key and a duplicate flag per window. These are
   merged into a count-min sketch, which can overestimate a window's count but never underestimate it.
2. Group only the candidate duplicates exactly, by a 128-bit fingerprint of their words.
3. Remove the words covered by the duplicate windows.

The sketch must grow with the corpus to stay useful, so it is never collected or broadcast. It is partitioned by
hash range into evenly sized shards, each of which returns its estimates to the blocks as one bit per key. Windows
are deduplicated within each block first, so a very common passage does not cause shard skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from shelfcast.llm.batches import (
    as_numpy,
    texts_to_buffers,
    sizes_to_offsets,
    find_run_boundaries,
    get_run_slices,
)
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.words import TextSegments, combine_hashes, window_hashes, split_words

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 32
BLOCKS_PER_SHARD = 3
BLOCKS_PER_TASK = 8

SKETCH_SCHEMA = "shard long, block long, keys binary, is_repeated binary"
ESTIMATE_SCHEMA = "block long, shard long, n_keys long, is_repeated binary"
CANDIDATE_SCHEMA = (
    "shard long, block long, fingerprints binary, starts binary, settled binary"
)
REPEAT_SCHEMA = "block long, starts binary"
RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, end: long>>
"""

# Sentinel start offset for a window that occurs more than once within its block.
SEVERAL = -1


def _pack(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([values.tobytes() for values in arrays], pa.binary())


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the row offsets into it."""
    data, offsets = texts_to_buffers(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _unpack_bits(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    data, offsets = _unpack(column, np.uint8)
    padding = np.repeat(8 * offsets[:-1] - sizes_to_offsets(sizes)[:-1], sizes)
    return np.unpackbits(data).view(bool)[np.arange(len(padding)) + padding]


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block and per-shard steps. Across passes, a window is identified by its starting word offset in the block."""

    window: int
    n_shards: int
    depth: int
    cells_per_key: float

    def _read(self, block: pa.Table) -> tuple[pa.Table, TextSegments]:
        """Sort a block and split it into words.

        Input row order is nondeterministic, so sorting keeps word offsets stable across passes and task retries.
        """
        sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return sorted_block, split_words(sorted_block["text"].combine_chunks())

    def _address(
        self, block: pa.Table, sorted_hashes: np.ndarray
    ) -> tuple[dict[str, np.ndarray], list[slice]]:
        """Range-partition the hashes, returning the routing columns and hash slice for each non-empty shard."""
        shards = (
            (sorted_hashes >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        ).astype(np.int64)
        unique_shards = shards[find_run_boundaries(shards)[:-1]]
        return {
            "shard": unique_shards,
            "block": np.full_like(unique_shards, block["block"][0].as_py()),
        }, get_run_slices(shards)

    def sketch(self, block: pa.Table) -> pa.Table:
        words = split_words(block["text"].combine_chunks())
        hashes = window_hashes(words.hashes(), self.window)[
            words.window_starts(self.window)
        ]
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        routing_columns, shard_slices = self._address(block, unique_hashes)
        keys = unique_hashes.astype(np.uint32)
        is_repeated = counts > 1
        return pa.table(
            routing_columns
            | {
                "keys": _pack([keys[shard_slice] for shard_slice in shard_slices]),
                "is_repeated": _pack(
                    [
                        np.packbits(is_repeated[shard_slice])
                        for shard_slice in shard_slices
                    ]
                ),
            }
        )

    def estimate(self, sketches: pa.Table) -> pa.Table:
        """Merge one shard's sketches, one counter row at a time, and flag keys whose minimum count exceeds 1."""
        keys, offsets = _unpack(sketches["keys"], np.uint32)
        counts = _unpack_bits(sketches["is_repeated"], np.diff(offsets)) + np.uint32(1)
        width = max(1, math.ceil(self.cells_per_key * len(keys)))
        is_repeated = np.ones(len(keys), bool)
        for seed in np.arange(1, self.depth + 1, dtype=np.uint64).reshape(-1, 1):
            buckets = (combine_hashes(seed, keys) % np.uint64(width)).view(np.int64)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, buckets, counts)
            is_repeated &= counters[buckets] > 1
        bitmaps = _pack(
            [np.packbits(flags) for flags in np.split(is_repeated, offsets[1:-1])]
        )
        routing_columns = {"block": sketches["block"], "shard": sketches["shard"]}
        return pa.table(
            routing_columns | {"n_keys": np.diff(offsets), "is_repeated": bitmaps}
        )

    def suspects(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return the fingerprints of the candidate duplicate windows.

        Windows that repeat within the block are known duplicates. Their start offsets are distributed round-robin
        over the output rows in ``settled`` and passed through unchanged to the final pass.
        """
        _, words = self._read(block)
        starts = words.window_starts(self.window)
        hash1, hash2 = (
            window_hashes(words.hashes(seed), self.window) for seed in (0, 1)
        )
        sorted_estimates = estimates.sort_by("shard")
        is_candidate = _unpack_bits(
            sorted_estimates["is_repeated"], as_numpy(sorted_estimates["n_keys"])
        )
        starts = starts[is_candidate[np.unique(hash1[starts], return_inverse=True)[1]]]

        starts = starts[np.lexsort((hash2[starts], hash1[starts]))].astype(np.int32)
        bounds = find_run_boundaries(hash1[starts], hash2[starts])
        first_starts = starts[bounds[:-1]]
        counts = np.diff(bounds)
        local_duplicates = np.sort(starts[np.repeat(counts > 1, counts)])
        fingerprints = np.column_stack((hash1[first_starts], hash2[first_starts]))
        candidate_starts = np.where(counts > 1, SEVERAL, first_starts)
        routing_columns, shard_slices = self._address(block, hash1[first_starts])
        return pa.table(
            routing_columns
            | {
                "fingerprints": _pack(
                    [fingerprints[shard_slice] for shard_slice in shard_slices]
                ),
                "starts": _pack(
                    [candidate_starts[shard_slice] for shard_slice in shard_slices]
                ),
                "settled": _pack(
                    [
                        local_duplicates[i :: len(shard_slices)]
                        for i in range(len(shard_slices))
                    ]
                ),
            }
        )

    def confirm(self, candidates: pa.Table) -> pa.Table:
        """Group one shard's candidates by fingerprint and return the duplicate window start offsets for each block."""
        hash1, hash2 = (
            _unpack(candidates["fingerprints"], np.uint64)[0].reshape(-1, 2).T
        )
        starts, offsets = _unpack(candidates["starts"], np.int32)
        order = np.lexsort((hash2, hash1))
        counts = np.diff(find_run_boundaries(hash1[order], hash2[order]))
        duplicate_indices = np.sort(
            order[np.repeat(counts > 1, counts) & (starts[order] != SEVERAL)]
        )
        cross_block_duplicates = np.split(
            starts[duplicate_indices], np.searchsorted(duplicate_indices, offsets[1:-1])
        )
        local_duplicates = as_numpy(candidates["settled"])
        packed_starts = [
            cross_block.tobytes() + local
            for cross_block, local in zip(
                cross_block_duplicates, local_duplicates, strict=True
            )
        ]
        return pa.table(
            {
                "block": candidates["block"],
                "starts": pa.array(packed_starts, pa.binary()),
            }
        )

    def remove(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        sorted_block, words = self._read(block)
        is_removed = words.covered(
            _unpack(duplicates["starts"], np.int32)[0], self.window
        )

        bounds = find_run_boundaries(words.owners, is_removed)
        starts, ends = (
            edge[is_removed[bounds[:-1]]] for edge in (bounds[:-1], bounds[1:])
        )
        offsets = sizes_to_offsets(words.total())
        doc_starts = offsets[words.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": sorted_block["doc_id"],
                "n_words": words.total(),
                "n_removed": words.total(is_removed),
                "kept_text": words.join(~is_removed, " "),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(starts, offsets).astype(np.int32), spans
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    depth: int = 4,
    cells_per_key: float = 4.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove all words covered by a sequence of ``window`` words that is duplicated within or across documents.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``kept_text`` joined by single spaces, and the ``removed``
    word spans (end exclusive). Duplicates are detected on the original input and all occurrences are removed, so no
    tie-breaking is needed. The sketch's ``depth`` and ``cells_per_key`` and the block size only affect performance.

    Each input row produces one output row, even with a null or duplicate ``doc_id``; passages in duplicate rows
    count as duplicates. Null text has no words, and no words are removed from text shorter than a window. Other
    columns are ignored.
    """
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_bytes = (
        texts_df.agg(
            F.sum(octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_bytes / (block_bytes * BLOCKS_PER_TASK)), n_cores)
    n_blocks = n_tasks * BLOCKS_PER_TASK
    passes = _DedupPasses(
        window, math.ceil(n_blocks / BLOCKS_PER_SHARD), depth, cells_per_key
    )

    # All three passes read the same columns from this shuffle, so Spark writes it once and reuses the exchange.
    bucketed_df = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    )
    blocks = bucketed_df.repartition(n_tasks, "block").groupBy("block")

    def group_by_key(df: DataFrame, key: str):
        return df.repartition(n_tasks, key).groupBy(key)

    sketches = blocks.applyInArrow(lambda block: passes.sketch(block), SKETCH_SCHEMA)
    estimates = group_by_key(sketches, "shard").applyInArrow(
        lambda shard: passes.estimate(shard), ESTIMATE_SCHEMA
    )
    candidates = blocks.cogroup(group_by_key(estimates, "block")).applyInArrow(
        lambda left, right: passes.suspects(left, right), CANDIDATE_SCHEMA
    )
    duplicates = group_by_key(candidates, "shard").applyInArrow(
        lambda shard: passes.confirm(shard), REPEAT_SCHEMA
    )
    return blocks.cogroup(group_by_key(duplicates, "block")).applyInArrow(
        lambda left, right: passes.remove(left, right), RESULT_SCHEMA
    )
