"""Split batches of text into flat arrays of words or lines, and hash sliding word windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfcast.llm.batches import as_numpy, sizes_to_offsets

# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a well-mixed 64-bit hash."""
    mixed = left * HASH_MULTIPLIERS[0] + right
    for multiplier in HASH_MULTIPLIERS[1:]:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, doubling the window size per iteration up to ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded segments (words or lines) of ``n_texts`` texts, in their original order.

    Segment ``i`` has the value ``distinct[codes[i]]`` and belongs to text ``owners[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def __len__(self) -> int:
        return len(self.codes)

    def each(self, values_by_code: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per dictionary entry into one value per segment."""
        return np.asarray(values_by_code)[self.codes]

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the integer segment ``weights`` for each text, or count its segments if no weights are given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def join(self, mask: np.ndarray, separator: str) -> pa.Array:
        """Rebuild each text by joining the segments selected by ``mask``."""
        offsets = sizes_to_offsets(self.total(mask)).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.distinct.take(self.codes[mask])),
            separator,
        )

    def seen_before(self) -> np.ndarray:
        """Return a mask of segments that duplicate an earlier segment in the same text."""
        is_duplicate = np.ones(len(self), bool)
        is_duplicate[
            np.unique(self.owners * len(self.distinct) + self.codes, return_index=True)[
                1
            ]
        ] = False
        return is_duplicate

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each segment that is stable across batches."""
        values = as_numpy(self.distinct.cast(pa.binary()))
        return self.each(
            np.array([xxh3_64_intdigest(value, seed) for value in values], np.uint64)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start offsets of all windows of ``width`` segments that fit within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of segments covered by any of the windows beginning at ``starts``."""
        window_ends = np.zeros(len(self), np.int64)
        window_ends[starts] = starts + width
        return np.maximum.accumulate(window_ends) > np.arange(len(self))

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of segments covered by a window that occurs more than once in the same text."""
        starts = self.window_starts(width)
        keys = window_hashes(
            combine_hashes(self.owners.astype(np.uint64), self.codes.astype(np.uint64)),
            width,
        )[starts]
        order = np.argsort(keys)
        match_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        return self.covered(
            starts[np.concatenate((order[match_indices], order[match_indices + 1]))],
            width,
        )


def _build_segments(lists: pa.ListArray, keep_empty: bool) -> TextSegments:
    values = lists.flatten()
    text_indices = pc.list_parent_indices(lists)
    if not keep_empty:
        is_non_empty = pc.not_equal(values, "")
        values = values.filter(is_non_empty)
        text_indices = text_indices.filter(is_non_empty)
    encoded = values.dictionary_encode()
    return TextSegments(
        encoded.dictionary.cast(pa.string()),
        as_numpy(encoded.indices),
        as_numpy(text_indices),
        len(lists),
    )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    return _build_segments(pc.ascii_split_whitespace(texts), keep_empty=False)


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, keeping empty lines."""
    return _build_segments(pc.split_pattern(texts, "\n"), keep_empty=True)
