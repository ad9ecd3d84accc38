"""BPE pre-tokenization: split texts into pieces whose boundaries tokens cannot cross."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from shelfcast.llm.batches import as_numpy, texts_to_buffers, texts_from_buffers

# Matches contractions, then words, numbers and punctuation with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)


def _build_character_class_table() -> np.ndarray:
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    chars = codepoints.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(codepoints), OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}+",
        NUMBER: r"\p{N}+",
        WHITE_SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, chars):
            classes[match.start() : match.end()] = char_class
    return classes


def _split_by_character_class(texts: pa.Array, kind_of: np.ndarray) -> pa.ListArray:
    """Find ``SPLIT_PATTERN`` matches for a whole batch by vectorized comparison of adjacent character classes."""
    data, offsets = texts_to_buffers(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = kind_of[codepoints]
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes[:-1] == WHITE_SPACE)
        & (classes[1:] != WHITE_SPACE)
        & ~is_text_start[1:-1]
    )
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces + 1] = codepoints[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_piece_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[codepoints[matches + step] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(contraction)] = (
            False,
            True,
        )

    piece_offsets = char_offsets[is_piece_start]
    pieces = texts_from_buffers(data, piece_offsets, pa.binary())
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, offsets).astype(np.int32), pieces
    )


def _split_by_pattern(texts: pa.Array, pattern: regex.Pattern) -> pa.ListArray:
    pieces = [
        [match[0].encode() for match in pattern.finditer(text)]
        for text in as_numpy(texts)
    ]
    return pa.array(pieces, pa.list_(pa.binary()))


def make_pretokenizer(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that extracts each text's matches of ``pattern`` as bytes.

    ``SPLIT_PATTERN`` uses a fast path that bypasses the regex engine.
    """
    if pattern == SPLIT_PATTERN:
        return partial(
            _split_by_character_class, kind_of=_build_character_class_table()
        )
    return partial(_split_by_pattern, pattern=regex.compile(pattern))
