"""Byte-level BPE by dynamic programming over prefixes.

Dropping the last token of an encoding leaves the encoding of the remaining bytes. So each byte prefix has exactly
one valid last token, and a table of those tokens holds the encodings of all prefixes. Appending a byte adds one
entry without changing the others, so encoding runs in linear time and most of the table can be reused after an edit.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfcast.llm.batches import (
    Columns,
    as_numpy,
    texts_to_buffers,
    sizes_to_offsets,
    texts_from_buffers,
    with_arrow_columns,
)
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.pieces import SPLIT_PATTERN, make_pretokenizer

MAX_TOKENS = 1 << 20
MAX_CACHED_PIECES = 340_000
MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens by id (which is also the rank) and the merge pair of each token reachable by merging."""

    tokens: dict[int, bytes]
    halves: dict[int, tuple[int, int]]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping.

        Raises ValueError unless every byte is a token, all ranks are below ``MAX_TOKENS``, and every merged token
        ranks after the multi-byte tokens in its merge pair.
        """
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte, and ranks below {MAX_TOKENS}"
            )
        merge_pairs = {}
        for token, rank in ranks.items():
            parts = _find_last_merge(token, ranks)
            if len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(f"token {rank} ranks before one of its halves")
                merge_pairs[rank] = (ranks[parts[0]], ranks[parts[1]])
        return cls({rank: token for token, rank in ranks.items()}, merge_pairs, pattern)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Recover a token's last merge by merging its bytes until two parts remain, since rank files do not list merges."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, math.inf), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


class PrefixCoder:
    """BPE tokenizer based on last-token tables. Entry ``i`` of a piece's table is the token ending at byte ``i``."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = [
            vocabulary.tokens.get(rank) for rank in range(max(vocabulary.tokens) + 1)
        ]
        self.spellings = pa.array(tokens, pa.binary())
        self.ranks = {token: rank for rank, token in vocabulary.tokens.items()}
        self.sizes = [len(token or b"") for token in tokens]
        self.longest = max(self.sizes)
        self.byte_tokens = [self.ranks[bytes([byte])] for byte in range(256)]
        self.split = make_pretokenizer(vocabulary.pattern)
        self.known_pieces: dict[bytes, bytes] = {}

        # merges[right][left] is the merged token. edges[token] lists the rightmost token at each merge step, from its
        # last byte up to the token itself, each paired with the rank of the merge that consumed it.
        self.merges: list[dict[int, int]] = [{} for _ in tokens]
        self.edges = [((rank, MAX_TOKENS),) for rank in range(len(tokens))]
        for rank, (left, right) in sorted(vocabulary.halves.items()):
            self.merges[right][left] = rank
            self.edges[rank] = (
                *self.edges[right][:-1],
                (right, rank),
                (rank, MAX_TOKENS),
            )

    def append(self, table: list[int], data: bytes) -> list[int]:
        """Extend ``table`` in place with one entry per byte of ``data``.

        A last token is valid if no merge joins it to the preceding encoding. Starting from the new byte, the
        candidate merges with a token on that encoding's right edge whenever their merge ranks before the one that
        would consume that token. The first candidate that cannot merge further is the valid one.
        """
        merges = self.merges
        edges = self.edges
        sizes = self.sizes
        byte_tokens = self.byte_tokens
        for byte in data:
            token, start = byte_tokens[byte], len(table)
            while start and (merges_by_left := merges[token]):
                for left, consumed_at_rank in edges[table[start - 1]]:
                    if (
                        left in merges_by_left
                        and merges_by_left[left] < consumed_at_rank
                    ):
                        token = merges_by_left[left]
                        start = start - sizes[left]
                        break
                else:
                    break
            table.append(token)
        return table

    def ids(self, piece: bytes, table: list[int]) -> list[int]:
        """Backtrack through the table to get the token ids. A piece in the vocabulary always encodes to that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= self.sizes[ids[-1]]
        return ids[::-1]

    def _learn(self, piece: bytes) -> bytes:
        """Encode an uncached piece as packed ids. Short pieces are cached, and the cache is cleared when full."""
        packed = array("i", self.ids(piece, self.append([], piece))).tobytes()
        if len(self.known_pieces) >= MAX_CACHED_PIECES:
            self.known_pieces.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self.known_pieces[piece] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct piece is encoded only once."""
        pieces = self.split(texts)
        dict_array = pieces.flatten().dictionary_encode()
        get_cached = self.known_pieces.get
        packed = pa.array(
            [
                get_cached(piece) or self._learn(piece)
                for piece in as_numpy(dict_array.dictionary)
            ],
            pa.binary(),
        )
        data, offsets = texts_to_buffers(packed.take(dict_array.indices))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            (offsets[as_numpy(pieces.offsets)] // ids.itemsize).astype(np.int32), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Returns null if the list is null or contains a null or unknown id."""
        flat_ids = as_numpy(ids.flatten().fill_null(-1))
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        list_offsets = sizes_to_offsets(as_numpy(ids.value_lengths().fill_null(0)))
        data, byte_offsets = texts_to_buffers(tokens)
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(as_numpy(tokens.is_null())), list_offsets)
        )
        is_valid = as_numpy(ids.is_valid()) & (n_unknown == 0)
        return pc.if_else(
            is_valid,
            texts_from_buffers(data, byte_offsets[list_offsets], pa.binary()),
            None,
        )

    def revise(
        self, old_text: str, old_tables: list[int], text: str
    ) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each piece of ``text`` with its table, reusing the entries for ``old_text`` that are still valid.

        Entries stay valid in the common prefix and suffix for every piece that starts at an old piece boundary. In a
        piece that overlaps the edit, they become valid again once ``self.longest`` (the maximum token length)
        consecutive new entries have matched the old ones.
        """
        old_pieces, pieces = self.split(pa.array([old_text, text])).to_pylist()
        old, new = (
            np.frombuffer(b"".join(piece_list), np.uint8)
            for piece_list in (old_pieces, pieces)
        )
        prefix_len = _common_prefix_length(old, new)
        suffix_start = len(new) - _common_prefix_length(
            old[prefix_len:][::-1], new[prefix_len:][::-1]
        )
        shift = len(new) - len(old)
        old_ends = dict(
            pairwise(sizes_to_offsets([len(piece) for piece in old_pieces]).tolist())
        )
        old_starts = {end: start for start, end in old_ends.items()}

        end = 0
        for piece in pieces:
            start, end = end, end + len(piece)
            reuse_start, reuse_end = (
                (start - shift, end - shift)
                if start >= suffix_start
                else (start, min(end, prefix_len))
            )
            table = old_tables[
                reuse_start : min(reuse_end, old_ends.get(reuse_start, 0))
            ]
            compare_start = max(
                suffix_start, old_starts.get(end - shift, len(old)) + shift
            )
            n_matches = 0
            for pos in range(start + len(table), end):
                if n_matches >= self.longest:
                    table += old_tables[pos - shift : end - shift]
                    break
                self.append(table, piece[pos - start : pos - start + 1])
                is_match = pos >= compare_start and table[-1] == old_tables[pos - shift]
                n_matches = n_matches + 1 if is_match else 0
            yield piece, table


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.append(first[:size] != second[:size], True).argmax())


def _with_coder(
    df: DataFrame,
    input_col: Column,
    schema: str,
    vocabulary: Vocabulary,
    process_chunk: Callable[..., Columns],
) -> DataFrame:
    """Add the columns returned by calling ``process_chunk`` with a coder and each chunk of ``input_col``.

    The broadcast size is bounded by ``MAX_TOKENS``. A worker reuses its copy, and the coder cached in it, across tasks.
    """
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"vocabulary": vars(vocabulary)}
    )

    def init_task() -> Callable[[pa.Array], Columns]:
        if "coder" not in broadcast_state.value:
            broadcast_state.value["coder"] = PrefixCoder(
                Vocabulary(**broadcast_state.value["vocabulary"])
            )
        return partial(process_chunk, broadcast_state.value["coder"])

    return with_arrow_columns(df, input_col, schema, init_task)


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode the full ``text`` into ``token_ids``. With ``round_trip``, also decode the ids into ``decoded``.

    Special tokens are treated as ordinary text. Null text is treated as empty and has no ids. Rows are encoded
    independently, without a shuffle, so duplicate rows get identical results. Existing columns are kept unless an
    output column of the same name replaces them.
    """

    def encode_chunk(coder: PrefixCoder, texts: pa.Array) -> Columns:
        ids = coder.encode(texts)
        return (
            {"token_ids": ids, "decoded": coder.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return _with_coder(docs_df, text_or_empty(), schema, vocabulary, encode_chunk)


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. It is null where the list is null or has a null or unknown id."""

    def decode_chunk(coder: PrefixCoder, ids: pa.ListArray) -> Columns:
        return {"decoded": coder.decode(ids)}

    return _with_coder(
        encoded_df, col("token_ids"), "decoded binary", vocabulary, decode_chunk
    )


def encode_revisions(revisions_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally encode texts after an append or edit, recomputing only the table entries near the change.

    Each row has its ``text``, the ``old_text`` and the ``old_last_tokens`` that this function returned for it.
    Adds ``token_ids``, equal to those of :func:`encode_texts`, and ``last_tokens`` to store for the next revision.
    A first version, whose old columns are null, is encoded in full. Null text is treated as empty.
    """

    def reencode_chunk(coder: PrefixCoder, rows: pa.StructArray) -> Columns:
        revised = [list(coder.revise(**row)) for row in rows.to_pylist()]
        return {
            "token_ids": [
                [token for piece, table in row for token in coder.ids(piece, table)]
                for row in revised
            ],
            "last_tokens": [
                [token for _, table in row for token in table] for row in revised
            ],
        }

    old_tables = col("old_last_tokens").cast("array<int>")
    versions = struct(
        coalesce(when(old_tables.isNotNull(), col("old_text")), lit("")).alias(
            "old_text"
        ),
        coalesce(old_tables, F.array()).alias("old_tables"),
        text_or_empty().alias("text"),
    )
    return _with_coder(
        revisions_df,
        versions,
        "token_ids array<int>, last_tokens array<int>",
        vocabulary,
        reencode_chunk,
    )
