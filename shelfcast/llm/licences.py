"""Licence detection using a word-level generalised suffix automaton built from licence texts.

A single pass over each document computes its matching statistics: for each word, the longest substring ending there
that also occurs in a licence text. Long matches that appear in the same order in the document and a template are
chained into a span, so detection tolerates different line breaks, comment markers and substituted names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.batches import (
    Columns,
    texts_to_buffers,
    sizes_to_offsets,
    get_run_slices,
    texts_from_buffers,
    with_arrow_columns,
)
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.licence_texts import LICENCE_NAMES, TEMPLATES
from shelfcast.llm.words import TextSegments, split_words

# After lowercasing A-Z, a word is a run of digits, a-z and non-ASCII characters.
BYTE_NORMALISATION_TABLE = np.frombuffer(
    re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()), np.uint8
)

RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, start: long>>,
    notices array<struct<label: string, start: long, end: long, coverage: double>>
"""


@dataclass(frozen=True)
class ScanSettings:
    """Licence names and templates to detect, and the thresholds for matching them."""

    names: tuple[tuple[str, str], ...] = LICENCE_NAMES
    templates: tuple[tuple[str, str], ...] = TEMPLATES
    # Shorter matches are treated as noise. Chained matches may be up to ``max_gap`` words apart in either text.
    min_match: int = 3
    max_gap: int = 15
    min_coverage: float = 0.75
    # Templates up to this many words require full coverage, since every word matters (especially version numbers).
    short_template: int = 12


class SuffixAutomaton:
    """Automaton accepting every substring of the input sequences. A state groups substrings with the same ``ends``."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                prefixes.append((state, sequence_id, end))

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, sequence_id, end in prefixes:
            while state > 0:
                self.ends[state].append((sequence_id, end))
                state = self.links[state]

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._successor(state, symbol)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._successor(state, symbol)
        return new_state

    def alignments(self, state: int, min_length: int) -> list[tuple[int, int, int]]:
        """Return (sequence id, end, max length) wherever a suffix of ``state`` of at least ``min_length`` occurs."""
        lengths: dict[tuple[int, int], int] = {}
        while state > 0 and self.lengths[state] >= min_length:
            for occurrence in self.ends[state]:
                lengths.setdefault(occurrence, self.lengths[state])
            state = self.links[state]
        return [(*occurrence, length) for occurrence, length in lengths.items()]

    def matching_statistics(
        self, positions: list[int], symbols: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each position.

        Gaps in ``positions`` represent out-of-vocabulary symbols.
        """
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = end = 0
        for position, symbol in zip(positions, symbols, strict=True):
            if position != end:
                state = length = 0
            while symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][symbol]
            length = length + 1
            end = position + 1
            yield end, length, state


class _Match(NamedTuple):
    end: int
    start: int
    entry: int
    entry_end: int


class _Chain(NamedTuple):
    n_matched: int
    start: int
    end: int
    template_end: int


def _tokenize_licence_text(texts: pa.Array) -> TextSegments:
    data, offsets = texts_to_buffers(texts)
    return split_words(
        texts_from_buffers(BYTE_NORMALISATION_TABLE[data], offsets, pa.string())
    )


class _Scanner:
    def __init__(self, settings: ScanSettings):
        self.settings = settings
        entries = (*settings.names, *settings.templates)
        words = _tokenize_licence_text(
            pa.array([text for _, text in entries], pa.string())
        )
        self.labels = [label for label, _ in entries]
        self.sizes = words.total().tolist()
        self.alphabet = words.distinct
        self.automaton = SuffixAutomaton(
            [words.codes[words.owners == i].tolist() for i in range(len(entries))]
        )
        self.n_names = len(settings.names)
        self.shortest = min([settings.min_match, *self.sizes[: self.n_names]])
        self.alignments = [
            self.automaton.alignments(state, self.shortest)
            for state in range(len(self.automaton.ends))
        ]

    def __call__(self, texts: pa.Array) -> Columns:
        words = _tokenize_licence_text(texts)
        symbols = words.each(pc.index_in(words.distinct, self.alphabet).fill_null(-1))
        in_vocab_idx = np.flatnonzero(symbols >= 0)
        doc_idx = words.owners[in_vocab_idx]
        symbols = symbols[in_vocab_idx]
        positions = in_vocab_idx - sizes_to_offsets(words.total())[doc_idx]

        mentions = [[] for _ in range(len(texts))]
        notices = [[] for _ in range(len(texts))]
        for run in get_run_slices(doc_idx):
            statistics = self.automaton.matching_statistics(
                positions[run].tolist(), symbols[run].tolist()
            )
            matches = self._matches(statistics)
            mentions[doc_idx[run.start]], notices[doc_idx[run.start]] = self._mentions(
                matches
            ), self._notices(matches)
        return {"n_words": words.total(), "mentions": mentions, "notices": notices}

    def _matches(self, statistics: Iterator[tuple[int, int, int]]) -> list[_Match]:
        """Return the maximal exact matches against each licence text, sorted by end position."""
        maximal_matches = {}
        for end, match_length, state in statistics:
            if match_length >= self.shortest:
                for entry, entry_end, max_length in self.alignments[state]:
                    start = end - min(match_length, max_length)
                    maximal_matches[entry, start, entry_end - end] = _Match(
                        end, start, entry, entry_end
                    )
        return sorted(maximal_matches.values())

    def _mentions(self, matches: list[_Match]) -> list[tuple[str, int]]:
        full_matches = [
            (start, entry)
            for end, start, entry, _ in matches
            if end - start == self.sizes[entry]
        ]
        return [
            (self.labels[entry], start)
            for start, entry in sorted(full_matches)
            if entry < self.n_names
        ]

    def _chains(self, matches: list[_Match]) -> dict[int, list[_Chain]]:
        """Return, per template, the best chain ending at each match of at least ``min_match`` words."""
        chains: dict[int, list[_Chain]] = defaultdict(list)
        for end, start, template, template_end in matches:
            length = end - start
            if template < self.n_names or length < self.settings.min_match:
                continue
            best = _Chain(length, start, end, template_end)
            for previous in reversed(chains[template]):
                if start - previous.end > self.settings.max_gap:
                    break
                template_delta = template_end - previous.template_end
                gain = min(length, end - previous.end, template_delta)
                if gain > 0 and template_delta - length <= self.settings.max_gap:
                    best = max(
                        best,
                        _Chain(
                            previous.n_matched + gain, previous.start, end, template_end
                        ),
                    )
            chains[template].append(best)
        return chains

    def _notices(self, matches: list[_Match]) -> list[tuple[str, int, int, float]]:
        """Return a notice for each chain that meets the coverage threshold.

        Overlaps are resolved by keeping the highest score, defined as matched minus unmatched template words.
        """
        spans = []
        for template, chains in self._chains(matches).items():
            size = self.sizes[template]
            min_words = (
                size
                if size <= self.settings.short_template
                else self.settings.min_coverage * size
            )
            spans += [
                (size - 2 * chain.n_matched, template, chain)
                for chain in chains
                if chain.n_matched >= min_words
            ]

        covered_positions, notices = set(), []
        for _, template, chain in sorted(spans):
            if covered_positions.isdisjoint(range(chain.start, chain.end)):
                covered_positions.update(range(chain.start, chain.end))
                notices.append(
                    (
                        self.labels[template],
                        chain.start,
                        chain.end,
                        chain.n_matched / self.sizes[template],
                    )
                )
        return sorted(notices, key=lambda notice: notice[1])


def scan_licences(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Scan the full ``text`` and add ``n_words``, licence name ``mentions`` and licence ``notices``.

    A notice is an end-exclusive word span, and its ``coverage`` is the fraction of the template matched. Both arrays
    are sorted by zero-based start word offset. Ties between templates go to the one listed first.

    Null text is treated as empty and yields empty arrays. Rows are scanned independently, without a shuffle, so
    duplicate rows get identical results. Input columns pass through unless overwritten by an output column of the
    same name.
    """
    return with_arrow_columns(
        docs, text_or_empty(), RESULT_SCHEMA, lambda: _Scanner(settings)
    )
