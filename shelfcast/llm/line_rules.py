"""Line-level quality filtering: remove lines that violate a rule and reject documents that lose too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.batches import (
    Columns,
    as_numpy,
    count_characters,
    with_arrow_columns,
)
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.words import TextSegments, split_lines, split_words

SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।۔؟]"""
MENU_SEPARATORS = ("|", "||", "/", ">", ">>", "»", "›", "·", "•", "::")
MENU_ENTRIES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULES = ("navigation", "punctuation", "boilerplate")

RESULT_SCHEMA = """
    clean_text string, n_navigation_lines long, n_punctuation_lines long, n_boilerplate_lines long, lost_share double,
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean
"""


@dataclass(frozen=True)
class LineRules:
    """Filter thresholds. Shares are fractions of a line's word count unless marked as document-level."""

    # Navigation: the line is a single menu entry, or has two or more separators making up at least this fraction.
    separator_share: float = 0.2
    # Punctuation: no sentence terminator, or more than this fraction of words contain consecutive symbols, ! or ?.
    max_noisy_share: float = 0.3
    # Boilerplate: a duplicate of an earlier line, a listed phrase in a line of at most ``notice_words`` words, ...
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_words: int = 30
    # ... or a line where more than this fraction of words repeat the previous word.
    max_stutter_share: float = 0.5
    # Document-level: maximum fraction of word characters removed, minimum word count and repetition limit.
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or r"[^\s\S]"


def _find_rule_violations(
    lines: pa.Array, words: TextSegments, rules: LineRules
) -> dict[str, np.ndarray]:
    """Return a violation mask over ``lines`` for each rule, based only on each line's own content."""

    def match_regex(texts: pa.Array, pattern: str) -> np.ndarray:
        return as_numpy(pc.match_substring_regex(texts, pattern, ignore_case=True))

    n_words = words.total()
    n_separators = words.total(
        words.each(pc.is_in(words.distinct, pa.array(MENU_SEPARATORS)))
    )
    n_noisy = words.total(
        words.each(match_regex(words.distinct, f"[{SYMBOLS}!?]{{2}}"))
    )
    n_adjacent_dups = words.total(
        (np.diff(words.codes, prepend=-1) == 0)
        & (np.diff(words.owners, prepend=-1) == 0)
    )
    is_menu = n_separators >= np.maximum(2, rules.separator_share * n_words)
    is_notice = match_regex(lines, _build_alternation_pattern(rules.phrases)) & (
        n_words <= rules.notice_words
    )
    return {
        "navigation": is_menu
        | match_regex(
            lines,
            rf"^[^\pL\pN]*({_build_alternation_pattern(MENU_ENTRIES)})[^\pL\pN]*$",
        ),
        "punctuation": ~match_regex(lines, SENTENCE_END)
        | (n_noisy > rules.max_noisy_share * n_words),
        "boilerplate": is_notice
        | (n_adjacent_dups > rules.max_stutter_share * n_words),
    }


def _clean_batch(texts: pa.Array, rules: LineRules) -> Columns:
    lines = split_lines(texts)
    line_words = split_words(lines.distinct)
    line_chars = lines.each(
        line_words.total(line_words.each(pc.utf8_length(line_words.distinct)))
    )
    has_word = line_chars > 0
    is_duplicate = lines.seen_before() & has_word

    violations = {
        rule: lines.each(mask)
        for rule, mask in _find_rule_violations(
            lines.distinct, line_words, rules
        ).items()
    }
    violations["boilerplate"] |= is_duplicate
    is_removed = np.zeros(len(lines), bool)
    n_removed = {}
    for rule in RULES:
        fails_rule = violations[rule] & has_word & ~is_removed
        n_removed[f"n_{rule}_lines"] = lines.total(fails_rule)
        is_removed |= fails_rule

    words = split_words(texts)
    n_words = words.total()
    n_repeat_words = words.total(words.in_repeated_window(rules.repeat_window))
    word_chars = lines.total(line_chars)
    lost_share = lines.total(line_chars * is_removed) / np.maximum(word_chars, 1)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return n_removed | {
        "clean_text": lines.join(~is_removed, "\n"),
        "lost_share": lost_share,
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_characters(texts, SYMBOLS),
        "n_dup_lines": lines.total(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
    }


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed), a ``kept`` flag and the supporting quality metrics.

    Each removed line is attributed to the first rule in ``RULES`` that it violates; blank lines are preserved.
    ``lost_share`` is the fraction of word characters removed. The other metrics are counted on the original text:
    words, word characters, ``SYMBOLS``, duplicate lines and words within a repeated n-gram. ``base_failed`` flags
    documents that are too short or too repetitive. A document is ``kept`` unless it is flagged or exceeds
    ``max_lost_share``; values exactly at a document-level threshold pass.

    Null text is treated as empty and fails the minimum length check. Each row is processed independently and in full,
    without a shuffle, so duplicate rows get identical results. Input columns pass through unless overwritten by an
    output column of the same name.
    """
    return with_arrow_columns(
        docs, text_or_empty(), RESULT_SCHEMA, lambda: partial(_clean_batch, rules=rules)
    )
