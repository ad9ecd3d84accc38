from __future__ import annotations

import re
from collections import Counter

import numpy as np

from shelfcast.llm.line_rules import clean_lines
from shelfcast.llm.queries import line_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    random_words,
    collect_records,
    stored,
    with_conflicting_columns,
    split_words,
)


def expected_counts(text: str | None) -> dict:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def test_each_rule_removes_matching_lines(spark):
    first_line = random_text(1, 30)
    second_line = random_text(2, 30)
    lines = [
        "Home | News | About us",
        "» Read more.",
        first_line,
        "",
        "A heading",
        "BUY!! THIS!! NOW!!",
        "This site uses cookies.",
        "la la la la la la.",
        first_line,
        second_line,
    ]
    (row,) = collect_records(clean_lines(make_docs_df(spark, [(1, "\n".join(lines))])))
    assert row["clean_text"] == f"{first_line}\n\n{second_line}"
    assert (
        row["n_navigation_lines"],
        row["n_punctuation_lines"],
        row["n_boilerplate_lines"],
    ) == (2, 2, 3)


def test_removed_fraction_limit_is_inclusive(spark):
    valid_line = random_text(3, 30)
    n_characters = sum(map(len, split_words(valid_line)))
    rows = [
        (1, f"{valid_line}\n{'x' * n_characters}"),
        (2, f"{valid_line}\n{'x' * (n_characters + 1)}"),
    ]
    actual = collect_by_id(clean_lines(make_docs_df(spark, rows)))
    assert (actual[1]["lost_share"], actual[1]["kept"], actual[2]["kept"]) == (
        0.5,
        True,
        False,
    )
    assert not actual[2]["base_failed"]


def test_counts_match_brute_force_on_edge_cases(spark):
    phrase = random_words(4, 9)
    text_at_threshold = " ".join(phrase + random_words(5, 42) + phrase)
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold.replace(f"{random_words(5, 1)[0]} ", ""),
        "a " * 9,
        random_text(6, 19),
        random_text(6, 20),
        "x\r\nx\nx\n \n \nx",
        "#*$%&|<>@",
        random_text(7, 200_000) + "\n" + random_text(7, 30),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    actual = collect_records(
        clean_lines(with_conflicting_columns(make_docs_df(spark, rows)))
    )
    assert len(actual) == len(rows)
    assert not expected_counts(text_at_threshold)["base_failed"]
    for row in actual:
        assert row.items() >= expected_counts(row["text"]).items() | {("group", "mine")}
        assert not (row["kept"] and row["base_failed"])


def test_empty_table(spark):
    assert collect_records(clean_lines(make_docs_df(spark, []))) == []


def test_filter_agrees_with_quality_labels(spark, medium_dir):
    actual = collect_by_id(line_quality(spark, medium_dir))
    for doc in stored(medium_dir):
        assert actual[doc["doc_id"]].items() >= expected_counts(doc["text"]).items()
    labelled_rows = [
        (label["quality"], actual[label["doc_id"]])
        for label in stored(medium_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for quality, row in labelled_rows
                if quality == 1 and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row["kept"] for quality, row in labelled_rows if quality == 0]) < 0.1
    )
