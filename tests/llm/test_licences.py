from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.licence_texts import TEMPLATES
from shelfcast.llm.licences import SuffixAutomaton, scan_licences
from shelfcast.llm.queries import licence_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    collect_records,
    stored,
    with_conflicting_columns,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize_licence_text(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_mentions(text: str | None) -> list[dict]:
    tokens = tokenize_licence_text(text)
    return [
        {"label": label, "start": start}
        for start in range(len(tokens))
        for phrase, label in PHRASES.items()
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_match_brute_force(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    positions = [
        position for position, letter in enumerate(text) if letter in "".join(templates)
    ]
    for end, length, state in automaton.matching_statistics(
        positions, [ord(text[position]) for position in positions]
    ):
        assert length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in template for template in templates)
        )
        assert sorted(automaton.ends[state]) == [
            (template_id, template_end)
            for template_id, template in enumerate(templates)
            for template_end in range(1, len(template) + 1)
            if template[:template_end].endswith(text[end - length : end])
        ]


def test_distinguishes_similar_templates(spark):
    rows = [
        (doc_id, f"{random_text(1, 30)}\n{text}\n{random_text(2, 30)}")
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    actual = collect_by_id(scan_licences(make_docs_df(spark, rows)))
    for doc_id, (label, text) in enumerate(TEMPLATES):
        full_match = {
            "label": label,
            "start": 30,
            "end": 30 + len(tokenize_licence_text(text)),
            "coverage": 1.0,
        }
        assert actual[doc_id]["notices"] == [full_match]


def test_detects_template_nested_in_longer_template_match(spark):
    text = 'Licensed under the Apache License, Version 2.0 (the "License").'
    (row,) = collect_records(scan_licences(make_docs_df(spark, [(1, text)])))
    assert row["notices"] == [
        {"label": "apache-2.0", "start": 3, "end": 8, "coverage": 1.0}
    ]


def test_chains_matches_across_edits_only_in_order(spark):
    tokens = dict(TEMPLATES)["mit"].split()
    edited = tokens[:20] + ["for", "Example", "Widgets"] + tokens[22:50] + tokens[53:]
    reordered = [
        word
        for start in range(len(tokens), -10, -10)
        for word in tokens[max(start, 0) : start + 10]
    ]
    texts = [
        "\n * ".join(edited).upper(),
        " ".join(reordered),
        " ".join(tokens[:40]),
        " ".join(tokens * 2),
    ]
    actual = collect_by_id(scan_licences(make_docs_df(spark, enumerate(texts))))
    (notice,) = actual[0]["notices"]
    assert (notice["label"], notice["start"], notice["end"]) == (
        "mit",
        0,
        actual[0]["n_words"],
    )
    assert 0.9 < notice["coverage"] < 1
    assert actual[1]["notices"] == actual[2]["notices"] == []
    assert [notice["coverage"] for notice in actual[3]["notices"]] == [1.0, 1.0]


def test_mentions_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        "CC-BY cc_by\ncc cc by by",
        "MIT\x00License mit licenses ſmit license mit\xa0license",
        "GNU Lesser General Public License, gnu gnu general public license",
        "apache x license",
        random_text(3, 200_000) + " the Apache License" * 2000,
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    actual = collect_records(
        scan_licences(with_conflicting_columns(make_docs_df(spark, rows).coalesce(1)))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["n_words"], row["mentions"]) == (
            len(tokenize_licence_text(row["text"])),
            find_mentions(row["text"]),
        )


def test_empty_table_and_null_text(spark):
    assert collect_records(scan_licences(make_docs_df(spark, []))) == []
    assert (
        collect_by_id(scan_licences(make_docs_df(spark, [(1, None)])))[1]["notices"]
        == []
    )


def test_licence_findings_on_sample_corpus(spark, medium_dir):
    actual = collect_by_id(licence_findings(spark, medium_dir))
    for doc in stored(medium_dir):
        row, mentions = actual[doc["doc_id"]], find_mentions(doc["text"])
        starts = [mention["start"] for mention in mentions]
        labels = {mention["label"] for mention in mentions}
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (row["n_base"], row["base_labels"]) == (
            len(mentions),
            ",".join(sorted(labels)),
        )
        assert labels <= set(row["labels"].split(",")) and bool(row["labels"]) == (
            0 < row["score"] <= 1
        )
    assert {"gpl,gpl-3.0", "apache,apache-2.0", "cc-by,cc-by-nc-4.0"} <= {
        row["labels"] for row in actual.values()
    }
