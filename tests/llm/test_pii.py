"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from math import log

import pytest

from corpus_pipeline import hide_personal_data
from shelfcast.llm.pii import REDACTION_PLACEHOLDER, DisclosureThresholds, sanitise
from shelfcast.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    random_words,
    collect_records,
    stored,
    with_conflicting_columns,
)

COMMON_TEXT = "the order was here with a card from example org"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_entity_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def replace_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], span["replacement"]]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]


def test_entities_match_reference_regexes_on_edge_cases(spark, assert_no_python):
    rng = random.Random(1)
    fragments = [
        *"_@. -(😀\n",
        "a@b.c",
        "+1",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "😀\ufeffa@b.c\ufeffé +4222222222222",
        "1.2.3.256 1.2.3.4.5 00000000000255.0.0.0",
        "99999999999999999999.1.1.1",
        "4111-1111-1111-1112",
        "+1 234 5678",
        "+1 234 56789",
        random_text(1, 150_000) + " late@example.org" * 3000,
        "1 " * 50_000 + "x 10.0.0.1",
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)),
    ]
    rows = [*enumerate(texts), (None, "twice a@b.c"), (None, "twice a@b.c")]
    result_df = sanitise(with_conflicting_columns(make_docs_df(spark, rows)))
    assert_no_python(result_df)
    actual = collect_records(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] != "term"
        ]
        assert spans == find_entity_spans(row["text"])
        assert row["sanitised_text"] == (
            row["text"] and replace_spans(row["text"], row["spans"])
        )
        assert row["text_key"] == row["kind"] == "mine"


def test_long_character_runs_take_linear_time(spark):
    text = f"{'a' * 500_000} {'7' * 500_000} x@y{'.z' * 100_000}"
    assert collect_by_id(sanitise(make_docs_df(spark, [(1, text)])))[1][
        "sanitised_text"
    ].endswith("777 [EMAIL]")


@pytest.mark.parametrize("everywhere", [False, True])
def test_identifying_terms_are_generalised_or_redacted(spark, everywhere):
    texts = [
        "ask Tovrin Zelquist at tz@example.org today",
        "ZELQUIST, Tovrin: TZ@example.org, not the Zelquists",
        "Zelquist logged in from 10.0.0.1",
        "Zelquist was here",
        *["quibbleworth uses copy@example.org"] * 3,
        *(f"ask the clerk at desk {i} today" for i in range(60)),
    ]
    actual = collect_by_id(
        sanitise(
            make_docs_df(spark, enumerate(texts)),
            DisclosureThresholds(threshold=0.75, everywhere=everywhere),
        )
    )
    assert [actual[doc_id]["sanitised_text"] for doc_id in range(len(texts))] == [
        "ask T. [REMOVED] at [EMAIL] today",
        "[REMOVED], T.: [EMAIL], not the Zelquists",
        "[REMOVED] logged in from [IP]",
        "[REMOVED] was here" if everywhere else texts[3],
        *["quibbleworth uses [EMAIL]"] * 3,
        *texts[7:],
    ]


def make_padded_corpus(spark, texts: list[str], n_docs: int = 1000):
    return make_docs_df(
        spark, enumerate([*texts, *[COMMON_TEXT] * (n_docs - len(texts))])
    )


def collect_sanitised_texts(df) -> dict[int, str]:
    return {
        doc_id: row["sanitised_text"]
        for doc_id, row in collect_by_id(df).items()
        if row["spans"]
    }


def test_identifying_term_is_redacted_in_texts_without_an_entity(spark):
    texts = [
        *(f"Zelquist: tz@example.org{'!' * i}" for i in range(8)),
        *["😀 ZELQUIST was here"] * 2,
    ]
    docs = make_padded_corpus(spark, [*texts, "Zelquists was here"])
    actual = collect_by_id(sanitise(docs))
    assert (
        actual[8]["spans"]
        == actual[9]["spans"]
        == [
            {
                "kind": "term",
                "start": 2,
                "end": 10,
                "replacement": REDACTION_PLACEHOLDER,
            }
        ]
    )
    redacted = collect_by_id(hide_personal_data(spark, docs, ""))
    assert [redacted[doc_id]["text"] for doc_id in range(8, 1000)] == [
        *["😀 [REMOVED] was here"] * 2,
        "Zelquists was here",
        *[COMMON_TEXT] * 989,
    ]


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.pii.SIEVE_BITS", 0)
    docs = make_padded_corpus(
        spark,
        ["Zelquist tz@example.org", "tz@example.org Zelquist", "Zelquist", None, ""],
    )
    actual = sorted(collect_records(sanitise(docs)), key=lambda row: row["doc_id"])
    assert [row["sanitised_text"] for row in actual] == [
        "[REMOVED] [EMAIL]",
        "[EMAIL] [REMOVED]",
        "[REMOVED]",
        None,
        "",
        *[COMMON_TEXT] * 995,
    ]


def test_identifying_term_is_detected_at_any_distance_from_entity(spark):
    bodies = ["was here " * length for length in (6, 50, 5000)]
    actual = collect_sanitised_texts(
        sanitise(
            make_padded_corpus(
                spark, [f"Zelquist {body}tz@example.org" for body in bodies]
            )
        )
    )
    assert actual == {
        doc_id: f"[REMOVED] {body}[EMAIL]" for doc_id, body in enumerate(bodies)
    }


def test_all_identifying_terms_are_redacted_in_long_near_duplicates(spark):
    contacts = " ".join(f"zq{i}x zq{i}x@example.org" for i in range(5000))
    actual = collect_sanitised_texts(
        sanitise(make_padded_corpus(spark, [contacts, f"{contacts} here"]))
    )
    redacted = " ".join(["[REMOVED] [EMAIL]"] * 5000)
    assert actual == {0: redacted, 1: f"{redacted} here"}


@pytest.mark.parametrize("threshold", [0.75, 0.9])
def test_term_spans_match_brute_force_pmi(spark, threshold):
    rng, texts = random.Random(2), []
    for user_id, name in enumerate(random_words(2, 40)):
        for i in range(rng.randint(1, 9)):
            parts = [
                name,
                "was here " * (6 + i),
                f"u{user_id}@example.org",
                f"u{rng.randrange(60)}@example.org",
            ]
            texts += [
                " ".join(part for part in parts if rng.random() < 0.75)
            ] * rng.randint(1, 2)
    actual = collect_by_id(
        sanitise(
            make_padded_corpus(spark, texts), DisclosureThresholds(threshold=threshold)
        )
    )

    def build_inverted_index(pattern: str) -> dict[str, set[int]]:
        index = defaultdict(set)
        for doc_id, row in actual.items():
            for match in re.finditer(pattern, row["text"]):
                index[match[0]].add(doc_id)
        return index

    def is_identifying(term_docs: set[int], entity_docs: set[int]) -> bool:
        if len({actual[doc_id]["text"] for doc_id in term_docs & entity_docs}) < 2:
            return False
        return (
            log(
                len(term_docs & entity_docs)
                * len(actual)
                / len(term_docs)
                / len(entity_docs),
                len(actual) / len(entity_docs),
            )
            > threshold
        )

    entity_postings = build_inverted_index(PATTERNS["email"]).values()
    identifying_terms = {
        term
        for term, term_docs in build_inverted_index(r"\w+").items()
        if any(
            is_identifying(term_docs, entity_docs) for entity_docs in entity_postings
        )
    }
    assert 0 < len(identifying_terms.intersection(random_words(2, 40))) < 40
    for row in actual.values():
        expected = [
            match.span()
            for match in re.finditer(r"\w+", row["text"])
            if match[0] in identifying_terms
        ]
        assert [
            (span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] == "term"
        ] == expected


def test_intervening_matches_do_not_break_term_entity_cooccurrence(spark):
    texts = [
        "Zelquist, order 42, card 4111 1111 1111 1111",
        "Zelquist, order 57, card 4111 1111 1111 1111",
        "Quorvane: a@example.org, inner@example.org, b@example.org",
        "Quorvane: c@example.org, inner@example.org, d@example.org",
        "Yarbleck: 10.0.0.1, 10.0.0.9, 10.0.0.2",
        "Yarbleck: 10.0.0.3, 10.0.0.9, 10.0.0.4",
    ]
    actual = collect_sanitised_texts(sanitise(make_padded_corpus(spark, texts)))
    assert [text for _, text in sorted(actual.items())] == [
        "[REMOVED], order 42, card [CARD]",
        "[REMOVED], order 57, card [CARD]",
        *["[REMOVED]: [EMAIL], [EMAIL], [EMAIL]"] * 2,
        *["[REMOVED]: [IP], [IP], [IP]"] * 2,
    ]


def test_empty_table(spark):
    assert collect_records(sanitise(make_docs_df(spark, []))) == []


def test_sample_corpus_matches_reference_regexes(spark, medium_dir):
    actual = collect_by_id(personal_data(spark, medium_dir))
    for doc in stored(medium_dir):
        row, spans = actual[doc["doc_id"]], find_entity_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row["base_sha256"] == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert bool(row["spans"]) == bool(spans)
