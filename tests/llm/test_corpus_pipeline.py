"""Tests for the corpus pipeline. All documents, including the email address in one of them, are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from shelfcast.execution import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def edge_case_rows() -> list[tuple]:
    rows = [
        *(
            (doc_id, text, "en", "web")
            for doc_id, text in enumerate(EDGE_CASE_TEXTS[:4])
        ),
        (10, random_text(10, 200), "en", "web"),
        (11, random_text(10, 200) + " More.", "en", "books"),
        (12, f"{random_text(12, 50)} Write to someone@example.org soon.", "en", "mail"),
        (13, "Погода хорошая, и дети играют в саду.", "ru", None),
        (14, "Дети играют.", None, None),
        *[(15, random_text(15, 40), "en", "books")] * 2,
        (None, random_text(16, 40), "en", "books"),
        (17, random_text(17, 60_000), "en", "web"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def run_stages(spark, rows: list[tuple]) -> list[list[dict]]:
    docs_df = materialize(with_conflicting_columns(make_docs_df(spark, rows, SCHEMA)))
    stage_outputs = []
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
        stage_outputs.append(collect_records(docs_df))
    return stage_outputs


@pytest.fixture(scope="module")
def results(spark):
    return run_stages(spark, edge_case_rows())


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stage_outputs_on_edge_cases(results):
    language_filtered, deduplicated, sanitised, mixed, encoded = results
    assert count_doc_ids(language_filtered) == Counter(
        [10, 11, 12, 13, 14, 15, 15, None, 17]
    )
    assert {row["lang"] for row in language_filtered if row["doc_id"] == 14} == {"ru"}
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(sanitised)
        == Counter([10, 12, 13, 14, 15, None, 17])
    )

    (redacted_row,) = [row for row in sanitised if row not in deduplicated]
    assert redacted_row["text"].endswith("Write to [EMAIL] soon.")
    assert sum(len(split_words(row["text"])) for row in mixed) == sum(
        len(split_words(row["text"])) for row in sanitised
    )
    assert mixed.count(redacted_row) == 3
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == row["spans"] == "mine"
        for row in mixed
    )

    expected_digests = Counter(
        (row["doc_id"], sha256(row["text"].encode()).hexdigest()) for row in mixed
    )
    assert (
        Counter((row["doc_id"], row["decoded_sha256"]) for row in encoded)
        == expected_digests
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded)


def test_end_to_end_run_matches_stage_by_stage_run(spark, results, tmp_path):
    make_docs_df(spark, edge_case_rows(), SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(
        collect_records(corpus_pipeline.run(spark, str(tmp_path))), key=str
    ) == sorted(results[-1], key=str)
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == len(
        edge_case_rows()
    )


def test_drops_documents_in_unknown_languages(spark):
    greek_row = (
        20,
        "Ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο.",
        None,
        "web",
        53,
    )
    docs_df = make_docs_df(
        spark,
        [*(row for row in edge_case_rows() if row[0] in (10, 13, 14)), greek_row],
        SCHEMA,
    )
    assert count_doc_ids(
        collect_records(corpus_pipeline.keep_known_languages(spark, docs_df, ""))
    ) == Counter([10, 13, 14])


def test_unlabelled_corpus_drops_only_documents_without_letters(spark):
    docs_df = make_docs_df(
        spark,
        [
            (1, "text", None, "web", 4),
            (2, "42", None, "web", 2),
            (3, None, None, None, None),
        ],
        SCHEMA,
    )
    assert count_doc_ids(
        collect_records(corpus_pipeline.keep_known_languages(spark, docs_df, ""))
    ) == Counter([1])


def test_empty_table(spark):
    assert run_stages(spark, []) == [[]] * len(corpus_pipeline.STAGES)
