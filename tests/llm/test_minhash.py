from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.linking import find_spanning_links
from shelfcast.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from shelfcast.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    collect_records,
    smallest_reachable,
    stored,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = split_words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(rows: list[tuple], width: int, threshold_pct: int) -> Counter:
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = smallest_reachable([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def collect_row_counts(df) -> Counter:
    return Counter(tuple(row.values()) for row in collect_records(df))


def replace_tokens(tokens: list[str], *positions: int) -> str:
    return " ".join(
        f"changed{position}" if position in positions else word
        for position, word in enumerate(tokens)
    )


def edge_case_rows() -> list[tuple]:
    base, chain, above_threshold, below_threshold, long_doc = (
        random_words(*args) for args in enumerate((150, 400, 22, 22, 100_000))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo",
        "one two two",
        "É",
        "é",
        *(replace_tokens(base, position) for position in range(0, 150, 3)),
        *(replace_tokens(base, *range(start, 150, 30)) for start in range(12)),
        *(replace_tokens(base, *range(start, 150, 30), 140) for start in range(12)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 70, 7)),
        " ".join(above_threshold),
        " ".join(above_threshold[:19]),
        " ".join(below_threshold),
        " ".join(below_threshold[:18]),
        replace_tokens(long_doc, 5),
        replace_tokens(long_doc, 99_999),
        " ".join(long_doc[:60_000] + random_words(9, 40_000)),
    ]
    return [
        *enumerate(texts[::-1]),
        (None, replace_tokens(base)),
        (None, replace_tokens(base)),
        (500, "twice"),
        (500, "twice"),
    ]


@pytest.mark.parametrize(
    "slices",
    [{}, {"slice_signatures": 4, "slice_bytes": 6000}],
    ids=["whole", "sliced"],
)
def test_components_match_brute_force_on_edge_cases(spark, slices):
    rows = [*edge_case_rows(), (501, "twice"), (501, "bridge"), (502, "bridge")]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows)), MinHash(3, 0.85, **slices)
    )
    assert collect_row_counts(result_df) == brute_force(rows, 3, 85)


def test_dedup_keeps_one_document_per_component_without_aggregating_texts(spark):
    rows = [row for row in edge_case_rows() if row[0] not in (None, 500)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows))
    )
    expected = [doc_id for doc_id, _, _, is_kept in brute_force(rows, 5, 80) if is_kept]
    assert Counter(row["doc_id"] for row in collect_records(deduped_df)) == Counter(
        expected
    )
    assert "Aggregate" not in deduped_df._jdf.queryExecution().sparkPlan().toString()


def test_dedup_keeps_all_null_id_rows_and_one_copy_of_duplicate_rows(spark):
    retained_rows = [
        ("same", None),
        ("same", None),
        ("same", 1),
        ("other", 1),
        (None, 2),
        (None, 3),
        ("alone", 4),
    ]
    duplicate_rows = [("same", 1), (None, 2), ("same", 5), ("same", 5)]
    docs = with_conflicting_columns(
        make_docs_df(spark, retained_rows + duplicate_rows, "text string, doc_id int")
    )
    docs = docs.withColumns({"is_surplus": lit(True), "with.dot": lit(1)})
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(
        (row["text"], row["doc_id"]) for row in collect_records(deduped_df)
    ) == Counter(retained_rows)


def test_signatures_estimate_jaccard_similarity():
    tokens = random_words(1, 3000)
    texts = [" ".join(tokens[start : start + 2000]) for start in (0, 200, 1000)]
    signatures = [
        np.frombuffer(buffer, np.uint8)
        for buffer in MinHash().sign(pa.array(texts))["signature"]
    ]
    for text, signature in zip(texts, signatures, strict=True):
        a, b = shingles(texts[0], 5), shingles(text, 5)
        assert np.mean(signature == signatures[0]) == pytest.approx(
            len(a & b) / len(a | b), abs=0.1
        )


def test_comparisons_and_links_scale_linearly_with_group_size(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_comparator(payloads):
        def compare(row):
            comparisons.add(len(payloads))
            return np.ones(len(payloads), bool)

        return compare

    members_df = spark.range(20_000).selectExpr(
        "7L AS group", "id", "id AS centrality", "1 AS weight", "'' AS payload"
    )
    assert (
        find_spanning_links(members_df, make_match_all_comparator, 500).count()
        == 19_999
    )
    assert comparisons.value < 21_000


def test_empty_table(spark):
    assert collect_records(find_near_duplicates(make_docs_df(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(medium_dir)]
    assert collect_row_counts(
        near_duplicate_documents(spark, medium_dir)
    ) == brute_force(rows, 3, 85)
