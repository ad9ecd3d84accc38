from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.substring_dedup import _DedupPasses, remove_repeated_passages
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


def brute_force(rows: list[tuple], width: int) -> list[dict]:
    doc_tokens = [split_words(text) for _, text in rows]
    windows = [
        [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        for tokens in doc_tokens
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), tokens, doc_windows in zip(rows, doc_tokens, windows, strict=True):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(width)
        }
        starts, inclusive_ends = (
            sorted(
                position
                for position in removed_positions
                if position + offset not in removed_positions
            )
            for offset in (-1, 1)
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(tokens),
                "n_removed": len(removed_positions),
                "kept_text": " ".join(
                    word
                    for position, word in enumerate(tokens)
                    if position not in removed_positions
                ),
                "removed": [
                    {"start": start, "end": end + 1}
                    for start, end in zip(starts, inclusive_ends, strict=True)
                ],
            }
        )
    return results


def edge_case_rows() -> list[tuple]:
    passage, short_passage, intra_doc_passage = (
        " ".join(random_words(seed, count)) for seed, count in ((1, 6), (2, 5), (3, 9))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        passage.replace(" ", "\n\t"),
        f"x {short_passage} y",
        f"z {short_passage} w",
        f"{intra_doc_passage} and {intra_doc_passage}",
        "la " * 7,
        "do " * 6,
        f"{random_text(4, 150_000)} {passage}",
        *(
            f"{random_text(seed, 20)} {passage} {random_text(-seed - 1000, 10)}"
            for seed in range(10, 200)
        ),
    ]
    return [
        *enumerate(texts),
        (None, random_text(5, 10)),
        (7, random_text(6, 10)),
        (900, random_text(7, 10)),
        (900, random_text(7, 10)),
    ]


@pytest.mark.parametrize(
    "sketch",
    [{}, {"depth": 1, "cells_per_key": 0.01}],
    ids=["usual sketch", "overfull sketch"],
)
def test_result_matches_brute_force_on_edge_cases(spark, sketch):
    actual = collect_records(
        remove_repeated_passages(
            with_conflicting_columns(make_docs_df(spark, edge_case_rows())),
            window=6,
            **sketch,
        )
    )
    assert sorted(actual, key=str) == sorted(brute_force(edge_case_rows(), 6), key=str)


def test_sketch_has_low_false_positive_rate():
    passes = _DedupPasses(window=6, n_shards=1, depth=4, cells_per_key=4.0)
    blocks = [
        pa.table(
            {
                "block": [seed],
                "text": [f"{random_text(seed, 20_000)} {random_text(0, 100)}"],
            }
        )
        for seed in (1, 2)
    ]
    for estimate in passes.estimate(
        pa.concat_tables(map(passes.sketch, blocks))
    ).to_pylist():
        n_candidates = np.unpackbits(
            np.frombuffer(estimate["is_repeated"], np.uint8)
        ).sum()
        assert 95 <= n_candidates < 95 + 0.01 * estimate["n_keys"]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, random_text(1, 60))]],
    ids=["no rows", "no words", "no repeats"],
)
def test_tables_without_repeated_passages(spark, rows):
    assert collect_records(
        remove_repeated_passages(make_docs_df(spark, rows))
    ) == brute_force(rows, 50)


def test_sample_corpus_matches_brute_force_and_is_shuffled_once(spark, medium_dir):
    result_df = repeated_passages(spark, medium_dir)
    actual = collect_by_id(result_df)
    for expected in brute_force(
        [(doc["doc_id"], doc["text"]) for doc in stored(medium_dir)], 35
    ):
        row = actual[expected["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (
            expected["n_words"],
            expected["n_removed"],
        )
        assert row["kept_sha256"] == sha256(expected["kept_text"].encode()).hexdigest()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
