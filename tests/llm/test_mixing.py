from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from shelfcast.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    permute_index,
)
from shelfcast.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    collect_records,
    stored,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
SETTINGS = MixSettings(block_words=16, shard_blocks=100)


def numbered_words(doc_name: object, count: int) -> str:
    """Build a text in which each word encodes its document name and position."""
    return "".join(
        f"{doc_name}:{position}" + ("\n" if position % 7 == 6 else " ")
        for position in range(count)
    )


def edge_case_rows() -> list[tuple]:
    sizes = {
        "big": [40] * 100 + [9000],
        "Zed": [3, 2],
        "": [50] * 30,
        "é": [31] * 60,
        "😀": [16],
        None: [25] * 70,
    }
    rows = [
        (numbered_words(f"{source}/{n}", size), source)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    rows += [(text, "blank") for text in EDGE_CASE_TEXTS[:3]]
    duplicate_row = (-1, numbered_words("twice", 20), "Zed")
    return [
        *((doc_id, *row) for doc_id, row in enumerate(rows)),
        duplicate_row,
        duplicate_row,
        (None, numbered_words("null", 9), "é"),
    ]


def brute_force_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_targets_are_met(actual: list[dict], rows: list[tuple]) -> None:
    (sizes, targets), docs_by_id, sampled_counts = (
        brute_force_targets(rows),
        {row[0]: row for row in rows},
        Counter(),
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        _, text, source = docs_by_id[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(split_words(text)),
            sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sampled_counts[source] += row["taken"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5 + 1e-9
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mixture(spark):
    docs = with_conflicting_columns(make_docs_df(spark, edge_case_rows(), SCHEMA))
    return mix_sources(docs, assign_cyclic_weights(docs), SETTINGS)


@pytest.fixture(scope="module")
def blocks(mixture):
    return collect_records(mixture.blocks())


def test_permutations_are_bijections_that_differ_by_key(spark):
    cases_df = spark.sql("SELECT explode(array(1L, 2L, 7L, 1000L)) AS n").selectExpr(
        "n", "explode(array(1, 2)) AS key"
    )
    indices_df = cases_df.selectExpr("*", "explode(sequence(0, n - 1)) AS i")
    permutations = defaultdict(list)
    for row in collect_records(
        indices_df.withColumn("image", permute_index(col("i"), col("n"), col("key")))
    ):
        permutations[row["n"], row["key"]].append(row["image"])
    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert (
        permutations[1000, 1] != permutations[1000, 2]
        and 400 < sum(permutations[1000, 1][:100]) / 100 < 600
    )


def test_targets_are_met_on_edge_cases(mixture):
    assert_targets_are_met(collect_records(mixture.words_taken()), edge_case_rows())


def test_shards_are_full_and_shuffled(blocks):
    assert sorted((block["shard"], block["slot"]) for block in blocks) == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    partial_block_counts = Counter(
        block["source"] for block in blocks if len(block["words"]) != 16
    )
    assert (
        max(len(block["words"]) for block in blocks) == 16
        and max(partial_block_counts.values()) <= 3
    )
    overall_share = sum(block["source"] == "big" for block in blocks) / len(blocks)
    shard_counts = [
        sum(b["source"] == "big" and b["shard"] == n for b in blocks)
        for n in range(len(blocks) // 100)
    ]
    assert len(set(shard_counts)) > 1 and all(
        abs(count / 100 - overall_share) < 0.2 for count in shard_counts
    )


def test_words_repeat_only_after_source_is_exhausted(blocks):
    word_counts = Counter(word for block in blocks for word in block["words"])
    for source in ("big", "", "é", None):
        counts = {
            word_counts[word]
            for _, text, doc_source in edge_case_rows()
            if doc_source == source
            for word in split_words(text)
        }
        assert max(counts) - min(counts) <= 1


def test_documents_and_blocks_contain_the_same_words(mixture, blocks):
    mixed_docs = collect_records(mixture.documents())
    texts = {doc_id: text for doc_id, text, _ in edge_case_rows()}
    block_word_counts = Counter(word for block in blocks for word in block["words"])
    assert (
        Counter(word for doc in mixed_docs for word in split_words(doc["text"]))
        == block_word_counts
    )
    for doc in mixed_docs:
        sampled_words, original = set(split_words(doc["text"])), texts[doc["doc_id"]]
        assert split_words(doc["text"]) == [
            word for word in split_words(original) if word in sampled_words
        ]
        assert doc["text"] == original or len(sampled_words) < len(
            split_words(original)
        )
        assert (
            list(doc) == mixture.docs.columns
            and doc["size"] == doc["identity"] == "mine"
        )


def test_mixing_is_deterministic_across_partitionings(spark, mixture):
    docs = make_docs_df(spark, edge_case_rows()[::-1], SCHEMA).repartition(7)
    rerun_rows = collect_records(
        mix_sources(docs, assign_cyclic_weights(docs), SETTINGS).words_taken()
    )
    assert sorted(rerun_rows, key=str) == sorted(
        collect_records(mixture.words_taken()), key=str
    )


def test_sources_without_a_valid_weight_are_not_sampled(spark):
    rows = [
        (doc_id, numbered_words(doc_id, 10), source)
        for doc_id, source in enumerate("abcdef")
    ]
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        ("c", None),
        ("d", -1.0),
        ("e", float("nan")),
        ("absent", 5.0),
    ]
    weighted_mix = mix_sources(
        make_docs_df(spark, rows, SCHEMA),
        make_docs_df(spark, weights, "source string, weight double"),
        MixSettings(0.4),
    )
    assert [
        row["taken"]
        for _, row in sorted(collect_by_id(weighted_mix.words_taken()).items())
    ] == [18, 6, 0, 0, 0, 0]


def test_empty_table(spark):
    docs = make_docs_df(spark, [], SCHEMA)
    assert (
        collect_records(mix_sources(docs, assign_cyclic_weights(docs)).words_taken())
        == []
    )


def test_targets_are_met_on_the_sample_corpus(spark, medium_dir, assert_no_python):
    result_df = source_mix(spark, medium_dir)
    assert_no_python(result_df)
    assert_targets_are_met(
        collect_records(result_df),
        [(doc["doc_id"], doc["text"], doc["source"]) for doc in stored(medium_dir)],
    )
