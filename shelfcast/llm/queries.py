"""Queries that run each operator on a full table in a data directory, reducing large outputs to counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from shelfcast.execution import materialize
from shelfcast.llm.bpe import Vocabulary, encode_texts
from shelfcast.llm.embedding_dedup import find_near_vectors
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.licences import scan_licences
from shelfcast.llm.line_rules import clean_lines
from shelfcast.llm.minhash import MinHash, find_near_duplicates
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources
from shelfcast.llm.pii import ENTITY_KINDS, sanitise
from shelfcast.llm.quality_model import fit_rule_ensemble, with_statistics
from shelfcast.llm.substring_dedup import remove_repeated_passages

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NAME_ONLY_SCORE = 0.5
GOOD_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of comma-joined ``token_ids`` and ``decoded`` bytes."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII entity counts by kind, their span digest, and all ``spans`` including sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ],
        sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near duplicates and group, matching within a label at a cosine threshold of 0.98."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = materialize(with_statistics(docs).drop("text")).withColumn(
        "held_out", in_fold(0, 5)
    )
    labels_df = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", col("quality").alias("label"))
        .distinct()
    )
    model = fit_rule_ensemble(
        stats_df.filter(~col("held_out")).join(labels_df, "doc_id")
    )
    scored_df = stats_df.select("doc_id", "held_out", model.score().alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= GOOD_QUALITY_SCORE).cast("int")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, returning token counts and digests."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = encode_texts(
        docs, load_multilingual_vocabulary(tokenizer_dir), round_trip=True
    )
    return encoded_df.select("doc_id", *token_digests())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words, returning word counts and a digest of each remaining text."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).words_taken()


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is kept after line-level cleaning, along with the metrics used to filter it."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_punctuation_lines",
        "n_boilerplate_lines",
        "lost_share",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions by name (``base_labels``) and those it names or quotes (``labels``).

    ``score`` is the highest template coverage, ``NAME_ONLY_SCORE`` if only a name matches, and 0 otherwise.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mention_labels = col("mentions.label")
    notice_labels = col("notices.label")
    name_score = when(size("mentions") > 0, NAME_ONLY_SCORE).otherwise(0.0)
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(concat(mention_labels, notice_labels)).alias("labels"),
        coalesce(array_max("notices.coverage"), name_score).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, similarity=0.85),
    )
