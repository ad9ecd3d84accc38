"""Turn raw documents into training tokens: identify languages, deduplicate, sanitise, mix and encode.

Each stage takes the session, the previous stage's output and the data folder. All stages except the last preserve
their input columns and pass extra columns through unchanged, regardless of their names. Every stage returns an empty
DataFrame for empty input and processes texts of any length without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from shelfcast.execution import eager_shuffle_cleanup, materialize_with_cleanup, release
from shelfcast.llm.bpe import encode_texts
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.minhash import drop_near_duplicates
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources
from shelfcast.llm.pii import sanitise
from shelfcast.llm.queries import (
    load_multilingual_vocabulary,
    read_table,
    token_digests,
)

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct, so columns added by an operator cannot collide."""
    return docs.select("text", struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, column_name: str, value: Column) -> DataFrame:
    """Flatten the ``row`` struct back into columns, setting ``column_name`` to ``value``."""
    return wrapped_df.select(
        col("row").withField(column_name, value).alias("row")
    ).select("row.*")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents for which no language reaches ``MIN_LANGUAGE_SCORE``, and fill null ``lang`` with the prediction.

    The model is trained on documents that have a ``lang``. Null texts and texts with no letters are always dropped. If
    no document has a ``lang``, there is no training data and the score filter is skipped. Duplicate rows are all kept
    or all dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    accepted_df = identify_languages(_wrap_rows(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_rows(accepted_df, "lang", coalesce("row.lang", "lang_pred"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping each group's smallest ``doc_id``.

    Duplicate rows with an id are reduced to one. Documents with no words or no id are never grouped and are all kept.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and the terms that reveal it. No rows are dropped, and texts with neither are unchanged."""
    return _update_char_count(
        _unwrap_rows(sanitise(_wrap_rows(docs)), "text", col("sanitised_text"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, assigning cyclic weights 1, 2, 3 to the sources (nulls last).

    A document yields one row for each epoch that samples it (up to three), with its original id and the sampled words.
    Documents with no words are dropped, and duplicate rows are treated as separate documents.
    """
    return _update_char_count(
        mix_sources(docs, assign_cyclic_weights(docs)).documents()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and digests of the ids and decoded text. Null text has no tokens."""
    encoded_df = encode_texts(docs, load_multilingual_vocabulary(), round_trip=True)
    return encoded_df.select("doc_id", "lang", "source", "token_ids", *token_digests())


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each),
    ("pii_sanitisation", hide_personal_data),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    After a stage's output is written, its scratch tables and the previous stage's output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize_with_cleanup(
                partial(stage, spark, docs, sf_dir)
            )
            release(previous_docs)
    return docs
