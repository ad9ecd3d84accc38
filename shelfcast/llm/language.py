"""Language identification using multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams in every labelled text, pre-aggregating within each task. Scoring needs no shuffle: it
broadcasts the log-probability matrix, whose size is bounded by ``N_BUCKETS`` and ``MAX_LANGUAGES``.

Naive Bayes is almost always overconfident, even on scripts absent from the training data. Scoring therefore adds a
background class with a uniform distribution over buckets, which absorbs the probability mass of any text that the
language classes fit no better than chance.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.llm.batches import (
    Columns,
    as_numpy,
    sizes_to_offsets,
    iter_chunks,
    with_arrow_columns,
)
from shelfcast.llm.expressions import text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
BACKGROUND_ODDS = 0.01
SPACE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted naive Bayes model. ``log_probabilities[i, b]`` is log P(n-gram bucket ``b`` | ``languages[i]``)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps all other code points to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )


def _iter_ngram_matrices(
    texts: pa.Array, folding: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix per n-gram length, as (bucket indices, row start offsets).

    N-grams that cross a text boundary are assigned to the sentinel bucket ``N_BUCKETS``.
    """
    padded = [f" {text} " for text in as_numpy(texts)]
    code_points = folding[np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)]
    starts = sizes_to_offsets([len(text) for text in padded])[:-1]

    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    code_points = code_points[keep_mask]
    offsets = sizes_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))

    hashes = np.zeros_like(code_points)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + np.roll(code_points, -shift)
        ) * HASH_MULTIPLIER
        buckets = (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
        for lookback in range(1, shift + 1):
            buckets[np.maximum(offsets[1:] - lookback, offsets[:-1])] = N_BUCKETS
        yield buckets, offsets[:-1]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], folding: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, N_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets, _ in _iter_ngram_matrices(texts, folding):
                    totals[language] += np.bincount(buckets, minlength=N_BUCKETS + 1)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts[:N_BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def fit_language_model(
    labelled_df: DataFrame, smoothing: float = 0.01
) -> LanguageModel:
    """Fit the model on the full ``text`` and the ``lang`` label of every row.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the buckets, so unseen
    n-grams do not bias predictions by class size. Rows with a null ``lang`` or no letters are skipped, and duplicate
    rows are each counted. If there are no valid rows, the model has no languages.
    Raises ValueError if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    train_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    n_texts = dict(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(n_texts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(n_texts)

    folding = labelled_df.sparkSession.sparkContext.broadcast(_build_case_fold_table())
    task_counts = train_df.mapInArrow(
        lambda batches: _count_ngrams(batches, folding.value),
        "lang string, bucket long, n long",
    )
    totals = task_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), N_BUCKETS))
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[as_numpy(language_indices), as_numpy(totals["bucket"])] = as_numpy(
        totals["n"]
    )

    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / N_BUCKETS
    priors = np.array(
        [n_texts[language] / sum(n_texts.values()) for language in languages]
    )
    return LanguageModel(
        languages, np.log(priors), np.log(probabilities).astype(np.float32)
    )


def _classify(
    texts: pa.Array,
    languages: list[str],
    log_priors: np.ndarray,
    matrix: np.ndarray,
    folding: np.ndarray,
) -> Columns:
    log_likelihoods = np.zeros((len(languages), len(texts)))
    n_ngrams = np.zeros(len(texts), np.int64)
    for buckets, starts in _iter_ngram_matrices(texts, folding):
        n_ngrams += np.add.reduceat(buckets < N_BUCKETS, starts, dtype=np.int64)
        for log_likelihood, weights in zip(log_likelihoods, matrix, strict=True):
            log_likelihood += np.add.reduceat(
                weights[buckets], starts, dtype=np.float64
            )
    # Average over n-gram lengths, because overlapping n-grams would otherwise double-count the same evidence.
    log_joint = log_likelihoods.T / MAX_NGRAM_LENGTH + log_priors
    log_background = (
        np.log(BACKGROUND_ODDS) - n_ngrams * np.log(N_BUCKETS) / MAX_NGRAM_LENGTH
    )
    logits = np.column_stack((log_joint, log_background))
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
    has_letter = np.array([any(map(str.isalpha, text)) for text in as_numpy(texts)])
    predictions = pa.array(languages).take(log_joint.argmax(axis=1))
    return {
        "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
        "score": posterior * has_letter,
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of the full ``text``) and ``score`` (its posterior probability).

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Out-of-distribution texts get the closest language and a score near 0. Ties are broken by language name, ascending.
    All rows are preserved, including duplicates. Input columns pass through unless overwritten by an output column
    of the same name.
    """
    languages = model.languages
    log_priors = model.log_priors
    if not languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    padded_log_probs = np.pad(model.log_probabilities, ((0, 0), (0, 1)))
    lookups = docs.sparkSession.sparkContext.broadcast(
        {"matrix": padded_log_probs, "folding": _build_case_fold_table()}
    )

    def make_classifier():
        return partial(
            _classify, languages=languages, log_priors=log_priors, **lookups.value
        )

    return with_arrow_columns(
        docs, text_or_empty(), "lang_pred string, score double", make_classifier
    )
