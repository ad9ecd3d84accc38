"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each text: the minima of many universal hash functions over its set of word shingles.
   Documents with identical sets are linked immediately, and only one representative is processed further.
2. Split the signatures into bands. Signatures that match on an entire band share a bucket.
3. Within each bucket, link documents whose full signatures are similar enough. The connected components of those
   links are the candidate groups.
4. Within each candidate group, verify links against the full shingle sets. This is the only step that shuffles
   texts, each to a single group. The connected components of the verified links are the result.

:mod:`shelfcast.llm.linking` handles buckets and groups of any size without capping them or enumerating pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    octet_length,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfcast.execution import (
    eager_shuffle_cleanup,
    materialize,
    materialize_with_cleanup,
    release,
)
from shelfcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    find_run_boundaries,
    with_arrow_columns,
)
from shelfcast.llm.components import connected_components, with_components
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.linking import find_spanning_links
from shelfcast.llm.words import combine_hashes, window_hashes, split_words
from shelfcast.operators.skew import look_up

SHINGLE_BATCH_SIZE = 512
VERIFICATION_SIGMAS = 5
ROW_OVERHEAD_BYTES = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration for linking documents with a Jaccard similarity of at least ``similarity``.

    Similarity is computed over sets of ``shingle_words``-word shingles. With the default bands, the probability
    that a pair shares no bucket is 6e-5 at a similarity of exactly 0.8, and 3e-7 at 0.85.
    A task compares about ``slice_signatures`` signatures, or ``slice_bytes`` of text, at a time.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_bands: int = 32
    band_rows: int = 6
    seed: int = 0
    slice_signatures: int = 1024
    slice_bytes: int = 2 << 20

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short texts are padded to one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        n_words = words.total()
        padded = np.zeros(len(words) + len(texts) * padding, np.uint64)
        padded[np.arange(len(words)) + words.owners * padding] = words.hashes()
        shingles = window_hashes(padded, self.shingle_words)
        starts = sizes_to_offsets(n_words + padding)[:-1]
        sizes = np.maximum(n_words - padding, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, sizes, strict=True)
        )
        return [hashes[find_run_boundaries(hashes)[:-1]] for hashes in sorted_shingles]

    def sign(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, shingle set digest, LSH band hashes and MinHash signature.

        The hash functions are ``a * x + b`` modulo 2^32 with odd ``a``. The signature stores one byte per minimum.
        """
        factors, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.n_hashes, 1), dtype="u4"
        )
        factors |= 1
        sets = self.shingle_sets(texts)
        min_hashes = np.full(
            (len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for doc_min_hashes, shingles in zip(min_hashes, sets, strict=True):
            for batch_start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                hashes = factors * shingles[
                    batch_start : batch_start + SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                hashes += addends
                np.minimum(doc_min_hashes, hashes.min(axis=1), out=doc_min_hashes)

        mixed_hashes = combine_hashes(
            np.arange(self.n_hashes, dtype=np.uint64), min_hashes
        )
        bands = np.bitwise_xor.reduce(
            mixed_hashes.reshape(len(sets), self.n_bands, self.band_rows), axis=2
        )
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles) for shingles in sets],
            "bands": list(bands.view(np.int64)),
            "signature": [row.tobytes() for row in mixed_hashes.astype(np.uint8)],
        }

    def by_signature(self, signatures: np.ndarray) -> Callable[[int], np.ndarray]:
        """Return a function that flags the signatures similar to a given row's.

        A pair matches unless its fraction of equal minima is more than ``VERIFICATION_SIGMAS`` standard deviations
        below the similarity threshold.
        """
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), self.n_hashes
        )
        expected_matches = self.n_hashes * self.similarity
        min_matches = expected_matches - VERIFICATION_SIGMAS * math.sqrt(
            expected_matches * (1 - self.similarity)
        )
        return (
            lambda row: (matrix == matrix[row]).sum(axis=1, dtype=np.int32)
            >= min_matches
        )

    def by_full_set(self, texts: np.ndarray) -> Callable[[int], np.ndarray]:
        """Return a function that flags the texts similar to a given row's.

        A pair matches if its exact Jaccard similarity meets the threshold. The comparison uses integer arithmetic.
        """
        sets = self.shingle_sets(pa.array(texts, pa.string()))
        sizes = np.array([len(shingles) for shingles in sets])
        offsets, (vocabulary, codes) = sizes_to_offsets(sizes), np.unique(
            np.concatenate(sets), return_inverse=True
        )
        threshold = Fraction(self.similarity).limit_denominator()

        def is_similar_to(row: int) -> np.ndarray:
            is_shared = np.zeros(len(vocabulary), bool)
            is_shared[codes[offsets[row] : offsets[row + 1]]] = True
            n_shared = np.add.reduceat(is_shared[codes], offsets[:-1], dtype=np.int64)
            return (
                n_shared * threshold.denominator
                >= (sizes + sizes[row] - n_shared) * threshold.numerator
            )

        return is_similar_to


def _find_lsh_candidates(representatives: DataFrame) -> DataFrame:
    """Return the representatives that share an LSH bucket, with those buckets as ``groups``.

    Buckets with identical members are deduplicated. ``centrality`` is the total size of a document's buckets,
    which is highest for the text that the others are variants of.
    """
    entries = representatives.select("id", explode("bands").alias("bucket"))
    membership_hash = xxhash64(F.min("id"), bit_xor(xxhash64("id")))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), membership_hash.alias("group")
    )
    buckets_by_doc = look_up(
        entries, buckets.filter("n > 1"), ["bucket"], "inner"
    ).groupBy("id")
    candidates = buckets_by_doc.agg(
        collect_set("group").alias("groups"), F.sum("n").alias("centrality")
    )
    return candidates.join(representatives.select("id", "signature"), "id")


def _verify_candidates(
    texts: DataFrame, lsh_candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    signatures = lsh_candidates.selectExpr(
        "explode(groups) AS group",
        "id",
        "centrality",
        "1 AS weight",
        "signature AS payload",
    )
    signature_links = find_spanning_links(
        signatures, minhash.by_signature, minhash.slice_signatures
    )

    non_roots = connected_components(signature_links).toDF("id", "group")
    candidates = non_roots.union(non_roots.select("group", "group").distinct())
    with_centrality = materialize(
        candidates.join(lsh_candidates.select("id", "centrality").distinct(), "id")
    )
    candidate_texts = materialize(
        texts.toDF("id", "payload").join(with_centrality, "id")
    )
    weighted_texts = candidate_texts.withColumn(
        "weight", octet_length("payload").cast("long") + ROW_OVERHEAD_BYTES
    )
    verified_links = find_spanning_links(
        weighted_texts, minhash.by_full_set, minhash.slice_bytes
    )
    release(with_centrality, candidate_texts)
    return verified_links


def _compute_sizes_and_links(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``n_shingles``, and the links between near-duplicate ids."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "n_shingles long, digest binary, bands array<long>, signature binary"
    signatures = materialize(
        with_arrow_columns(texts, "text", schema, lambda: minhash.sign).drop("text")
    )
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    signature_aggs = [first(name).alias(name) for name in ("bands", "signature")]
    representatives = materialize(
        linkable.groupBy("digest").agg(F.min("doc_id").alias("id"), *signature_aggs)
    )
    lsh_candidates = materialize(_find_lsh_candidates(representatives))
    links = _verify_candidates(texts, lsh_candidates, minhash).toDF("id", "root")
    release(lsh_candidates)

    # Link each duplicate directly to its representative's root to save a connected components iteration.
    duplicates = (
        linkable.join(representatives, "digest")
        .filter("doc_id != id")
        .join(links, "id", "left")
    )
    return signatures.select("doc_id", "n_shingles"), links.union(
        duplicates.select("doc_id", coalesce("root", "id"))
    )


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle counts as one
    shingle. A null text or one without words has no shingles and is never linked. The similarity threshold is
    inclusive. Rows with the same ``doc_id`` each produce an output row and share a component. A row with a null
    ``doc_id`` is never linked, has a null component and is kept. Other columns are ignored.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        sizes, links = _compute_sizes_and_links(docs, minhash)
        return with_components(sizes, "doc_id", links)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` group, with all its columns.

    Documents without words and rows with a null id belong to no group and are kept. Rows with the same id and
    ``text`` are deduplicated. That requires grouping by the full text, so it is only done for duplicate ids.
    """

    def find_redundant_and_duplicate_ids() -> DataFrame:
        sizes, links = _compute_sizes_and_links(docs, minhash)
        redundant_ids = connected_components(links).selectExpr(
            "id AS doc_id", "true AS is_surplus"
        )
        duplicate_id_counts = (
            sizes.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .count()
            .filter("count > 1")
        )
        return redundant_ids.union(
            duplicate_id_counts.selectExpr("doc_id", "false AS is_surplus")
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        flagged = materialize_with_cleanup(find_redundant_and_duplicate_ids)
    retained = docs.join(flagged.filter("is_surplus"), "doc_id", "anti")
    duplicate_ids = flagged.filter("NOT is_surplus")
    if not duplicate_ids.isEmpty():
        deduplicated = retained.join(duplicate_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id", "text"]
        )
        retained = retained.join(duplicate_ids, "doc_id", "anti").union(deduplicated)
    return retained.to(docs.schema)
