"""Near-duplicate embedding detection using an exact, tiled cosine similarity join with PCA-based pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity but concentrates it in the
leading dimensions. Tile pairs are compared a few dimensions at a time. The contribution of the remaining dimensions
is bounded by the product of the two suffix norms, so a vector is pruned once none of its pairs can reach the threshold.

Vectors are range-partitioned into tiles along the first axis, and tiles too far apart on it are never compared.
A skewed label just produces more tiles, and identical vectors are deduplicated before comparison. Tasks emit only
link counts and one link per vector, never the full set of matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from shelfcast.execution import eager_shuffle_cleanup, materialize, release
from shelfcast.llm.batches import as_numpy, with_arrow_columns
from shelfcast.llm.components import with_components
from shelfcast.operators.ranking import add_running_totals

PREFIX_DIMENSIONS = 16
BLOCK_ROWS = 512
MAX_ROTATED_DIMENSIONS = 2048

# Prevents floating-point error in the rotation from pruning a pair that is exactly at the threshold.
TOLERANCE = 1e-9


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squaring cannot overflow or underflow."""
    return _rescale(as_numpy(embeddings.flatten()).reshape(len(embeddings), -1))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _rotate(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalise and project onto ``axes``. On a dimension mismatch, skip the projection; results stay exact."""
    return (
        _l2_normalise(vectors) @ axes
        if vectors.shape[-1] == len(axes)
        else _l2_normalise(vectors)
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the uncentred principal axes of the L2-normalised vectors with the most common dimension.

    Axes are returned as columns, in descending eigenvalue order.
    """
    dim_counts = (
        vectors.groupBy(size("embedding").alias("n"))
        .count()
        .filter(col("n") <= MAX_ROTATED_DIMENSIONS)
    )
    modal_dim = dim_counts.agg(F.max(struct("count", "n"))["n"]).first()[0] or 0

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((modal_dim, modal_dim))
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch["embedding"]))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "moment": moments[moments != 0]}
        )

    modal_df = vectors.select("embedding").filter(size("embedding") == modal_dim)
    sums = (
        modal_df.mapInArrow(sum_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment"))
        .toArrow()
    )
    matrix = np.zeros((modal_dim, modal_dim))
    matrix.flat[as_numpy(sums[0])] = as_numpy(sums[1])
    return np.linalg.eigh(matrix)[1][:, ::-1].copy()


def iter_candidate_blocks(
    rotated: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of ``left`` row indices and later ``right`` row indices that pass suffix-norm pruning."""
    boundaries = [0]
    while (stop := max(PREFIX_DIMENSIONS, 2 * boundaries[-1])) < rotated.shape[1]:
        boundaries.append(stop)
    suffix_norms = {
        stop: np.linalg.norm(rotated[:, stop:], axis=1) for stop in boundaries[1:]
    }

    blocks = (
        np.split(side, range(BLOCK_ROWS, len(side), BLOCK_ROWS))
        for side in (left, right)
    )
    for rows, cols in product(*blocks):
        if rows[0] >= cols[-1]:
            continue
        prefix_dot = np.zeros((len(rows), len(cols)))
        for start, stop in pairwise(boundaries):
            prefix_dot += rotated[rows, start:stop] @ rotated[cols, start:stop].T
            is_candidate = (
                prefix_dot
                + np.outer(suffix_norms[stop][rows], suffix_norms[stop][cols])
                >= threshold - TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            cols = cols[col_mask]
            prefix_dot = prefix_dot[np.ix_(row_mask, col_mask)]
            if not len(rows):
                break
        else:
            yield rows, cols


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each linked pair's sets in place. Invariant: ``roots`` maps each row to the minimum index in its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _compare_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Compare two tiles, or a tile with itself, and return the local link count and root of each matched vector."""
    tile_pair = tile_pair.sort_by("tile")
    tiles = as_numpy(tile_pair["tile"])
    copies = as_numpy(tile_pair["copies"])
    vectors = _to_scaled_matrix(tile_pair["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    left = np.flatnonzero(tiles == tiles[0])
    right = np.flatnonzero(tiles == tiles[-1])

    n_links = np.zeros_like(copies)
    roots = np.arange(len(tile_pair))
    for rows, cols in iter_candidate_blocks(
        _rotate(vectors, axes), left, right, threshold
    ):
        cosines = vectors[rows] @ vectors[cols].T / np.outer(norms[rows], norms[cols])
        is_match = (cosines >= threshold) & (rows[:, None] < cols)
        n_links[rows] += is_match @ copies[cols]
        n_links[cols] += copies[rows] @ is_match
        row_idx, col_idx = np.nonzero(is_match)
        _union_sets(roots, rows[row_idx], cols[col_idx])
    result = {
        "key": tile_pair["key"],
        "n_links": n_links,
        "id": tile_pair["id"],
        "root": tile_pair["id"].take(roots),
    }
    return pa.table(result).filter(n_links > 0)


def _build_tile_pairs(tiled: DataFrame, radius: float) -> DataFrame:
    """Return the (``left``, ``right``) tile pairs within ``radius`` of each other, with one row per tile in a pair."""
    tiles = tiled.groupBy("group", "tile").agg(
        F.min("lead").alias("low"), (F.max("lead") + radius).alias("limit")
    )
    endpoints = tiles.selectExpr(
        "group", "tile", "stack(2, low, false, limit, true) AS (lead, is_limit)"
    )
    axis_window = Window.partitionBy("group").orderBy("lead")
    tile_ranges = endpoints.withColumn("last", F.max("tile").over(axis_window)).filter(
        "is_limit"
    )
    pairs = tile_ranges.repartition("group", "tile").selectExpr(
        "group", "tile AS left", "explode(sequence(tile, last)) AS right"
    )
    return pairs.withColumn("tile", explode(array_distinct(array("left", "right"))))


def _vector_key() -> Column:
    """Return a 128-bit hash key of the label and vector, or null if the row is not eligible for matching."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = is_finite & exists("embedding", lambda component: component != 0)
    hashes = [
        xxhash64(lit(seed), "group", "embedding").cast("string") for seed in (1, 2)
    ]
    return when(
        col("vec_id").isNotNull() & col("group").isNotNull() & is_valid,
        concat_ws(":", *hashes),
    )


def find_near_vectors(
    vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 4096
) -> DataFrame:
    """Link rows that have the same ``label`` and an ``embedding`` cosine similarity of at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (its direct link count), ``component_id`` (the minimum id in its
    connected component) and ``kept``. Similarity is evaluated in double precision on the unrotated vectors, with no
    false negatives; ``tile_rows`` affects only performance.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked like any identical
    vectors, and rows with the same id share a component. Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    group = concat(
        size(embedding).cast("string"), lit(":"), col("label").cast("string")
    )
    df = vectors.select(
        col("vec_id").cast("long"), group.alias("group"), embedding.alias("embedding")
    )
    df = df.withColumn("key", _vector_key())

    with eager_shuffle_cleanup(vectors.sparkSession):
        first_aggs = [first(name).alias(name) for name in ("group", "embedding")]
        by_key = df.filter("key IS NOT NULL").groupBy("key")
        distinct = materialize(
            by_key.agg(
                F.min("vec_id").alias("id"), count("*").alias("copies"), *first_aggs
            )
        )
        axes = vectors.sparkSession.sparkContext.broadcast(
            compute_principal_axes(distinct)
        )

        def project_first_axis(embeddings: pa.Array) -> dict[str, list[float]]:
            return {
                "lead": [
                    _rotate(_rescale(vector), axes.value[:, :1])[0]
                    for vector in as_numpy(embeddings)
                ]
            }

        projected = materialize(
            with_arrow_columns(
                distinct, "embedding", "lead double", lambda: project_first_axis
            )
        )
        ranked = add_running_totals(
            projected, ["lead", "key"], {"rows": lit(1)}, by=["group"]
        )
        tiled = materialize(
            ranked.withColumn("tile", expr(f"(rows_upto - 1) div {tile_rows}"))
        )
        tile_pairs = materialize(
            _build_tile_pairs(tiled, math.sqrt(2 - 2 * threshold + TOLERANCE))
        )

        joined = tiled.select("group", "tile", "key", "id", "copies", "embedding").join(
            tile_pairs, ["group", "tile"]
        )
        matches = materialize(
            joined.groupBy("group", "left", "right").applyInArrow(
                lambda tile_pair: _compare_tiles(tile_pair, axes.value, threshold),
                "key string, n_links long, id long, root long",
            )
        )

        exact_duplicates = distinct.selectExpr(
            "key", "copies - 1 AS n_links", "id"
        ).filter("n_links > 0")
        counts = (
            exact_duplicates.union(matches.drop("root"))
            .groupBy("key", "id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        link_counts = materialize(counts)
        with_counts = materialize(
            df.select("vec_id", "key").join(link_counts, "key", "left").drop("key")
        )
        links = with_counts.select("vec_id", "id").union(matches.select("id", "root"))
        result = with_components(
            with_counts.selectExpr("vec_id", "coalesce(n_links, 0) AS n_links"),
            "vec_id",
            links,
        )
        release(distinct, projected, tiled, tile_pairs, matches, link_counts)
    return result
