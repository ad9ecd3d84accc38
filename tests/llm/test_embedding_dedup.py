from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.llm.embedding_dedup import (
    find_near_vectors,
    compute_principal_axes,
    iter_candidate_blocks,
)
from shelfcast.llm.queries import near_duplicate_vectors
from tests.llm.corpus import (
    make_docs_df,
    collect_records,
    smallest_reachable,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple]) -> Counter:
    valid_rows = [
        (index, vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for index, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, label, vector)
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_rows, 2)
        if a[3] == b[3] and a[2] @ b[2] >= 0.98
    ]
    degrees = Counter(node[0] for edge in edges for node in edge)
    roots = smallest_reachable(
        [row[0] for row in rows], [(a[1], b[1]) for a, b in edges]
    )
    return Counter(
        (row[0], degrees[index], roots[row[0]], roots[row[0]] == row[0])
        for index, row in enumerate(rows)
    )


def edge_case_rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    centre, (basis_x, basis_y) = (
        rng.normal(size=48),
        np.linalg.qr(rng.normal(size=(48, 2)))[0].T,
    )
    cluster = centre + 0.14 * rng.normal(size=(150, 48))
    arc = [
        basis_x * math.cos(0.19 * step) + basis_y * math.sin(0.19 * step)
        for step in range(12)
    ]
    vectors = [
        vector.tolist()
        for vector in (
            *cluster,
            *arc,
            *rng.normal(size=(100, 48)),
            *cluster[:3],
            *cluster[:3],
        )
    ]
    vectors += [(centre * scale).tolist() for scale in (1e300, 1e-300, -1)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 48,
        *(
            [*centre[:47], invalid_value]
            for invalid_value in (None, math.nan, math.inf)
        ),
    ]
    rows = [
        (vector, 1)
        for vector in vectors
        + invalid_vectors * 2
        + [[1.0, 0.1], [1.0, 0.2], [1.0, 0.1, 0.0]]
    ]
    rows += [(vector, label) for vector in vectors[:20] for label in (2, None)]
    rows_with_ids = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]
    return [*rows_with_ids, (None, vectors[0], 1), rows_with_ids[200]]


def collect_row_counts(df) -> Counter:
    return Counter(tuple(row.values()) for row in collect_records(df))


def test_small_tiles_match_brute_force_on_edge_cases(spark):
    rows = edge_case_rows()
    assert collect_row_counts(
        find_near_vectors(
            with_conflicting_columns(make_docs_df(spark, rows, SCHEMA)), tile_rows=16
        )
    ) == brute_force(rows)


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    table = pa.table(
        list(map(list, zip(*edge_case_rows(), strict=True))),
        ["vec_id", "embedding", "label"],
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert collect_row_counts(
        near_duplicate_vectors(spark, str(tmp_path))
    ) == brute_force(edge_case_rows())


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.000001], 0)]
    padded_rows = [
        (vec_id, [*vector, *[0.0] * 38], label) for vec_id, vector, label in rows
    ]
    actual = collect_row_counts(
        find_near_vectors(
            make_docs_df(spark, padded_rows, SCHEMA), threshold=0.6, tile_rows=1
        )
    )
    assert actual == Counter([(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_first_principal_axis_has_highest_variance(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 6)) * [1, 1, 1, 1, 30, 1]
    axes = compute_principal_axes(
        make_docs_df(spark, [(0, vector, 0) for vector in vectors.tolist()], SCHEMA)
    )
    assert abs(axes[4, 0]) > 0.99 and np.allclose(axes.T @ axes, np.eye(6))


def test_suffix_bound_prunes_dissimilar_vectors():
    unit_vectors = np.random.default_rng(3).normal(size=(1200, 64))
    unit_vectors[1100] = unit_vectors[5] + 0.01
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    candidates = iter_candidate_blocks(
        unit_vectors, np.arange(600), np.arange(600, 1200), 0.98
    )
    assert [(rows.tolist(), columns.tolist()) for rows, columns in candidates] == [
        ([5], [1100])
    ]


def test_empty_table(spark):
    assert collect_records(find_near_vectors(make_docs_df(spark, [], SCHEMA))) == []
