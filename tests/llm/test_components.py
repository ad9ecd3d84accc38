from __future__ import annotations

import random
from itertools import pairwise

from shelfcast.llm.components import connected_components
from tests.llm.corpus import make_docs_df, collect_records, smallest_reachable


def test_components_match_union_find(spark):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(-30, 30), 60)))
    star_edges = [(999, leaf) for leaf in range(100, 400)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)
    ]
    edges = path_edges + star_edges + random_edges + star_edges[:5] + [(700, 700)]
    actual = collect_records(
        connected_components(
            make_docs_df(spark, [*edges, (None, 800), (801, None)], "x long, y long")
        )
    )
    expected_roots = smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    non_root_assignments = [
        (node, root) for node, root in sorted(expected_roots.items()) if node != root
    ]
    assert sorted(tuple(row.values()) for row in actual) == non_root_assignments


def test_empty_edge_list(spark):
    assert (
        collect_records(connected_components(make_docs_df(spark, [], "x long, y long")))
        == []
    )
