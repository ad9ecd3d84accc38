"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join. Adjacency lists are never collected, so the algorithm
tolerates heavy skew (e.g. one node with a third of all edges). The step count is logarithmic in component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from shelfcast.execution import materialize, replace_materialized
from shelfcast.operators.skew import look_up


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    joined = look_up(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = look_up(edges, _min_neighbours(edges), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points_down") & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``component_id``, the minimum id in its component.

    The minimum id itself gets no row. Edges are undirected. Duplicate edges, self-loops and edges with a null
    endpoint are ignored.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _has_converged(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)))
    return edges.toDF("id", "component_id")


def with_components(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id`` (the minimum id in the row's component) and ``kept`` (whether the row has that id)."""
    joined = df.join(
        connected_components(links).withColumnRenamed("id", id_column),
        id_column,
        "left",
    )
    return joined.withColumns(
        {
            "component_id": coalesce("component_id", id_column),
            "kept": col("component_id").isNull(),
        }
    )
