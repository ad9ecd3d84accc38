"""Link similar members within each group without enumerating all pairs.

Each group is hash-partitioned into task-sized slices, and its most central member (the leader) is replicated to every
slice. Within a slice, members already connected to the leader need no further comparison, so a group of
near-duplicates is resolved in linear time regardless of size. In multi-slice groups, members not connected to the
leader are flagged as unmatched (``is_stray``) and then compared with all slices, tile by tile, so no link is missed.

Only links that merge components are returned: about one per member, giving the same components as all similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.execution import materialize, release
from shelfcast.llm.batches import as_numpy, get_run_slices
from shelfcast.operators.skew import look_up

# Takes a tile's payloads and returns a function that, given a row index, selects the payloads similar to that row's.
Matcher = Callable[[np.ndarray], Callable[[int], np.ndarray]]

TILE_KEYS = ["group", "slice", "part"]


def _get_tile_slices(batch: pa.RecordBatch) -> list[slice]:
    return get_run_slices(*(as_numpy(batch[key]) for key in TILE_KEYS))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_tile = _get_tile_slices(combined)[-1]
        if last_tile.start:
            yield combined[: last_tile.start]
        buffered = [combined[last_tile]]
    yield from buffered


def _connect_tile(
    nodes: np.ndarray,
    is_probe: np.ndarray,
    leader: int,
    find_similar: Callable[[int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's root (the minimum node in its component) and whether it is connected to the leader.

    Rows with the same node start in the same component. Probes already connected to the leader are skipped: any
    similar row that is not yet connected is itself a probe and will find the link.
    """
    roots = nodes.copy()
    leader_rows = np.flatnonzero(nodes == leader)[:1]
    for probe in sorted(np.flatnonzero(is_probe), key=lambda row: nodes[row] != leader):
        if nodes[probe] == leader or roots[probe] not in roots[leader_rows]:
            matched_roots = roots[find_similar(probe)]
            if matched_roots.min() < matched_roots.max():
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots, np.isin(roots, roots[leader_rows])


def _connect_tiles(df: DataFrame, matcher: Matcher) -> DataFrame:
    """Add each row's tile-local ``root`` and ``is_stray`` flag, nulling ``payload`` unless ``may_stray`` is set."""

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            nodes, is_probe, leaders = (
                as_numpy(batch[name]) for name in ("node", "is_probe", "leader")
            )
            roots = np.zeros_like(nodes)
            reaches_leader = np.zeros_like(is_probe)
            for tile in _get_tile_slices(batch):
                find_similar = matcher(as_numpy(batch["payload"][tile]))
                roots[tile], reaches_leader[tile] = _connect_tile(
                    nodes[tile], is_probe[tile], leaders[tile.start], find_similar
                )
            may_be_unmatched = as_numpy(batch["may_stray"])
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names}
                | {
                    "payload": batch["payload"].take(
                        pa.array(np.arange(len(batch)), mask=~may_be_unmatched)
                    ),
                    "root": roots,
                    "is_stray": may_be_unmatched & ~reaches_leader,
                }
            )

    tiled = df.select(
        *TILE_KEYS,
        "node",
        "is_probe",
        "may_stray",
        "leader",
        "n_slices",
        "weight",
        "payload",
    )
    schema = (
        StructType(list(tiled.schema))
        .add("root", "long")
        .add("is_stray", "boolean")
        .toNullable()
    )
    return (
        tiled.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(connect_partition, schema)
    )


def _assign_or_replicate(key: Column, n_buckets_col: str, replicate: Column) -> Column:
    """Assign a row to bucket ``key`` modulo ``n_buckets_col``, or emit one row per bucket if ``replicate`` is true."""
    all_buckets = sequence(lit(0), col(n_buckets_col) - 1)
    return explode(
        when(replicate, all_buckets).otherwise(array(pmod(key, col(n_buckets_col))))
    )


def _assign_slices(members: DataFrame) -> DataFrame:
    """Hash each member into one slice as a probe, and replicate the leader to every slice."""
    return members.withColumn(
        "slice", _assign_or_replicate(xxhash64("id"), "n_slices", expr("id = leader"))
    ).selectExpr(
        "*", "0 AS part", "id AS node", "true AS is_probe", "n_slices > 1 AS may_stray"
    )


def _build_unmatched_tiles(sliced: DataFrame, slice_weight: int) -> DataFrame:
    """Build the second-pass tiles that compare unmatched members with the whole group.

    Every member stays in its slice and is replicated across all parts. Each unmatched member is also hashed into
    one part and replicated across all slices as a probe.
    """
    parts = (
        sliced.filter("is_stray")
        .groupBy("group")
        .agg(ceil(F.sum("weight") / slice_weight).alias("n_parts"))
    )
    return (
        look_up(sliced.filter("may_stray"), parts, ["group"], "inner")
        .withColumn(
            "is_probe", explode(expr("if(is_stray, array(false, true), array(false))"))
        )
        .withColumn(
            "slice", _assign_or_replicate(col("slice"), "n_slices", col("is_probe"))
        )
        .withColumn(
            "part", _assign_or_replicate(xxhash64("node"), "n_parts", ~col("is_probe"))
        )
        .withColumns(
            {"node": expr("if(is_stray, root, leader)"), "may_stray": lit(False)}
        )
    )


def _extract_links(connected: DataFrame) -> DataFrame:
    return connected.filter("node != root").select("node", "root")


def find_spanning_links(
    members: DataFrame, matcher: Matcher, slice_weight: int
) -> DataFrame:
    """Return (``node``, ``root``) links that span exactly the connected components of each group's similarity graph.

    ``members`` is scanned twice and is not read again after this returns. It must have the columns ``group``, ``id``,
    ``payload`` (compared by ``matcher``), ``weight`` (totalling about ``slice_weight`` per slice) and ``centrality``
    (used to select the leader).
    """
    n_slices = ceil(F.sum("weight") / slice_weight)
    leader = max_by("id", "centrality")
    groups = materialize(
        members.groupBy("group").agg(n_slices.alias("n_slices"), leader.alias("leader"))
    )
    sliced = materialize(
        _connect_tiles(_assign_slices(members.join(groups, "group")), matcher)
    )
    release(groups)
    if sliced.filter("is_stray").isEmpty():
        return _extract_links(sliced)
    return _extract_links(sliced).union(
        _extract_links(
            _connect_tiles(_build_unmatched_tiles(sliced, slice_weight), matcher)
        ).distinct()
    )
