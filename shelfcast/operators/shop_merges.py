"""Id resolution for shops that traded under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct

from shelfcast.columns import PAIR_KEYS
from shelfcast.execution import replace_materialized


def resolve_shop_ids(merges: DataFrame) -> DataFrame:
    """Transitively resolve each merged ``shop_id`` to its ``final_id``. Chains that lead to a cycle are dropped.

    Uses pointer jumping: each iteration doubles the number of hops covered, so n mappings are resolved in
    log2(n) joins. Any id that still points to a merged shop after that is part of, or leads to, a cycle.
    """
    id_mapping = merges.select("shop_id", col("merged_into").alias("final_id"))
    for _ in range(max(merges.count() - 1, 0).bit_length()):
        next_hops = id_mapping.select(
            col("shop_id").alias("final_id"), col("final_id").alias("next_id")
        )
        joined = id_mapping.join(next_hops, "final_id", "left")
        id_mapping = replace_materialized(
            id_mapping,
            joined.select("shop_id", coalesce("next_id", "final_id").alias("final_id")),
        )
    return id_mapping.join(
        merges.select(col("shop_id").alias("final_id")), "final_id", "anti"
    )


def replace_shop_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each ``shop_id`` with its final id. Apply to sales before cleaning so resulting duplicates are removed."""
    joined = df.join(id_mapping, "shop_id", "left")
    return joined.withColumn("shop_id", coalesce("final_id", "shop_id")).select(
        df.columns
    )


def merge_overrides(overrides: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap overrides to final shop ids and keep one per pair, preferring the final id's, then the smallest id's."""
    remapped = replace_shop_ids(
        overrides.withColumn("old_id", col("shop_id")), id_mapping
    )
    precedence = struct(col("old_id") != col("shop_id"), "old_id")
    return remapped.groupBy(PAIR_KEYS).agg(
        min_by("override_cnt", precedence).alias("override_cnt")
    )
