"""Feature assembly, partitioning and caching of input data for ``pyspark.ml`` estimators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfcast.columns import CODE_COLUMNS, PAIR_KEYS, UNKNOWN
from shelfcast.config import TASK_ROWS
from shelfcast.execution import (
    MAX_CONCURRENT_JOBS,
    Result,
    cached,
    merging_per_core,
    get_shared_root,
    run_concurrently,
)

# Maximum rows per core across all concurrent fits. Tree training holds several hundred bytes per row.
CONCURRENT_FIT_ROWS_PER_CORE = 400_000
# Tree training scans its input a few times but its binned copy once per tree level, so reserve memory for the copy.
TREE_ROWS_STORAGE_LEVEL = StorageLevel.DISK_ONLY


def _feature_to_double_sql(feature: str) -> str:
    """Return SQL casting a feature to double. Null codes become the sentinel -1; other nulls become 0.

    Prices are reduced to single precision: their low-order bits depend on the summation order of a mean,
    and would otherwise shift the trees' split thresholds between runs. Newness is capped because a corrupt
    month number can make it infinite, which no estimator accepts.
    """
    if "price" in feature:
        feature = f"float({feature})"
    elif feature == "newness":
        feature = "least(newness, 1e300)"
    return f"coalesce(double({feature}), {UNKNOWN if feature in CODE_COLUMNS else 0}D)"


def assemble(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the dense vector column ``features``, with the feature names in its ML attribute metadata."""
    attributes = [{"idx": index, "name": name} for index, name in enumerate(features)]
    vector = array_to_vector(
        expr(f"array({', '.join(map(_feature_to_double_sql, features))})")
    )
    return frame.withColumn("features", vector).withMetadata(
        "features",
        {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(features)}},
    )


def assemble_sparse(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``features`` as a sparse vector. Most lags are 0, and training checks each stored value on every pass.

    ``VectorAssembler`` is several times faster on one vector than on its 70 source columns.
    """
    dense = assemble(frame, features).withColumnRenamed("features", "dense")
    sparse = VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense)
    return sparse.withMetadata("features", dense.schema["dense"].metadata).drop("dense")


def select_features(
    assembled: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Slice the named features into the vector ``output_col``, so that several models can share one assembled frame."""
    attributes = assembled.schema["features"].metadata["ml_attr"]["attrs"]["numeric"]
    if [attribute["name"] for attribute in attributes] == list(features):
        return assembled.withColumn(output_col, col("features"))
    return VectorSlicer(
        inputCol="features", outputCol=output_col, names=list(features)
    ).transform(assembled)


@contextmanager
def fitting_rows(
    frame: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    task_rows: int = TASK_ROWS,
    is_stored: bool = False,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> Iterator[DataFrame]:
    """Cache ``frame`` in partitions of about ``task_rows`` rows, hash-partitioned and sorted by ``keys``.

    The partitioning is independent of the cluster, so a seeded fit gives the same model on any number of cores.
    Unless ``is_stored`` is set, the frame is persisted before it is counted so that it is computed only once.
    """
    # Long fits truncate their lineage with checkpoints, which Spark writes only once the shared directory is set.
    get_shared_root(frame.sparkSession)
    with ExitStack() as stack:
        with nullcontext() if is_stored else cached(frame.persist(level)):
            n_rows = frame.count()
            if not n_rows:
                raise ValueError("there are no rows to fit a model on")
            repartitioned = frame.repartition(
                math.ceil(n_rows / task_rows), *keys
            ).sortWithinPartitions(*keys)
            rows = stack.enter_context(cached(repartitioned.persist(level)))
            rows.count()
        yield rows


def run_fits(rows: DataFrame, fit_jobs: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run ``fit_jobs`` on cached or materialized ``rows``: concurrently for small inputs, sequentially for large ones.

    Every tree fit caches its own binned copy of the rows and scans it once per tree level. Large fits already
    saturate all cores, and running them concurrently would only evict each other's copies to disk. The number of
    nodes per level does not grow with the row count, so the tasks that merge their sums are capped at one per core.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    n_cores = spark.sparkContext.defaultParallelism
    max_concurrent_fits = CONCURRENT_FIT_ROWS_PER_CORE * n_cores // max(1, n_rows)
    with merging_per_core(spark) if n_rows > TASK_ROWS * n_cores else nullcontext():
        return run_concurrently(
            spark, fit_jobs, min(max(1, max_concurrent_fits), MAX_CONCURRENT_JOBS)
        )
