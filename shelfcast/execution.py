"""Execution helpers for truncating lineage, caching and running Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import apply_default_options
from shelfcast.sources import filesystem

MAX_CONCURRENT_JOBS = 8
TASKS_PER_CORE = 3

Result = TypeVar("Result")

_temp_folders: WeakKeyDictionary[DataFrame, filesystem.TemporaryFolder] = (
    WeakKeyDictionary()
)
_intermediate_frames: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` names it. Checkpoints go there too.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs that have no output folder of their own."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new Parquet folder and return a DataFrame that reads from it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a shared scratch table, kept until :func:`release` or application exit.

    This truncates the lineage in a way that survives executor loss. It also gives downstream joins accurate size
    statistics, so Spark broadcasts the table if it is small and shuffles it otherwise.
    """
    temp_folder = filesystem.TemporaryFolder(
        frame.sparkSession, get_shared_root(frame.sparkSession)
    )
    materialized_df = save_table(frame, f"{temp_folder.path}/rows")
    _temp_folders[materialized_df] = temp_folder
    _intermediate_frames.get([]).append(materialized_df)
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete scratch tables from :func:`materialize`, ignoring other DataFrames. Call only once no plan needs them."""
    for frame in frames:
        if frame in _temp_folders:
            _temp_folders.pop(frame).remove()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize ``next_df``, then release ``previous_df``. Intended for iterative algorithms."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and release its intermediate scratch tables, even on failure."""
    intermediates: list[DataFrame] = []
    context = copy_context()
    context.run(_intermediate_frames.set, intermediates)
    try:
        return materialize(context.run(build))
    finally:
        release(*intermediates)


@contextmanager
def options_while(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to session options that are not already set."""
    applied_keys = apply_default_options(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    return options_while(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def merging_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one reduce task per core for MLlib aggregations, unless parallelism is already configured.

    When ``spark.default.parallelism`` is unset, Spark creates one reduce task per map task, and each reducer looks
    for a shuffle block from every mapper. The option is read from the SparkContext config, not the session config.
    """
    sc = spark.sparkContext
    conf_key = "spark.default.parallelism"
    if is_unset := not sc._conf.contains(conf_key):
        sc._conf.set(conf_key, str(sc.defaultParallelism))
    try:
        yield
    finally:
        if is_unset:
            sc._conf._jconf.remove(conf_key)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context, keeping its storage level if already cached, and unpersist it on exit."""
    if not frame.is_cached:
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame by ``keys``. Based on size alone, Spark would use one task."""
    return frame.repartition(
        TASKS_PER_CORE * frame.sparkSession.sparkContext.defaultParallelism, *keys
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently, up to ``at_once`` at a time, to make use of idle cores."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as model metrics, without running a Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
