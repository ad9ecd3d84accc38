"""Prefetch query results concurrently for tests. On small tables, a single query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


@contextmanager
def prefetched(
    spark: SparkSession, calls: Iterable[tuple[Query, str]]
) -> Iterator[Callable[[Query, str], pa.Table]]:
    """Submit ``calls`` to a thread pool and yield a function that returns the result of a given call.

    A call that is still queued when its result is requested runs in the calling thread.
    """

    def run_query(query: Query, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()

    def get_result(query: Query, data_dir: str) -> pa.Table:
        future = futures[query, data_dir]
        return run_query(query, data_dir) if future.cancel() else future.result()

    pool = ThreadPoolExecutor(5)
    futures = {call: pool.submit(run_query, *call) for call in calls}
    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)
