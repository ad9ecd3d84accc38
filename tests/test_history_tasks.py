"""Partition sizes for cleaning and pivoting stay bounded as the sales input grows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from shelfcast import open_data
from shelfcast.operators import history
from tests.building import make_arrow_table, make_sale, write_tables


def test_pivot_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    def write_sales(n_pairs: int) -> str:
        sales = [make_sale(item % 34, 1, item) for item in range(n_pairs)]
        return write_tables(tmp_path / f"{n_pairs} pairs", daily_sales=sales)

    def get_partition_sizes(data_dir: str) -> list[int]:
        partition_ids_df = open_data(spark, data_dir).history.select(
            spark_partition_id().alias("task")
        )
        return [
            row["count"] for row in partition_ids_df.groupBy("task").count().collect()
        ]

    small = write_sales(4_000)
    large = write_sales(16_000)
    bytes_per_task = Path(small, "daily_sales.parquet").stat().st_size // 10
    monkeypatch.setattr(history, "SOURCE_BYTES_PER_TASK", bytes_per_task, raising=False)
    small_sizes = get_partition_sizes(small)
    large_sizes = get_partition_sizes(large)
    assert (sum(small_sizes), sum(large_sizes)) == (4_000, 16_000)
    assert max(large_sizes) < 1.5 * max(small_sizes)


def write_splittable_sales(data_dir: Path, n_rows: int) -> str:
    """Write sales with row groups small enough to split across any number of tasks; return the data directory."""
    sales = make_arrow_table(
        "daily_sales", [make_sale(item % 34, 1, item) for item in range(n_rows)]
    )
    pq.write_table(
        sales, Path(write_tables(data_dir), "daily_sales.parquet"), row_group_size=100
    )
    return str(data_dir)


def test_scan_clean_and_aggregate_partition_sizes_stay_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")

    def get_partition_sizes(data_dir: str, step: str) -> list[int]:
        df = getattr(open_data(session, data_dir), step).withColumn(
            "task", spark_partition_id()
        )
        return list(df.toPandas().task.value_counts())

    small = write_splittable_sales(tmp_path / "short", 4_000)
    large = write_splittable_sales(tmp_path / "long", 16_000)
    monkeypatch.setattr(
        history,
        "SOURCE_BYTES_PER_TASK",
        Path(small, "daily_sales.parquet").stat().st_size // 10,
    )
    monkeypatch.setattr(history, "SHUFFLE_BULK", 1, raising=False)
    for step in ("accepted", "clean", "monthly"):
        small_sizes = get_partition_sizes(small, step)
        large_sizes = get_partition_sizes(large, step)
        assert (sum(small_sizes), sum(large_sizes)) == (4_000, 16_000)
        assert max(large_sizes) < 1.5 * max(small_sizes), step


def test_partition_tuning_tracks_latest_input_and_respects_user_config(
    spark, tmp_path, monkeypatch
):
    scan_key = "spark.sql.files.minPartitionNum"
    shuffle_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    small = write_splittable_sales(tmp_path / "short", 10)
    large = write_splittable_sales(tmp_path / "long", 4_000)
    monkeypatch.setattr(
        history,
        "SOURCE_BYTES_PER_TASK",
        Path(small, "daily_sales.parquet").stat().st_size,
    )
    session = spark.newSession()
    session.conf.set(shuffle_key, "5m")

    def get_conf_after_read(data_dir: str) -> list[str | None]:
        open_data(session, data_dir).table("daily_sales")
        return [session.conf.get(key, None) for key in (scan_key, shuffle_key)]

    min_partitions, advisory_size = get_conf_after_read(large)
    assert (
        int(min_partitions or 0) > spark.sparkContext.defaultParallelism
        and advisory_size == "5m"
    )
    assert get_conf_after_read(small) == [None, "5m"]
    assert get_conf_after_read(large) == [min_partitions, "5m"]
    session.conf.set(scan_key, "3")
    assert get_conf_after_read(large) == get_conf_after_read(small) == ["3", "5m"]
