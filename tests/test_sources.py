from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfcast.execution import (
    materialize,
    release,
    save_table,
    get_shared_root,
    create_local_frame,
)
from shelfcast.sources.stored import MIN_CHANGES_TO_COMPACT, StoredTable
from shelfcast.sources.versions import VersionedFolder
from tests.building import collect_sorted_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest() is None
    with folder.publish(run="first"):
        pass
    with pytest.raises(RuntimeError), folder.publish(run="second") as version:
        Path(version.path).mkdir()
        raise RuntimeError
    assert folder.current().facts == {"run": "first"}
    with folder.publish(run="third"):
        pass
    assert (folder.current().number, folder.current().facts) == (3, {"run": "third"})


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    expected = {0: -1, 99: -1}
    table.replace(
        create_local_frame(spark, expected.items(), "key int, value int"),
        owner="planning",
    )
    for step in range(MIN_CHANGES_TO_COMPACT + 2):
        updates = {None: step, step % 3: step}
        table.upsert(create_local_frame(spark, updates.items(), "key int, value int"))
        expected |= updates
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.folder.current().facts["changes"]) == 2
    assert table.properties() == {"owner": "planning"}


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.stored.MAX_CHANGES", 3)
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100).selectExpr("id", "-1L AS step"))
    for step in range(4):
        table.upsert(
            create_local_frame(spark, [(step, step), (99, step)], "id long, step long")
        )
    metadata = table.folder.current().facts
    assert (list(metadata["base"]), len(metadata["changes"])) == (["1"], 2)
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert collect_sorted_rows(stored_df) == sorted(
        (dict.fromkeys(range(100), -1) | {0: 0, 1: 1, 2: 2, 3: 3, 99: 3}).items()
    )


def test_inserts_into_partitioned_table_add_only_missing_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], partition_by=["month"])
    schema = "month string, key int"
    table.insert_missing(create_local_frame(spark, [("2013-01", 1)], schema))
    snapshot_df = table.read()
    table.insert_missing(
        create_local_frame(spark, [("2013-02", 1), ("2013-02", 2)], schema)
    )
    assert collect_sorted_rows(table.read()) == [("2013-01", 1), ("2013-02", 2)]
    assert collect_sorted_rows(snapshot_df) == [("2013-01", 1)]


def test_small_appends_are_compacted_without_rewriting_large_append(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.stored.MAX_CHANGES", 3)
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(5, 5000))
    for row_id in range(5):
        table.append(create_local_frame(spark, [(row_id,)], "id long"))
    assert (
        "1" in table.folder.current().facts["base"]
        and len(table.folder.current().facts["base"]) == 2
    )
    assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(5000)]


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    saved_df = save_table(spark.range(3), f"{tmp_path}/own")
    intermediate_df = materialize(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (saved_df, intermediate_df)
    ]
    release(saved_df, intermediate_df.select("id"))
    assert [file.exists() for file in files] == [True, True]
    release(intermediate_df, intermediate_df)
    assert [file.exists() for file in files] == [True, False]


def test_intermediate_tables_are_written_under_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster)
