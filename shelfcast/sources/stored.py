"""Merge-on-read Parquet tables that support appends and upserts without rewriting existing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfcast.sources import filesystem
from shelfcast.sources.versions import VersionedFolder

MIN_CHANGES_TO_COMPACT = 8
MAX_CHANGES = 64


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on ``keys``."""
    other_keys_df = other_df.select(*[col(key).alias(f"other_{key}") for key in keys])
    return rows.join(
        other_keys_df, [col(key).eqNullSafe(col(f"other_{key}")) for key in keys], how
    )


def _get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_max_version_df = changes_df.withColumn(
        "newest", F.max("version").over(Window.partitionBy(*keys))
    )
    return with_max_version_df.filter("version = newest").drop("version", "newest")


class StoredTable:
    """A table stored as base versions plus change versions, merged by ``keys`` on read.

    Writes are atomic, and their cost is proportional to the incoming rows. Once the changes are larger
    than the base, they are compacted into a new base. Until then, small changes and small appends are
    compacted separately, so a read never lists more than ``MAX_CHANGES`` versions of either kind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self.folder.latest() is not None

    def properties(self) -> dict:
        """Return the table properties recorded by the last :meth:`replace`."""
        return self.folder.current().facts["properties"]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. Key columns are read from the metadata.

        If ``keys_df`` is given, return only matching rows. As long as it is small, other rows are never shuffled.
        """
        metadata = self.folder.current().facts

        def scan(version_type: str) -> DataFrame:
            df = self._scan(metadata, metadata[version_type])
            return (
                df
                if keys_df is None
                else _null_safe_join(df, keys_df, metadata["keys"], "semi")
            )

        base_df = scan("base").drop("version")
        if not metadata["changes"]:
            return base_df
        changes_df = scan("changes")
        return _null_safe_join(
            base_df, changes_df, metadata["keys"], "anti"
        ).unionByName(_get_latest_changes(changes_df, metadata["keys"]))

    def replace(self, rows: DataFrame, **properties) -> None:
        """Replace the table contents with ``rows``."""
        metadata = {
            "schema": rows.schema.jsonValue(),
            "keys": self.keys,
            "properties": properties,
        }
        self._write(rows, metadata | {"base": {}, "changes": {}}, "base")

    def append(self, rows: DataFrame) -> None:
        """Append rows assumed to be new. If there are too many base versions, compact the smaller half into one."""
        self._extend(rows, "base")
        metadata = self.folder.current().facts
        if len(metadata["base"]) >= MAX_CHANGES:
            small_versions = sorted(metadata["base"], key=metadata["base"].get)[
                : MAX_CHANGES // 2 + 1
            ]
            large_versions = {
                number: size
                for number, size in metadata["base"].items()
                if number not in small_versions
            }
            self._write(
                self._scan(metadata, small_versions).drop("version"),
                metadata | {"base": large_versions},
                "base",
            )

    def insert_missing(
        self, rows: DataFrame, pruning_filter: Column | str = "true"
    ) -> None:
        """Insert only rows whose key is not in the table, making repeated loads idempotent.

        ``pruning_filter`` limits the scan. It must hold for every stored row whose key appears in ``rows``.
        """
        self.append(
            _null_safe_join(
                rows, self.read(rows).filter(pruning_filter), self.keys, "anti"
            )
            if self.exists()
            else rows
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key, leaving other rows unchanged. Key matching is null-safe."""
        self._extend(rows, "changes")
        metadata = self.folder.current().facts
        change_sizes = metadata["changes"].values()
        base_sizes = metadata["base"].values()
        if len(change_sizes) >= MIN_CHANGES_TO_COMPACT and sum(change_sizes) > sum(
            base_sizes
        ):
            self.replace(self.read(), **metadata["properties"])
        elif len(change_sizes) >= MAX_CHANGES:
            compacted_df = _get_latest_changes(
                self._scan(metadata, metadata["changes"]), metadata["keys"]
            )
            self._write(compacted_df, metadata | {"changes": {}}, "changes")

    def _extend(self, rows: DataFrame, version_type: str) -> None:
        if latest := self.folder.latest():
            self._write(
                rows.select(StructType.fromJson(latest.facts["schema"]).names),
                latest.facts,
                version_type,
            )
        else:
            self.replace(rows)

    def _write(self, rows: DataFrame, metadata: dict, version_type: str) -> None:
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        with self.folder.publish(**metadata) as version:
            rows.write.partitionBy(*self.partition_by).parquet(version.path)
            version.facts[version_type][str(version.number)] = filesystem.size(
                self.spark, version.path
            )

    def _scan(self, metadata: dict, versions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add("version", "integer")
        paths = [self.folder.path_of(int(number)) for number in versions]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .select(schema.names)
        )
