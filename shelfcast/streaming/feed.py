"""Read the sales feed as a stream and run streaming queries on it.

No job uses a watermark: a row may arrive years late or be redelivered at any time, and must still be counted
exactly once. Jobs that keep rows in state first drop those dated outside the calendar, so state grows with the
distinct rows within the calendar. The lateness report retains one row per receipt date and shop while it runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.dataset import RetailData
from shelfcast.execution import cached, options_while, create_local_frame
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.sources import filesystem
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.stored import StoredTable

# Deduplication state outgrows the heap on a large feed, so use RocksDB unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class SalesFeed:
    """A streaming file source for the ``sales_feed`` table of ``data``.

    With a trigger ``interval`` such as ``"5 minutes"``, a job runs until stopped. Without one, it processes the
    available data and returns. In both cases, restarting with the same folder resumes from the checkpoint.
    """

    data: RetailData
    interval: str | None = None
    files_per_batch: int = 1000

    def deliveries(self) -> DataFrame:
        """Return the raw feed as a streaming DataFrame."""
        spark = self.data.spark
        path = self.data.path("sales_feed")
        if not filesystem.is_folder(spark, path):
            # The file source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(SCHEMAS["sales_feed"])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def accepted(self) -> DataFrame:
        """Return the valid sales rows, including duplicates.

        Jobs filter them further before ``deduplicate_and_clip_returns`` stores each one in state.
        """
        return filter_valid_sales(
            self.data.under_final_ids(self.deliveries()), self.data.settings
        )

    def run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Start ``writers``, keyed by checkpoint directory, and await termination. If one fails, stop the others."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries = []
        try:
            with options_while(self.data.spark, STATE_DEFAULTS):
                for checkpoint_dir, writer in writers.items():
                    queries.append(
                        writer.option("checkpointLocation", checkpoint_dir)
                        .trigger(**trigger)
                        .start()
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def follow(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> None:
        """Call ``batch_handler`` with the new or updated rows and the ID of each non-empty micro-batch.

        The last batch may be replayed after a restart, so ``batch_handler`` must be idempotent. Each batch is
        cached and fully materialized first, because Spark commits state only as the rows are consumed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as updates_df:
                if updates_df.count():
                    batch_handler(updates_df, batch_id)

        self.run(
            {
                f"{output_dir}/checkpoint": stream_df.writeStream.outputMode(
                    "update"
                ).foreachBatch(process_batch)
            }
        )

    def no_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return an empty batch DataFrame with the schema of ``stream_df``, for tables that have no data yet."""
        return create_local_frame(self.data.spark, [], stream_df.schema)

    def maintain(
        self,
        totals_df: DataFrame,
        keys: list[str],
        output_dir: str,
        transform: Callable[[DataFrame], DataFrame] = lambda updates_df: updates_df,
    ) -> DataFrame:
        """Upsert a streaming aggregate into the stored table ``<output_dir>/table`` and return its contents.

        ``transform`` maps updated rows to table rows and may use any batch operation. The rows hold
        running totals rather than increments, so the upsert is idempotent.
        """
        table = StoredTable(self.data.spark, f"{output_dir}/table", keys)
        self.follow(
            totals_df,
            lambda updates_df, _: table.upsert(transform(updates_df)),
            output_dir,
        )
        return table.read() if table.exists() else transform(self.no_rows(totals_df))
