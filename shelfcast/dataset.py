"""The input tables of one retail chain and the frames that most jobs derive from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.execution import run_concurrently, create_local_frame, union_all
from shelfcast.functions.dates import in_months
from shelfcast.operators import cleaning, dimensions
from shelfcast.operators.history import (
    aggregate_monthly_sales,
    pivot_history,
    tune_partitioning,
)
from shelfcast.operators.shop_merges import (
    resolve_shop_ids,
    merge_overrides,
    replace_shop_ids,
)
from shelfcast.session import PLAN_DEFAULTS, apply_default_options
from shelfcast.sources import filesystem
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.schemas import MANUAL_TABLES, RAW_INPUTS, SCHEMAS, check_schema
from shelfcast.sources.starter_lists import SEED_DATA


def derived(plan: Callable[[RetailData], DataFrame]) -> cached_property:
    """A frame that is planned from the input tables, unless one was given under its name."""

    @wraps(plan)
    def given_or_planned(data: RetailData) -> DataFrame:
        return data.given[plan.__name__] if plan.__name__ in data.given else plan(data)

    return cached_property(given_or_planned)


@dataclass(frozen=True)
class RetailData:
    """Tables stored as ``<folder>/<name>.parquet``. Everything here is a lazy plan.

    Frames ``given`` by name take the place of an input table or of a derived one, such as saved codes.
    Tuning options that the session leaves unset are given the ``PLAN_DEFAULTS``, and task sizes that suit the log.
    """

    spark: SparkSession
    folder: str | None = None
    settings: Settings = DEFAULTS
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    csv_sources: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_default_options(self.spark, PLAN_DEFAULTS)

    def path(self, name: str) -> str:
        """Where the folder keeps a table."""
        if self.folder is None:
            raise LookupError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"

    def stored_at(self, name: str) -> str | None:
        """The file or folder that an input table is read from; none if it was given as a frame or is absent."""
        if name in self.given:
            return self.csv_sources.get(name)
        return (
            self.path(name)
            if self.folder and filesystem.exists(self.spark, self.path(name))
            else None
        )

    def table(self, name: str) -> DataFrame:
        """An input table as the jobs see it. With ``merge_shops``, every table of pairs has the shops' final ids."""
        rows = self.raw(name)
        if name == "daily_sales" and not rows.isStreaming:
            tune_partitioning(rows)
        if self.settings.merge_shops and name == "forecast_overrides":
            return merge_overrides(rows, self.final_ids)
        return (
            self.under_final_ids(rows)
            if set(PAIR_KEYS) <= set(SCHEMAS[name].names)
            else rows
        )

    def under_final_ids(self, rows: DataFrame) -> DataFrame:
        return (
            replace_shop_ids(rows, self.final_ids)
            if self.settings.merge_shops
            else rows
        )

    @cached_property
    def final_ids(self) -> DataFrame:
        return resolve_shop_ids(self.raw("shop_merges"))

    def raw(self, name: str) -> DataFrame:
        """An input table as it came, in its declared schema. A hand-kept list that does not exist is empty."""
        if name in self.given:
            return self.given[name]
        if name in MANUAL_TABLES and not self.stored_at(name):
            return create_local_frame(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def with_tables(self, **tables: DataFrame) -> RetailData:
        """The same data with some tables swapped."""
        sources = {
            name: path for name, path in self.csv_sources.items() if name not in tables
        }
        return replace(self, given={**self.given, **tables}, csv_sources=sources)

    @property
    def calendar(self) -> Calendar:
        return self.settings.calendar

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("forecast_requests")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("item_catalog")

    @cached_property
    def excluded(self) -> DataFrame:
        return self.table("excluded_pairs")

    @cached_property
    def overrides(self) -> DataFrame:
        return self.table("forecast_overrides")

    @derived
    def accepted(self) -> DataFrame:
        """Valid sales lines before copies are removed: enough to tell whether and when something sold."""
        return cleaning.filter_valid_sales(self.table("daily_sales"), self.settings)

    @derived
    def clean(self) -> DataFrame:
        """The cleaned sales lines."""
        return cleaning.deduplicate_and_clip_returns(self.accepted)

    def recent(self, n_months: int) -> DataFrame:
        """The cleaned lines of the calendar's last ``n_months`` months."""
        return self.clean.filter(in_months(self.calendar.trailing(n_months)))

    @derived
    def pairs(self) -> DataFrame:
        """The pairs that have history, which takes just one cleaned line, even a return."""
        return self.accepted.select(PAIR_KEYS).distinct()

    @derived
    def monthly(self) -> DataFrame:
        """Units and prices per month and pair."""
        return aggregate_monthly_sales(self.clean)

    @derived
    def history(self) -> DataFrame:
        """One row per pair, with a quantity and a log price column per month."""
        return self.recent_history(self.calendar.n_months)

    def recent_monthly(self, n_months: int) -> DataFrame:
        """The monthly rows of the last ``n_months`` months, and one empty row in the first month of each older pair.

        That is all a short window needs of the earlier lines, and it spares them the removal of copies.
        """
        if n_months >= self.calendar.n_months:
            return self.monthly
        is_recent = in_months(self.calendar.trailing(n_months))
        beginnings = (
            self.accepted.filter(~is_recent)
            .groupBy(PAIR_KEYS)
            .agg(F.min("month_num").alias("month_num"))
        )
        return union_all([self.monthly.filter(is_recent), beginnings])

    def recent_history(self, n_months: int, *more: Column) -> DataFrame:
        """Every pair of :attr:`history` with only the last ``n_months`` months, and any ``more`` aggregates."""
        return pivot_history(
            self.recent_monthly(n_months),
            self.calendar,
            self.calendar.months[-n_months:],
            *more,
        )

    @derived
    def item_codes(self) -> DataFrame:
        return dimensions.item_codes(
            self.items, self.table("item_categories"), self.table("name_aliases")
        )

    @derived
    def shop_codes(self) -> DataFrame:
        return dimensions.shop_codes(self.table("shops"), self.table("name_aliases"))

    def with_codes(self, frame: DataFrame) -> DataFrame:
        """Append the category and city codes of each row's item and shop."""
        return dimensions.attach_codes(frame, self.item_codes, self.shop_codes)


def open_data(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> RetailData:
    """The Parquet tables in ``folder``."""
    return RetailData(spark, str(folder).rstrip("/"), settings)


def check_schemas(data: RetailData) -> None:
    """Raise ``SchemaError`` if an input lacks a declared column or holds it in another type."""

    def check(name: str) -> None:
        table = (
            data.given[name]
            if name in data.given
            else data.spark.read.parquet(data.path(name))
        )
        check_schema(name, table.schema)

    run_concurrently(data.spark, [partial(check, name) for name in RAW_INPUTS])


def csv_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """The tables that ``folder`` holds as ``<name>.csv``, each a file or a folder of parts."""
    present = set(filesystem.list_folder(spark, folder))
    return {
        name: f"{folder}/{name}.csv"
        for name in (*RAW_INPUTS, *MANUAL_TABLES)
        if f"{name}.csv" in present
    }


def with_csv_tables(
    data: RetailData, paths: Mapping[str, str], split_files: bool = True
) -> RetailData:
    """``data`` with the named tables read from CSV.

    With ``split_files`` the sales and requests are divided among tasks by line, which suits a few huge
    files but rules out line breaks inside their fields. Names may always hold line breaks.
    """
    by_line = ("daily_sales", "forecast_requests") if split_files else ()
    reads = [
        partial(read_csv, data.spark, path, SCHEMAS[name], name not in by_line)
        for name, path in paths.items()
    ]
    tables = dict(zip(paths, run_concurrently(data.spark, reads), strict=True))
    return replace(
        data, given={**data.given, **tables}, csv_sources={**data.csv_sources, **paths}
    )


def with_default_lookups(data: RetailData) -> RetailData:
    """``data`` with the starter list in the place of each hand-kept list that it lacks."""
    lacking = [
        name
        for name in MANUAL_TABLES
        if name not in data.given and not data.stored_at(name)
    ]
    return data.with_tables(
        **{
            name: create_local_frame(data.spark, SEED_DATA[name], SCHEMAS[name])
            for name in lacking
        }
    )


def export_csv(
    data: RetailData, folder: str, names: Sequence[str] = RAW_INPUTS
) -> dict[str, str]:
    """Write tables as CSV folders and return their paths."""
    paths = {name: f"{folder}/{name}.csv" for name in names}
    run_concurrently(
        data.spark,
        [partial(write_csv, data.raw(name), path) for name, path in paths.items()],
    )
    return paths
