"""Command-line interface: ``python -m shelfcast <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS, QUICK, Settings
from shelfcast.dataset import (
    RetailData,
    csv_paths,
    with_csv_tables,
    with_default_lookups,
)
from shelfcast.models.cold_start import forecast_cold_pairs
from shelfcast.models.experiments import tune_settings
from shelfcast.models.uncertainty import store_demand_quantiles, store_sale_chances
from shelfcast.plans import end_to_end, release, upkeep, uploads
from shelfcast.plans.category_codes import update_category_codes
from shelfcast.plans.clean import store_clean_sales, with_clean_table
from shelfcast.plans.forecast_review import score_forecast_file
from shelfcast.plans.request_grid import store_request_grid
from shelfcast.plans.validate import validate
from shelfcast.session import get_session
from shelfcast.sources import filesystem
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.streaming import monitors, tables
from shelfcast.streaming.feed import SalesFeed

# Each job takes the input tables and its output folder, and returns a DataFrame whose first rows are printed.
BATCH_JOBS = {
    "rescore": end_to_end.take_in_late_sales,
    "explain": end_to_end.explain_run,
    "release": release.train_and_release,
    "forecast": release.forecast_with_release,
    "validate": validate,
    "clean": store_clean_sales,
    "load-sales": uploads.load_uploaded_sales,
    "load-catalog": uploads.load_uploaded_items,
    "extend-codes": update_category_codes,
    "merge-late": upkeep.merge_feed,
    "close-month": upkeep.close_last_month,
    "request-grid": store_request_grid,
    "tune": tune_settings,
    "cold-start": forecast_cold_pairs,
    "sale-chances": store_sale_chances,
    "quantiles": store_demand_quantiles,
}

STREAMING_JOBS = {
    "clean-sales": tables.follow_clean_sales,
    "monthly-sales": tables.follow_monthly_sales,
    "weekly-demand": tables.follow_weekly_demand,
    "cap-alerts": monitors.follow_cap_alerts,
    "cold-requests": monitors.follow_cold_requests,
    "forecast-error": monitors.follow_standing_error,
    "lateness": monitors.follow_lateness,
}


def _load_settings(
    spark: SparkSession, options: argparse.Namespace, defaults: Settings = DEFAULTS
) -> Settings:
    settings = QUICK if options.quick else defaults
    for path in options.settings:
        settings = settings.updated(json.loads(filesystem.read_text(spark, path)))
    return settings


def _load_data(spark: SparkSession, options: argparse.Namespace) -> RetailData:
    if unknown_tables := dict(options.csv).keys() - SCHEMAS.keys():
        raise SystemExit(
            f"unknown tables {sorted(unknown_tables)}; choose from {', '.join(SCHEMAS)}"
        )
    paths = (csv_paths(spark, options.data) if options.data else {}) | dict(options.csv)
    data = with_csv_tables(
        RetailData(spark, options.data, _load_settings(spark, options)), paths
    )
    if options.clean:
        data = with_clean_table(data, options.clean)
    return with_default_lookups(data) if options.starter_lists else data


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    print(end_to_end.run(_load_data(spark, options), options.out, options.until).path)


def _run_batch_job(
    job: Callable[[RetailData, str], DataFrame],
    spark: SparkSession,
    options: argparse.Namespace,
) -> None:
    job(_load_data(spark, options), options.out).show(truncate=60)


def _run_scoring(spark: SparkSession, options: argparse.Namespace) -> None:
    data = _load_data(spark, options)
    month = data.calendar.number(options.month) if options.month else data.calendar.last
    score_forecast_file(data, options.file, month, options.out).show(truncate=60)


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    STREAMING_JOBS[options.job](
        SalesFeed(_load_data(spark, options), options.interval), options.out
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = resolve_name(f"shelfcast.{options.name}")
    settings_param = inspect.signature(query).parameters.get("settings")
    df = query(
        spark,
        options.data,
        *(
            [_load_settings(spark, options, settings_param.default)]
            if settings_param
            else []
        ),
    )
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than on a cluster",
    )
    session.add_argument(
        "--quick",
        action="store_true",
        help="fit a dozen small trees instead of the full models",
    )
    session.add_argument(
        "--settings",
        action="append",
        default=[],
        metavar="JSON",
        help="file of changed settings",
    )

    job = argparse.ArgumentParser(add_help=False, parents=[session])
    job.add_argument(
        "--data", help="folder with the inputs, each as <table>.csv or <table>.parquet"
    )
    job.add_argument(
        "--csv",
        action="append",
        default=[],
        nargs=2,
        metavar=("TABLE", "PATH"),
        help="one table's file",
    )
    job.add_argument(
        "--clean",
        metavar="FOLDER",
        help="read cleaned lines from this output of the clean command",
    )
    job.add_argument(
        "--starter-lists",
        action="store_true",
        help="use the built-in list for each missing one",
    )
    job.add_argument("--out", required=True, help="folder for the job's outputs")

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Monthly retail demand forecasting on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    command = commands.add_parser(
        "run",
        parents=[job],
        help="Prepare, train and forecast, reusing finished stages.",
    )
    command.add_argument(
        "--until",
        choices=end_to_end.STAGES,
        default="forecast",
        help="stop after this stage",
    )
    command.set_defaults(action=_run_pipeline)

    for name, job_func in BATCH_JOBS.items():
        command = commands.add_parser(
            name, parents=[job], help=job_func.__doc__.splitlines()[0].replace("``", "")
        )
        command.set_defaults(action=partial(_run_batch_job, job_func))

    command = commands.add_parser(
        "score", parents=[job], help="Score a forecast file against its month's sales."
    )
    command.add_argument(
        "file", help="the forecast, as a CSV file or a folder of parts"
    )
    command.add_argument(
        "--month",
        metavar="YYYY-MM",
        help="the month it was made for; by default the calendar's last",
    )
    command.set_defaults(action=_run_scoring)

    command = commands.add_parser(
        "follow", parents=[job], help="Keep a table current from the sales feed."
    )
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--interval", help="keep running with this trigger, such as '5 minutes'"
    )
    command.set_defaults(action=_run_streaming_job)

    command = commands.add_parser(
        "query", parents=[session], help="Show or save the result of one query."
    )
    command.add_argument(
        "name", help="its path in the package, such as reports.sales.top_items_per_shop"
    )
    command.add_argument(
        "--data", required=True, help="folder with the inputs as <table>.parquet"
    )
    command.add_argument("--out", help="new folder to write the result to, as Parquet")
    command.set_defaults(action=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options.action(get_session(options.local), options)
