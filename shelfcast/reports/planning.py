"""Impact of the forecast's business rules: cold-start requests, manual overrides and pairs above the cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, size, sort_array, when

from shelfcast.columns import PAIR_KEYS
from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize
from shelfcast.functions.dates import in_months
from shelfcast.functions.numbers import total
from shelfcast.operators.cleaning import deduplicate_and_clip_returns
from shelfcast.operators.frames import flag_listed
from shelfcast.operators.history import attach_history, build_unit_series
from shelfcast.operators.skew import look_up

REVIEW_MONTHS = 6


def classify_cold_start_requests(
    requests: DataFrame, known_pairs: DataFrame
) -> DataFrame:
    """Return the requests with no match in the materialized ``known_pairs``, each with its cold-start reason."""
    shops = known_pairs.select("shop_id").distinct().withColumn("known_shop", lit(True))
    items = known_pairs.select("item_id").distinct().withColumn("known_item", lit(True))
    known_shop = col("known_shop")
    known_item = col("known_item")
    reason = (
        when(known_shop & known_item, "new_pair")
        .when(known_shop, "new_item")
        .when(known_item, "new_shop")
    )
    cold_starts = look_up(
        look_up(requests.join(known_pairs, PAIR_KEYS, "anti"), shops, ["shop_id"]),
        items,
        ["item_id"],
    )
    return cold_starts.select(
        "request_id", *PAIR_KEYS, reason.otherwise("new_shop_and_item").alias("reason")
    )


def audit_overrides(
    overrides: DataFrame,
    requests: DataFrame,
    valid_sales: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Return each override's status and its pair's recent sales. Only sales of overridden pairs are shuffled."""
    recent_sales = (
        deduplicate_and_clip_returns(look_up(valid_sales, overrides, PAIR_KEYS, "semi"))
        .groupBy(PAIR_KEYS)
        .agg(
            total("item_cnt_day", in_months(calendar.trailing(1))).alias(
                "last_month_units"
            ),
            (
                total("item_cnt_day", in_months(calendar.trailing(REVIEW_MONTHS)))
                / REVIEW_MONTHS
            ).alias("mean_units_6"),
        )
    )
    request_counts = (
        look_up(requests, overrides, PAIR_KEYS, "semi")
        .groupBy(PAIR_KEYS)
        .agg(count("*").alias("n_requests"))
    )
    metrics = ["n_requests", "last_month_units", "mean_units_6"]
    joined = (
        attach_history(overrides, recent_sales)
        .join(request_counts, PAIR_KEYS, "left")
        .fillna(0, metrics)
    )
    override_cnt = col("override_cnt")
    status = (
        when(col("n_requests") == 0, "not_requested")
        .when(col("is_cold"), "cold")
        .when(isnan(override_cnt) | (override_cnt < 0), "floored")
        .otherwise("applied")
    )
    final_cnt = when(status == "applied", override_cnt).when(
        status != "not_requested", 0.0
    )
    return joined.select(
        *PAIR_KEYS,
        "n_requests",
        status.alias("status"),
        final_cnt.alias("final_cnt"),
        *metrics[1:],
    )


def find_bulk_pairs(clean_sales: DataFrame, months: range, cap: float) -> DataFrame:
    """Find pairs that sold above the cap in at least half of ``months``, with their median and peak monthly units."""
    series = build_unit_series(
        clean_sales.filter(in_months(months)), PAIR_KEYS, months
    ).withColumn("units", sort_array("units"))
    units, n_months = col("units"), len(months)
    return series.filter(units[n_months // 2] > cap).select(
        *PAIR_KEYS,
        size(F.filter(units, lambda value: value > cap)).alias("months_above"),
        ((units[(n_months - 1) // 2] + units[n_months // 2]) / 2).alias("median_units"),
        units[n_months - 1].alias("peak_units"),
    )


def cold_start_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the requests forecast as 0 because they have no history, each with the reason."""
    data = open_data(spark, data_dir, settings)
    return classify_cold_start_requests(data.requests, materialize(data.pairs))


def override_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each manual override is applied and how it compares with recent sales."""
    data = open_data(spark, data_dir, settings)
    return audit_overrides(data.overrides, data.requests, data.accepted, data.calendar)


def bulk_pair_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report pairs that regularly sell above the cap, flagging those already excluded or overridden."""
    data = open_data(spark, data_dir, settings)
    bulk_pairs = find_bulk_pairs(
        data.clean, data.calendar.trailing(REVIEW_MONTHS), settings.cap
    )
    return flag_listed(
        flag_listed(bulk_pairs, data.excluded, "is_excluded"),
        data.overrides,
        "has_override",
    )
