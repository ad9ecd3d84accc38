"""Item launch curves and life-cycle clustering. An item's launch is its first month with a sale in any shop.

Items that already sold in the calendar's first month are excluded, since their true launch month is unknown.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, posexplode, size

from shelfcast.config import DEFAULTS, Calendar, Settings
from shelfcast.dataset import open_data
from shelfcast.execution import materialize, new_scratch_path
from shelfcast.functions.dates import month_label
from shelfcast.models.inputs import assemble, fitting_rows
from shelfcast.operators.dimensions import attach_category
from shelfcast.operators.history import filter_positive_sales, build_unit_series
from shelfcast.sources.stored import StoredTable

N_CLUSTERS = 5
SHARE_COLUMNS = [f"share_{age}" for age in range(12)]


def find_item_launches(clean_sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each launched item's ``first_month`` and chain-wide ``units`` by age, to the end of the calendar."""
    series = build_unit_series(
        filter_positive_sales(clean_sales), ["item_id"], calendar.months
    ).filter("first_month > 0")
    return series.withColumn(
        "units", F.slice("units", col("first_month") + 1, calendar.n_months)
    )


def build_first_year_profiles(launches: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute total first-year units and each month's share for items with a full year of history."""
    monthly_units = [col("units")[age] for age in range(len(SHARE_COLUMNS))]
    first_year_units = sum(monthly_units)
    return launches.filter(size("units") >= len(SHARE_COLUMNS)).select(
        "item_id",
        month_label(calendar, "first_month").alias("launch_month"),
        first_year_units.alias("first_year_units"),
        *[
            (units / first_year_units).alias(name)
            for name, units in zip(SHARE_COLUMNS, monthly_units, strict=True)
        ],
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int, out_dir: str) -> DataFrame:
    """Run k-means on materialized profiles, write the centroids and return each item's squared distance to its centroid."""
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        with fitting_rows(profiles, ["item_id"], is_stored=True) as rows:
            model = KMeans(
                k=n_clusters, predictionCol="cluster_id", maxIter=50, tol=1e-3, seed=1
            ).fit(assemble(rows, SHARE_COLUMNS))
        clustered = model.transform(assemble(profiles, SHARE_COLUMNS))

    centroids = StoredTable(profiles.sparkSession, out_dir)
    mean_shares = [avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS]
    centroids.replace(
        clustered.groupBy("cluster_id").agg(count("*").alias("n_items"), *mean_shares)
    )
    distance_sql = " + ".join(f"pow({name} - mean_{name}, 2)" for name in SHARE_COLUMNS)
    return clustered.join(centroids.read(), "cluster_id").selectExpr(
        "item_id",
        "launch_month",
        "first_year_units",
        "cluster_id",
        f"{distance_sql} AS distance",
    )


def item_launch_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the item count, selling item count and mean units per category and age in months."""
    data = open_data(spark, data_dir, settings)
    launches = attach_category(
        find_item_launches(data.clean, data.calendar), data.items, "inner"
    )
    units_by_age = launches.select(
        "item_category_id", posexplode("units").alias("age_months", "units")
    )
    return units_by_age.groupBy("item_category_id", "age_months").agg(
        count("*").alias("n_items"),
        count_if(col("units") > 0).alias("n_selling"),
        avg("units").alias("mean_units"),
    )


def cluster_item_life_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster items by the shape of their first-year sales curve."""
    data = open_data(spark, data_dir, settings)
    profiles = materialize(
        build_first_year_profiles(
            find_item_launches(data.clean, data.calendar), data.calendar
        )
    )
    return cluster_profiles(
        profiles, N_CLUSTERS, new_scratch_path(spark, "life-cycle-profiles")
    )
