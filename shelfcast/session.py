"""Spark session setup and default configuration for shelfcast jobs."""

from __future__ import annotations

from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# SQL options that the query plans rely on. They affect performance only, never results.
PLAN_DEFAULTS = {
    # Split skewed join partitions (a hot shop, item or pair) even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sales rows and pairs are nearly all distinct, so the small first-level aggregation hash map would only miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Most plans start with the same cleaning stages. A shared class name lets them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Options tuned for the default calendar and files of a few megabytes. Never applied to a caller-provided session.
OWN_SESSION_DEFAULTS = {
    # Whole-stage codegen makes a join or projection as wide as a feature table several times slower.
    # The pivot, with two keys and 68 months, is the widest step that still benefits from it.
    "spark.sql.codegen.maxFields": "70",
    # A sales row takes about four bytes in Parquet, so even a file of a few megabytes justifies several tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# Options that must be set at application startup, or that only the application's launcher should set.
APPLICATION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than running many of the queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applied_defaults: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()
_defaults_lock = Lock()


def apply_default_options(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply the ``defaults`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def replace_default_options(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Replace the options applied by the previous call with ``defaults``, preserving session overrides."""
    with _defaults_lock:
        managed_keys = {
            key
            for key, value in _applied_defaults.get(spark, {}).items()
            if spark.conf.get(key, None) == value
        }
        settable_keys = managed_keys | {
            key for key in defaults if spark.conf.get(key, None) is None
        }
        _applied_defaults[spark] = {
            key: value for key, value in defaults.items() if key in settable_keys
        }
        for key in managed_keys - defaults.keys():
            spark.conf.unset(key)
        for key, value in _applied_defaults[spark].items():
            spark.conf.set(key, value)


def get_session(
    local_cores: int | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the ``spark-submit`` session, or a local session if ``local_cores`` is set."""
    options = dict(APPLICATION_CONFIG)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
        }
    spark = (
        SparkSession.builder.appName("shelfcast")
        .config(map=options | (config or {}))
        .getOrCreate()
    )
    apply_default_options(spark, PLAN_DEFAULTS | OWN_SESSION_DEFAULTS)
    return spark
