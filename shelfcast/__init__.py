"""Monthly retail demand forecasting on Apache Spark."""

from shelfcast.config import (
    DEFAULTS,
    QUICK,
    Boosting,
    Calendar,
    Limits,
    Settings,
    Split,
)
from shelfcast.dataset import RetailData, open_data

__all__ = [
    "DEFAULTS",
    "QUICK",
    "Boosting",
    "Calendar",
    "Limits",
    "RetailData",
    "Settings",
    "Split",
    "open_data",
]
