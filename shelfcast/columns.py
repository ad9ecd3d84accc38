"""Column names shared across modules."""

from shelfcast.config import Calendar

PAIR_KEYS = ["shop_id", "item_id"]
# PAIR_KEYS reordered for window partitioning. Spark sorts fastest when the first key has high cardinality.
ITEM_SHOP_KEYS = ["item_id", "shop_id"]
PAIR_MONTH_KEYS = ["month_num", *PAIR_KEYS]
ITEM_CODE_COLUMNS = ["item_category_common", "item_category_code"]
CODE_COLUMNS = [*ITEM_CODE_COLUMNS, "city_code"]

# Sentinel for a missing category or city in reports, where null would be mistaken for a subtotal.
UNKNOWN = -1


def units_column(calendar: Calendar, month: int) -> str:
    """Return the name of a month's quantity column in the wide history table, e.g. ``cnt_2013_01``."""
    return f"cnt_{calendar.first_day(month):%Y_%m}"


def price_column(calendar: Calendar, month: int) -> str:
    """Return the name of a month's log price column in the wide history table, e.g. ``price_2013_01``."""
    return f"price_{calendar.first_day(month):%Y_%m}"


def prediction_column(window: int) -> str:
    return f"pred_{window}"
