"""Seed data for the manual tables as of the 2015-11 forecast, for runs that provide only the five raw tables."""

SEED_DATA = {
    # Category groups and cities mapped to their canonical names. Leading and trailing whitespace is significant.
    "name_aliases": [
        ("category", "Чистые носители (штучные)", "Чистые носители"),
        ("category", "Чистые носители (шпиль)", "Чистые носители"),
        ("category", "PC ", "Аксессуары"),
        ("category", "Служебные", "Служебные "),
        ("city", "!якутск", "якутск"),
    ],
    # Old shop IDs mapped to their replacements.
    "shop_merges": [(0, 57), (1, 58), (40, 39)],
    # Shop-item pairs whose bulk sales would dominate the squared error.
    "excluded_pairs": [(12, 20949), (42, 20949), (31, 20949), (25, 20949), (9, 4201)],
    # Shop-item pairs with forecast quantities set by planners.
    "forecast_overrides": [(31, 20949, 430.0), (25, 20949, 450.0)],
}
