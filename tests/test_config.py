from __future__ import annotations

from datetime import date

import pytest

from shelfcast import DEFAULTS, QUICK, Boosting, Calendar, Settings


def test_calendar_counts_months_across_years():
    calendar = Calendar("2019-11", 4)
    assert [calendar.label(month) for month in calendar.months] == [
        "2019-11",
        "2019-12",
        "2020-01",
        "2020-02",
    ]
    assert calendar.end == date(2020, 3, 1)
    assert calendar.trailing(2) == range(2, 4)
    assert calendar.before(3).end == date(2020, 2, 1)
    assert calendar.label(-11) == "2018-12" and calendar.number("2018-12") == -11


@pytest.mark.parametrize(
    ("leaves", "depth"),
    [(2, 1), (16, 4), (24, 4), (31, 5), (50, 5), (100, 6), (127, 7)],
)
def test_max_depth_is_derived_from_max_leaves(leaves, depth):
    assert Boosting(max_leaves=leaves).max_depth == depth


def test_settings_round_trip_through_dict():
    settings = Settings(
        Calendar("2020-03", 9),
        boosting=QUICK.boosting,
        windows=(9, 3),
        optional_features=("newness",),
    )
    assert DEFAULTS.updated(settings.to_dict()) == settings


def test_partial_update_preserves_other_settings():
    updated = QUICK.updated({"boosting": {"seed": 5}, "cap": 30})
    assert (updated.boosting.seed, updated.boosting.max_rounds, updated.cap) == (
        5,
        QUICK.boosting.max_rounds,
        30,
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"windows": []},
        {"windows": [6, 6]},
        {"windows": [1]},
        {"optional_features": ["weather"]},
        {"calendar": {"start": "2013-13"}},
        {"calendar": {"n_months": 0}},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        DEFAULTS.updated(changes)
