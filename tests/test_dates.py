"""Tests for parsing, splitting and building date windows."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringtally.dates import ONE_DAY, DateWindow, dates_to_windows

dates = st.dates(date(2019, 12, 1), date(2021, 3, 1))


def expand_to_days(windows):
    return [
        window.start + timedelta(n) for window in windows for n in range(len(window))
    ]


@pytest.mark.parametrize(
    "start, end",
    [
        (None, date(2020, 1, 1)),
        (date(2020, 1, 1), None),
        (date(2020, 1, 2), date(2020, 1, 1)),
    ],
)
def test_open_or_reversed_window_is_rejected(start, end):
    with pytest.raises(ValueError):
        DateWindow(start, end)


def test_parses_iso_and_month_first_formats():
    assert DateWindow.parse("5/24/2020..07/01/2022") == DateWindow.parse(
        "2020-05-24..2022-07-01"
    )
    assert DateWindow.parse("2020-02-29") == DateWindow(
        date(2020, 2, 29), date(2020, 2, 29)
    )


def test_split_aligns_to_calendar_quarters():
    assert [
        str(chunk) for chunk in DateWindow.parse("2019-12-31..2020-04-01").split(3)
    ] == [
        "2019-12-31..2019-12-31",
        "2020-01-01..2020-03-31",
        "2020-04-01..2020-04-01",
    ]


@given(dates, dates, st.integers(1, 12))
def test_split_covers_each_day_once(date_a, date_b, months):
    window = DateWindow(*sorted([date_a, date_b]))
    assert expand_to_days(window.split(months)) == expand_to_days([window])


@given(st.lists(st.dates(date(2020, 2, 20), date(2020, 3, 10))))
def test_windows_cover_exactly_the_input_dates_and_are_not_adjacent(days):
    windows = dates_to_windows(days)
    assert expand_to_days(windows) == sorted(set(days))
    assert all(
        later.start - earlier.end > ONE_DAY
        for earlier, later in zip(windows, windows[1:])
    )
