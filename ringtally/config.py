"""Default dates for the built-in queries."""

from datetime import date

from ringtally.dates import DateWindow

REPORTING_WINDOW = DateWindow(date(2020, 1, 1), date(2022, 7, 4))

# As-of date used to select the current hierarchy.
REPORTING_DAY = date(2022, 9, 30)
