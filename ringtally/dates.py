"""Date windows used to build and overwrite ranges of the daily tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``.

    Missing or reversed bounds raise on construction, so a job fails before it writes anything.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("a window needs both a start and an end")
        if self.start > self.end:
            raise ValueError(
                f"window starts on {self.start}, after its end on {self.end}"
            )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> DateWindow:
        """Parse a window from ``START..END`` or a single date."""
        start, separator, end = text.partition("..")
        return cls(parse_date(start), parse_date(end if separator else start))

    def split(self, months: int) -> list[DateWindow]:
        """Split the window at calendar boundaries: 1 for months, 3 for quarters, 12 for years."""
        if months < 1:
            raise ValueError("a piece must span at least one month")
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        boundaries = [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month + 1, last_month + 1)
            if month % months == 0
        ]
        ends = [boundary - ONE_DAY for boundary in boundaries] + [self.end]
        return [
            DateWindow(start, end)
            for start, end in zip([self.start, *boundaries], ends)
        ]


ALL_TIME = DateWindow(date.min, date.max)


def merge_windows(windows: Iterable[DateWindow]) -> list[DateWindow]:
    """Merge overlapping and adjacent windows and return them in date order."""
    merged: list[DateWindow] = []
    for window in sorted(windows):
        if merged and window.start - merged[-1].end <= ONE_DAY:
            merged[-1] = DateWindow(merged[-1].start, max(merged[-1].end, window.end))
        else:
            merged.append(window)
    return merged


def dates_to_windows(days: Iterable[date]) -> list[DateWindow]:
    """Group dates into the fewest windows that cover exactly those dates."""
    return merge_windows(DateWindow(day, day) for day in days)


def parse_date(text: str) -> date:
    """Parse a date in ISO (``2020-05-24``) or month-first (``5/24/2020``) format."""
    if "/" in text:
        return datetime.strptime(text, "%m/%d/%Y").date()
    return date.fromisoformat(text)
