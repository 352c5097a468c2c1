"""The pivot-anchored date windows of the feature table.

For a pivot date ``P`` the label window is ``[P - 7*label_weeks, P)`` and the history window
``[P - 7*(label_weeks + history_weeks), P - 7*label_weeks)``.  Both are half open, a week is
seven days, and the history is anchored to the pivot rather than to each impression, so every
label day of one pivot sees the same history.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass


def parse_date(value: str | dt.date) -> dt.date:
    """An ISO ``YYYY-MM-DD`` date; rejects anything else before any data is read."""
    if isinstance(value, dt.datetime):
        raise TypeError(f"expected a date, got a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"malformed date {value!r}; expected YYYY-MM-DD")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"malformed date {value!r}; expected YYYY-MM-DD") from exc


@dataclass(frozen=True)
class FeatureWindows:
    pivot: dt.date
    label_weeks: int = 1
    history_weeks: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(self, "pivot", parse_date(self.pivot))
        if self.label_weeks < 1 or self.history_weeks < 1:
            raise ValueError("label_weeks and history_weeks must be at least 1")

    @property
    def label_days(self) -> int:
        return 7 * self.label_weeks

    @property
    def history_days(self) -> int:
        return 7 * self.history_weeks

    @property
    def lookback_days(self) -> int:
        return self.label_days + self.history_days

    @property
    def label_start(self) -> dt.date:
        return self.pivot - dt.timedelta(days=self.label_days)

    @property
    def history_start(self) -> dt.date:
        return self.pivot - dt.timedelta(days=self.lookback_days)

    @property
    def label_range(self) -> tuple[dt.date, dt.date]:
        """Half-open ``[start, end)`` of the label window."""
        return self.label_start, self.pivot

    @property
    def history_range(self) -> tuple[dt.date, dt.date]:
        """Half-open ``[start, end)`` of the history window."""
        return self.history_start, self.label_start

    @property
    def lookback_range(self) -> tuple[dt.date, dt.date]:
        return self.history_start, self.pivot


def date_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every day of the closed range ``[start, end]``."""
    first, last = parse_date(start), parse_date(end)
    if last < first:
        raise ValueError(f"empty date range {first} .. {last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
