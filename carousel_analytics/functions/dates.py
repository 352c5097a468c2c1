"""Date expressions: half-open range tests and week starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_range(col: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start <= col < end``; NULL dates are in no range."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c < F.lit(end))


def week_start(col: str | Column) -> Column:
    """The Monday on or before the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")
