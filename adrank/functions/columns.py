"""Built-in column expressions for dates, event types and click-through rate.

All of them compile to JVM expressions inside whole-stage code generation;
none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_value(value: dt.date | dt.datetime | str) -> dt.date:
    """A calendar day from a date, a timestamp (time of day dropped) or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def window_bounds(as_of, lookback_days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the inclusive window ``as_of - lookback_days .. as_of``."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    end = date_value(as_of)
    return end - dt.timedelta(days=lookback_days), end


def is_type(column: str | Column, value: str) -> Column:
    """Exact, case- and blank-sensitive equality with an event type; null is false."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col == F.lit(value), F.lit(False))


def count_type(column: str | Column, value: str) -> Column:
    """Number of rows whose type is exactly ``value``, as a bigint."""
    return F.count_if(is_type(column, value))


def click_through_rate(clicks: str | Column, impressions: str | Column) -> Column:
    """Clicks over impressions, unrounded; null when there are no impressions."""
    c = F.col(clicks) if isinstance(clicks, str) else clicks
    i = F.col(impressions) if isinstance(impressions, str) else impressions
    return F.try_divide(c.cast("double"), i.cast("double"))


def format_day(column: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_format(col, "yyyy-MM-dd")
