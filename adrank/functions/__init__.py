"""Column expressions shared by the models and reports."""

from adrank.functions.columns import (
    click_through_rate,
    count_type,
    date_value,
    format_day,
    is_type,
    window_bounds,
)

__all__ = [
    "click_through_rate",
    "count_type",
    "date_value",
    "format_day",
    "is_type",
    "window_bounds",
]
