"""Reusable column expressions."""

from ledgerline.functions.columns import (
    as_date,
    full_name,
    hundredths,
    int_avg,
    int_div,
    join_key,
    month_diff,
    percent_text,
    ratio2,
    year_diff,
)

__all__ = [
    "as_date",
    "full_name",
    "hundredths",
    "int_avg",
    "int_div",
    "join_key",
    "month_diff",
    "percent_text",
    "ratio2",
    "year_diff",
]
