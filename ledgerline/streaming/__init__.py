"""Structured Streaming jobs: silver sales, monthly totals, visits and alerts."""

from ledgerline.streaming.sales_stream import (
    monthly_totals,
    read_monthly_sales,
    read_sales_stream,
    run_monthly_sales,
    run_sales_to_silver,
)
from ledgerline.streaming.silent_customers import read_silences, run_silent_customers
from ledgerline.streaming.user_sessions import read_user_sessions, run_user_sessions

__all__ = [
    "monthly_totals",
    "read_monthly_sales",
    "read_sales_stream",
    "read_silences",
    "read_user_sessions",
    "run_monthly_sales",
    "run_sales_to_silver",
    "run_silent_customers",
    "run_user_sessions",
]
