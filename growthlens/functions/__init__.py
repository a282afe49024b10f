"""Reusable column expressions."""

from growthlens.functions.columns import (
    Z95, chi_square_1df_pvalue, date_lit, days_between, hours_between, micros_between,
    minutes_between, normal_interval, overlay_year_2000, round_half_up, safe_ratio, ts_lit,
    week_start,
)

__all__ = [
    "Z95", "chi_square_1df_pvalue", "date_lit", "days_between", "hours_between",
    "micros_between", "minutes_between", "normal_interval", "overlay_year_2000",
    "round_half_up", "safe_ratio", "ts_lit", "week_start",
]
