"""Reusable Column expressions."""

from embudo.functions.columns import (
    day_of, month_diff, month_start_back, normalise_mail, parse_long_strict, recent_day, recent_since, recent_ts,
    strip_unicode, utc_instant,
)

__all__ = ["day_of", "month_diff", "month_start_back", "normalise_mail", "parse_long_strict", "recent_day",
           "recent_since", "recent_ts", "strip_unicode", "utc_instant"]
