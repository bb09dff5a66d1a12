"""Column expressions used across the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from trendlake.functions.columns import (
    engagement_rate, parse_counter, parse_utc, trim_spaces, with_date_parts, year_month,
    is_integer_text, region_of_path, seconds_between, first_line, strip_white, WHITE,
)

__all__ = [
    "engagement_rate", "parse_counter", "parse_utc", "trim_spaces", "with_date_parts", "year_month",
    "is_integer_text", "region_of_path", "seconds_between", "first_line",
    "strip_white", "WHITE",
]
