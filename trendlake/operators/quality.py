"""Data-quality checks.  Each check returns a report row first and raises
only when asked, so a scheduler can both store the report and stop the run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A data-quality check did not pass."""


def not_null_report(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: rows whose ``column`` is null, all rows, and whether none is."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failing_rows"),
                  F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(name).alias("check_name"), "failing_rows", "total_rows",
        (F.col("failing_rows") == 0).alias("passed"))


def not_empty_report(df: DataFrame, name: str) -> DataFrame:
    """One row: the row count and whether it is positive."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("check_name"), "rows", (F.col("rows") > 0).alias("passed"))


def enforce(report: DataFrame) -> DataFrame:
    """Evaluate a (small) check report and raise when any row did not pass."""
    rows = report.collect()
    bad = [r for r in rows if not r["passed"]]
    if bad:
        raise CheckFailed(f"data-quality check failed: {bad}")
    return report
