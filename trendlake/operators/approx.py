"""Sketch-based estimates for marts too large for exact answers.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
quantile sketch behind ``percentile_approx`` are mergeable aggregates: each
map task builds a fixed-size sketch and only sketches are shuffled, so memory
per group stays constant however large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_channels_daily(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct channels per observation day (about ``rsd``
    relative standard error; repeats do not change a sketch)."""
    return silver.groupBy("_batch_date").agg(
        F.approx_count_distinct("channel_id", rsd).cast("long").alias("unique_channels_est"))


def view_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile views per category, rows exact."""
    return silver.groupBy("category_id").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy).alias("q")).select(
        "category_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def heavy_channels(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of all rows with a channel id.

    Counting per channel is one hash aggregation whose map-side partial step
    keeps one counter per channel per task, which already bounds the
    shuffle; the counts are exact, well inside the allowed error.  The total
    is a one-row global aggregate, broadcast to the per-channel counts.
    """
    base = silver.where(F.col("channel_id").isNotNull()).select("channel_id")
    counts = base.groupBy("channel_id").agg(F.count("*").alias("rows_est"))
    total = base.agg(F.count("*").alias("n")).withColumn("_k", F.lit(0))
    out = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return (out.where(F.col("rows_est") >= F.lit(share) * F.col("n"))
            .select("channel_id", "rows_est", (F.col("rows_est") / F.col("n")).alias("share_est")))
