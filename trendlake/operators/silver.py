"""Typing, cleaning and de-duplicating video items into snapshot rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import (
    engagement_rate, parse_counter, parse_utc, trim_spaces, with_date_parts,
)
from trendlake.operators.documents import landed_items
from trendlake.schemas import SILVER_COLUMNS, SILVER_KEYS


def typed_items(items: DataFrame, now, day_col: str = "batch_date") -> DataFrame:
    """One typed snapshot row per item.

    ``items`` has an ``item`` struct (see ``ITEM_SCHEMA``) and a day column.
    Titles lose leading and trailing spaces only; counters that are not
    64-bit decimal integers become 0; a publication time not in the exact
    ``yyyy-MM-ddTHH:mm:ssZ`` layout becomes null with its date parts.
    """
    typed = items.select(
        F.col("item.id").alias("video_id"),
        parse_utc(F.col("item.snippet.publishedAt")).alias("published_at"),
        F.col("item.snippet.channelId").alias("channel_id"),
        trim_spaces(F.col("item.snippet.title")).alias("video_title"),
        trim_spaces(F.col("item.snippet.channelTitle")).alias("channel_title"),
        F.col("item.snippet.categoryId").alias("category_id"),
        parse_counter(F.col("item.statistics.viewCount")).alias("view_count"),
        parse_counter(F.col("item.statistics.likeCount")).alias("like_count"),
        parse_counter(F.col("item.statistics.commentCount")).alias("comment_count"),
        F.col("item.contentDetails.duration").alias("duration"),
        F.coalesce(F.col("item.contentDetails.definition"), F.lit("unknown")).alias("definition"),
        F.col(day_col).alias("_batch_date"),
    )
    typed = with_date_parts(typed, "published_at")
    return typed.withColumns({
        "engagement_rate": engagement_rate(F.col("like_count"), F.col("view_count")),
        "_silver_processed_at": as_timestamp(now),
        "_layer": F.lit("silver"),
    }).select(*SILVER_COLUMNS)


def as_timestamp(now):
    """A literal timestamp column from a datetime, an ISO string or a Column."""
    if isinstance(now, str):
        return F.to_timestamp(F.lit(now))
    if isinstance(now, _dt.datetime):
        return F.lit(now).cast("timestamp")
    return now


def keep_best(df: DataFrame, keys=tuple(SILVER_KEYS), order_by: str = "view_count") -> DataFrame:
    """One row per key: the one with the highest ``order_by``, returned whole.

    Rows with a null key part form their own group.  Ties are broken by a
    64-bit hash of the whole row, so the winner depends on row content, not
    on input order, and exact repeats (equal hashes) collapse.  The rank
    filter sits directly on the window, which lets Spark insert a partial
    per-partition limit (WindowGroupLimit) before the shuffle: a key with
    very many rows is cut down map-side.
    """
    keys = list(keys)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(), row_hash)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def to_silver(items: DataFrame, now, day_col: str = "batch_date") -> DataFrame:
    """Typed, cleaned and de-duplicated snapshot rows of a set of items."""
    return keep_best(typed_items(items, now, day_col))


def silver_transform(landing: DataFrame, now) -> DataFrame:
    """Landed documents to snapshot rows, one per video and batch date."""
    return to_silver(landed_items(landing, keep=("batch_date",)), now)
