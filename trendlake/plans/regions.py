"""Which regions listed each video on each day: a stored table that grows day by
day, and a daily mart per region built from it alone.

The table keeps, for every region, day and video, the listing with the highest
counters.  Merging files adds their listings to the days they belong to, so
earlier files are not read again and a repeated merge changes nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import engagement_rate, parse_counter, region_of_path
from trendlake.operators.documents import landed_items
from trendlake.operators.silver import as_timestamp
from trendlake.plans.lake import Lake
from trendlake.plans.medallion import read_mart
from trendlake.plans.record import LISTINGS, publish
from trendlake.schemas import LISTING_SCHEMA
from trendlake.sources.tables import path_exists, read_table, replace_partitions, write_new

REGION_MART = "gold_region_daily"
_KEYS = ["region", "_batch_date", "video_id"]


def best_listings(listings: DataFrame) -> DataFrame:
    """One row per region, day and video: the one with most views, then most
    likes, then the smallest channel id (null last)."""
    order = [F.col("view_count").desc(), F.col("like_count").desc(), F.col("channel_id").asc_nulls_last()]
    ranked = listings.withColumn("_rank", F.row_number().over(Window.partitionBy(*_KEYS).orderBy(*order)))
    return ranked.where("_rank = 1").select(*LISTING_SCHEMA.names)


def listings_of(landing: DataFrame) -> DataFrame:
    """The listings in landed files; items without a video id are left out."""
    items = landed_items(landing.withColumn("region", region_of_path("file_path")), keep=("region", "batch_date"))
    listings = items.where("item.id IS NOT NULL").select(
        "region", F.col("batch_date").alias("_batch_date"), F.col("item.id").alias("video_id"),
        F.col("item.snippet.channelId").alias("channel_id"),
        parse_counter("item.statistics.viewCount").alias("view_count"),
        parse_counter("item.statistics.likeCount").alias("like_count"))
    return best_listings(listings.withColumn("engagement_rate", engagement_rate("like_count", "view_count")))


def merge_listings(spark: SparkSession, lake: Lake, landing: DataFrame) -> None:
    """Add the listings of ``landing`` to the stored table.  Only the days that
    they belong to are read and written."""
    new = listings_of(landing)
    if not path_exists(spark, lake.listings):
        write_new(new, lake.listings, ("_batch_date",))
    else:
        days = [r[0] for r in landing.select("batch_date").distinct().collect()]  # one per calendar day
        stored = read_table(spark, lake.listings, LISTING_SCHEMA).where(F.col("_batch_date").isin(days))
        replace_partitions(best_listings(stored.unionByName(new)), lake.listings, ("_batch_date",))
    publish(spark, lake, LISTINGS, lake.listings, None, ("_batch_date",))


def region_daily_mart(listings: DataFrame, now) -> DataFrame:
    """Per region and day: videos, distinct channels, views, the mean engagement
    rate and how many videos no other region lists that day."""
    day = ["region", "_batch_date"]
    lone = listings.groupBy("_batch_date", "video_id").agg(F.count("*").alias("regions"), F.min("region").alias("region"))
    only_here = lone.where("regions = 1").groupBy(*day).agg(F.count("*").alias("only_here"))
    mart = listings.groupBy(*day).agg(
        F.count("*").alias("videos_processed"), F.count_distinct("channel_id").alias("unique_channels"),
        F.sum("view_count").alias("total_views"), F.avg("engagement_rate").alias("avg_engagement_rate"))
    return mart.join(only_here, day, "left").fillna(0, "only_here").withColumn("_gold_updated_at", as_timestamp(now))


def build_region_mart(spark: SparkSession, lake: Lake, now) -> DataFrame:
    """Rebuild the mart in full from the stored table and make it the current
    version; returns the stored rows."""
    path = lake.gold(REGION_MART, uuid.uuid4().hex[:12])
    write_new(region_daily_mart(read_table(spark, lake.listings, LISTING_SCHEMA), now), path)
    publish(spark, lake, REGION_MART, path, now)
    return read_mart(spark, lake, REGION_MART)
