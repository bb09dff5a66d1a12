"""The snapshot table as a star schema for BI tools: a fact table with one row
per video and day, and dimensions for videos, channels, categories and dates.

BI tools join by equality, which null never meets.  So facts carry keys of
their own: ``id:`` and the id, or ``unknown`` where the id is missing, for which
each dimension has a row."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.silver import keep_best
from trendlake.plans.lake import Lake
from trendlake.plans.record import Version, publish_together
from trendlake.sources.tables import write_new

FACTS = "fact_video_day"
#: Each dimension with the key that facts and dimension share.
DIMENSIONS = {"dim_video": "video_key", "dim_channel": "channel_key", "dim_category": "category_key", "dim_date": "date_key"}
_UNKNOWN = "unknown"


class MissingDimensionRows(ValueError):
    """Facts would have no row, or several, in a dimension."""


def member_key(member: Column) -> Column:
    return F.coalesce(F.concat(F.lit("id:"), member), F.lit(_UNKNOWN))


def video_day_facts(snapshots: DataFrame) -> DataFrame:
    """The best row of each video and day: its keys and counters."""
    return keep_best(snapshots).select(
        member_key(F.col("video_id")).alias("video_key"), member_key(F.col("channel_id")).alias("channel_key"),
        member_key(F.col("category_id")).alias("category_key"), F.col("_batch_date").alias("date_key"),
        "view_count", "like_count", "comment_count", "engagement_rate")


def members(snapshots: DataFrame, key: str, column: str, described_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per id in ``column``, described as on its latest day (by its row
    with most views), and one for facts without an id."""
    latest = F.max_by(F.struct(F.lit(1).alias("_"), *described_by), F.struct("_batch_date", "view_count", *described_by))
    known = snapshots.where(F.col(column).isNotNull()).groupBy(column).agg(latest.alias("latest")).select(
        member_key(F.col(column)).alias(key), column, *[F.col(f"latest.{c}").alias(c) for c in described_by])
    unknown = snapshots.sparkSession.range(1).select(F.lit(_UNKNOWN).alias(key))
    return known.unionByName(unknown, allowMissingColumns=True)


def calendar(snapshots: DataFrame) -> DataFrame:
    """Every day from the first to the last observation day."""
    ends = snapshots.agg(F.to_date(F.min("_batch_date")).alias("first"), F.to_date(F.max("_batch_date")).alias("last"))
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.select(F.date_format("day", "yyyy-MM-dd").alias("date_key"), "day", F.year("day").alias("year"),
                       F.month("day").alias("month"), F.date_trunc("week", "day").cast("date").alias("week_start"),
                       F.date_format("day", "EEEE").alias("weekday"))


def star_tables(snapshots: DataFrame) -> dict[str, DataFrame]:
    return {
        FACTS: video_day_facts(snapshots),
        "dim_video": members(snapshots, "video_key", "video_id", ("video_title", "published_at", "duration", "definition")),
        "dim_channel": members(snapshots, "channel_key", "channel_id", ("channel_title",)),
        "dim_category": members(snapshots, "category_key", "category_id"),
        "dim_date": calendar(snapshots),
    }


def reached_facts(facts: DataFrame, dimension: DataFrame, key: str) -> tuple[int, int, int]:
    """Rows of a dimension, the facts that join to them, and those facts' views.
    Facts are summed up by key before they meet the dimension."""
    by_key = facts.groupBy(key).agg(F.count("*").alias("facts"), F.sum("view_count").alias("views"))
    return tuple(dimension.select(key).join(by_key, key, "left").agg(
        F.count("*"), F.coalesce(F.sum("facts"), F.lit(0)), F.coalesce(F.sum("views"), F.lit(0))).first())


def publish_star(spark: SparkSession, lake: Lake, snapshots: DataFrame, now=None) -> DataFrame:
    """Write all five tables anew, check that each fact has exactly one row in
    every dimension, and only then make them the current versions together.

    Returns table_name, rows, and total_views: the views of all facts that have
    a row in that table."""
    version = uuid.uuid4().hex[:12]
    paths = {name: lake.gold(name, version) for name in (FACTS, *DIMENSIONS)}
    for name, table in star_tables(snapshots).items():
        write_new(table, paths[name])
    facts = spark.read.parquet(paths[FACTS])
    count, views = facts.agg(F.count("*"), F.coalesce(F.sum("view_count"), F.lit(0))).first()
    report = [(FACTS, count, views)]
    for name, key in DIMENSIONS.items():
        dimension = spark.read.parquet(paths[name])
        rows, reached, reached_views = reached_facts(facts, dimension, key)
        lost = facts.select(key).distinct().join(dimension, key, "left_anti").count()
        if lost or reached != count:
            raise MissingDimensionRows(f"{name}: {count} facts meet {reached} rows, {lost} keys meet none")
        report.append((name, rows, reached_views))
    publish_together(spark, lake, {name: Version(path, ()) for name, path in paths.items()}, now)
    return spark.createDataFrame(report, "table_name string, rows bigint, total_views bigint")
