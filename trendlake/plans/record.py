"""The lake's lasting record of its tables' current versions.

A catalog can be as short-lived as a session, and a table moves to a new
folder whenever it is rebuilt or laid out anew.  So each publication is also
written to a small table under the lake's root: which folder a table is in and
how it is partitioned.  Reads and merges go by the latest entry, and a new
session finds all tables again with :func:`reopen`."""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.plans.lake import Lake
from trendlake.schemas import BRONZE_SCHEMA, LISTING_SCHEMA, SILVER_SCHEMA
from trendlake.sources.tables import append, path_exists, point_view, register

SILVER = "silver_videos"
LISTINGS = "region_listings"
# Tables whose partition columns need their declared types; others describe themselves.
_SCHEMAS = {SILVER: SILVER_SCHEMA, LISTINGS: LISTING_SCHEMA}
_ENTRY = "table_name string, path string, partition_by array<string>, published_at timestamp, entry bigint"


class Version(NamedTuple):
    path: str
    partition_by: tuple[str, ...]


def _entries(spark: SparkSession, lake: Lake) -> DataFrame:
    path = f"{lake.state}/versions"
    return spark.read.schema(_ENTRY).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _ENTRY)


def versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every publication, with the time the next one of its table superseded
    it (null for the current one)."""
    following = Window.partitionBy("table_name").orderBy("entry")
    return _entries(spark, lake).withColumn("superseded_at", F.lead("published_at").over(following))


def current(spark: SparkSession, lake: Lake) -> dict[str, Version]:
    """The current version of each recorded table.  The record has one short row
    per publication, so it is read without a shuffle."""
    entries = sorted(_entries(spark, lake).select("entry", "table_name", "path", "partition_by").collect())
    return {r.table_name: Version(r.path, tuple(r.partition_by)) for r in entries}


def silver_version(spark: SparkSession, lake: Lake) -> Version:
    """Where the snapshot table is; a lake without a record has it in its
    first folder, by publication month."""
    return current(spark, lake).get(SILVER, Version(lake.silver, ("published_year", "published_month")))


def publish(spark: SparkSession, lake: Lake, name: str, path: str, now=None, partition_by=()) -> None:
    """Make a completely written folder the current version of a table.
    Readers by name switch from the old version to the new in one step."""
    publish_together(spark, lake, {name: Version(path, tuple(partition_by))}, now)


def publish_together(spark: SparkSession, lake: Lake, tables: dict[str, Version], now=None) -> None:
    """Make completely written folders the current versions of several tables.

    Their entries are written as one file, so the record holds either all of
    the new versions or none.  The names in the catalog follow one by one; if
    that is interrupted, :func:`reopen` completes it."""
    known = current(spark, lake)
    changed = [(name, v.path, list(v.partition_by), now, time.time_ns()) for name, v in tables.items() if known.get(name) != v]
    if changed:
        entries = spark.createDataFrame(changed, _ENTRY).coalesce(1)
        append(entries.withColumn("published_at", F.coalesce("published_at", F.current_timestamp())), f"{lake.state}/versions")
    for name, version in tables.items():
        _show(spark, lake, name, version.path)


def _show(spark: SparkSession, lake: Lake, name: str, path: str) -> None:
    point_view(spark, lake.db, name, path, _SCHEMAS.get(name), lake.catalog_location)


def reopen(spark: SparkSession, lake: Lake) -> dict[str, Version]:
    """Make the lake's current tables readable by name in this session."""
    found = current(spark, lake)
    for name, version in found.items():
        _show(spark, lake, name, version.path)
    if path_exists(spark, lake.bronze):
        register(spark, lake.db, "bronze_raw", lake.bronze, BRONZE_SCHEMA, ("_batch_date",), lake.catalog_location)
    return found


def expired_versions(spark: SparkSession, lake: Lake, now, hours: int = 168) -> DataFrame:
    """Versions superseded more than ``hours`` ago: what a storage-side
    clean-up may delete.  The folders themselves are left alone."""
    limit = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return versions(spark, lake).filter(F.col("superseded_at") < limit)
