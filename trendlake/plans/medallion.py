"""The daily medallion job: landed files -> bronze -> snapshot table -> marts.

Every stage is a Spark job that shares data with the next only through
storage, so a failed stage stops the run and a rerun of the same day is
safe: bronze gains another copy of the day, the snapshot table absorbs it
(upsert by key) and the marts are rebuilt from the whole table.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators import marts
from trendlake.operators.documents import items_from_json
from trendlake.operators.quality import CheckFailed
from trendlake.operators.silver import as_timestamp, to_silver
from trendlake.plans.lake import Lake
from trendlake.plans.record import SILVER, publish, silver_version
from trendlake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_KEYS, SILVER_SCHEMA
from trendlake.sources.landing import scan_days
from trendlake.sources.tables import (
    append, overwrite, path_exists, read_days, read_table, rebalanced, register, replace_partitions, write_new,
)

SILVER_PARTITIONS = ("published_year", "published_month")
BRONZE_PARTITIONS = ("_batch_date",)


class EmptyBatch(CheckFailed):
    """A landed day contributed no bronze rows."""


# Bronze

def bronze_rows(documents: DataFrame, now, source: str) -> DataFrame:
    """Scanned documents plus lineage columns: ingest time, the landed day
    folder as ``_batch_date`` (also for files that landed late), source
    system and layer."""
    return documents.drop("file_path").withColumnRenamed("batch_date", "_batch_date").withColumns({
        "_ingested_at": as_timestamp(now), "_source_system": F.lit(source), "_layer": F.lit("bronze")})


def ingest_bronze(spark: SparkSession, lake: Lake, days, now, source: str, replace: bool = False) -> dict:
    """Append landed days to bronze (one job for all given days, partitioned
    by day); returns rows appended per day.

    Fails before writing when a day folder is missing, and after writing
    when a day contributed no rows (each incoming batch is checked, not the
    table's history).  With ``replace`` the days' partitions are replaced
    instead of appended to, which is how a partly written day is redone."""
    days = [days] if isinstance(days, str) else sorted(days)
    rows = bronze_rows(scan_days(spark, lake.landing, days), now, source)
    obs = Observation(f"bronze_{uuid.uuid4().hex[:8]}")
    # The set of days seen is bounded by the days requested.
    per_day = rows.observe(obs, F.collect_set("_batch_date").alias("days"), F.count(F.lit(1)).alias("rows"))
    if replace:
        replace_partitions(per_day, lake.bronze, BRONZE_PARTITIONS)
    else:
        append(per_day, lake.bronze, BRONZE_PARTITIONS)
    register(spark, lake.db, "bronze_raw", lake.bronze, BRONZE_SCHEMA, BRONZE_PARTITIONS,
             lake.catalog_location)
    got = obs.get
    seen = set(got["days"] or [])
    empty = [d for d in days if d not in seen]
    if empty:
        raise EmptyBatch(f"landed days without bronze rows: {empty}")
    return {"rows": int(got["rows"]), "days": days}


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """The bronze table with its declared columns; those that an append
    lacked read as null (``_batch_date`` stays a string)."""
    return read_table(spark, lake.bronze, BRONZE_SCHEMA)


# Silver

def silver_from_bronze(bronze: DataFrame, now) -> DataFrame:
    """Snapshot rows of bronze documents (items re-read against the declared
    item schema), one per video and day."""
    return to_silver(items_from_json(bronze, keep=("_batch_date",)), now, day_col="_batch_date")


def split_null_ids(source: DataFrame):
    """``(rows with an id, rows without)``; the latter go to quarantine."""
    return source.where(F.col("video_id").isNotNull()), source.where(F.col("video_id").isNull())


def merge_rows(target: DataFrame, source: DataFrame, keys=tuple(SILVER_KEYS)) -> DataFrame:
    """Upsert: target rows whose key matches a source row are replaced by it
    (all columns, even with fewer views), unmatched source rows are inserted,
    nothing is deleted.  Target rows with a null key never match."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _check_source(source: DataFrame, keys=tuple(SILVER_KEYS)) -> list:
    """The days of the source (bounded by the calendar), if its rows can be merged."""
    bad = source.agg(F.count_if(F.col("video_id").isNull()).alias("nulls"),
                     (F.count(F.lit(1)) - F.count_distinct(*keys)).alias("dups"),
                     F.collect_set("_batch_date").alias("days")).first()
    if bad["nulls"]:
        raise CheckFailed(f"{bad['nulls']} source rows without video_id would be written")
    if bad["dups"]:
        raise CheckFailed(f"{bad['dups']} duplicate source keys")
    return bad["days"]


def upsert_table(spark: SparkSession, lake: Lake, source: DataFrame, quarantined: DataFrame | None = None) -> None:
    """Merge ``source`` into the stored snapshot table.

    The table is where the lake's record says, in the layout it has there.
    When it does not exist it is created, partitioned by publication year and
    month.  Otherwise only partitions the merge touches are rewritten, once:
    partitions of source rows and of the target rows they replace (a corrected
    publication date moves a row).  In these, only rows of the source's days are
    compared and shuffled; the others are copied as they are stored.  In a table
    laid out by day, folders of other days are not even listed.  Single writer;
    not atomic across partitions."""
    if quarantined is not None:
        append(quarantined.select("_batch_date", *[c for c in quarantined.columns if c != "_batch_date"]),
               lake.quarantine)
    days = _check_source(source)
    path, partitions = silver_version(spark, lake)
    if not path_exists(spark, path):
        write_new(source.select(*SILVER_COLUMNS), path, partitions)
    else:
        src, same_day = source.select(*SILVER_COLUMNS), in_days(days)
        if partitions == ("_batch_date",):
            touched = {(day,) for day in days}
            here = read_days(spark, path, SILVER_SCHEMA, days)
        else:
            # The partitions a merge touches are few (bounded by the calendar), so
            # they are collected and used as plain filters: the day filter is
            # pushed into the Parquet scan and the partition filter prunes folders.
            target = read_table(spark, path, SILVER_SCHEMA)
            touched = {tuple(r) for r in src.select(*partitions).unionByName(target.where(same_day).join(
                src.select(*SILVER_KEYS), SILVER_KEYS, "left_semi").select(*partitions)).distinct().collect()}
            here = target.where(partition_filter(partitions, touched))
        replace_touched(spark, path, partitions, merge_rows(here.where(same_day), src), touched, here.where(~same_day))
    publish(spark, lake, SILVER, path, None, partitions)


def of_days(rows: DataFrame) -> Column:
    """A filter for the days that ``rows`` were observed on (bounded by the
    calendar)."""
    return in_days([r[0] for r in rows.select("_batch_date").distinct().collect()])


def in_days(days: list) -> Column:
    """A filter for observation days; true or false, never null."""
    listed = F.coalesce(F.col("_batch_date").isin([d for d in days if d is not None]), F.lit(False))
    return listed | F.col("_batch_date").isNull() if None in days else listed


def replace_touched(spark: SparkSession, path: str, partitions, rows: DataFrame, touched, unchanged: DataFrame) -> None:
    """Replace the partitions in ``touched`` by ``rows`` and the ``unchanged``
    rows stored in them.  The latter are in files per partition already and are
    not shuffled.

    A partition whose rows all moved elsewhere (corrected publication dates) gets
    none; its folder is overwritten with an empty file so it holds no rows
    either."""
    seen = Observation(f"merge_{uuid.uuid4().hex[:8]}")
    together = rebalanced(rows, partitions).unionByName(unchanged)
    replace_partitions(together.observe(seen, F.collect_set(F.struct(*[
        F.coalesce(F.col(p).cast("string"), F.lit("")) for p in partitions])).alias("partitions")), path, partitions, as_is=True)
    present = {tuple(r) for r in seen.get["partitions"] or []}
    for values in touched:
        if tuple("" if v is None else str(v) for v in values) not in present:
            empty = spark.createDataFrame([], T.StructType([f for f in SILVER_SCHEMA.fields if f.name not in partitions]))
            overwrite(empty, f"{path}/{_partition_dir(partitions, values)}")


def _partition_dir(partitions, values) -> str:
    """Folder of one partition as Spark names it."""
    return "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for name, v in zip(partitions, values))


def partition_filter(partitions, values) -> Column:
    """Rows whose partition is one of ``values`` (nulls match)."""
    cond = F.lit(False)
    for own in values:
        cond = cond | reduce(and_, [F.col(p).eqNullSafe(F.lit(v)) for p, v in zip(partitions, own)])
    return cond


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, silver_version(spark, lake).path, SILVER_SCHEMA)


def merge_landed(spark: SparkSession, lake: Lake, silver_source: DataFrame) -> None:
    """Quarantine null ids, then upsert the rest into the snapshot table.

    The source (one batch of typed rows) is read by the quarantine write, the
    key check, the touched-partition scan and the staged write; it is kept
    in executor memory (spilling to disk) for the merge and recomputed from
    its lineage if an executor is lost."""
    source = silver_source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, nulls = split_null_ids(source)
        upsert_table(spark, lake, good, nulls)
    finally:
        source.unpersist()


# Gold

def build_gold(spark: SparkSession, lake: Lake, silver: DataFrame, now) -> DataFrame:
    """Rebuild the four marts from the whole snapshot table, read once.

    Each mart is written to a fresh version folder and the catalog table is
    then re-pointed to it, so readers switch from the old mart to the new
    one in one step.  Returns ``(mart, rows, total_views)`` per mart, taken
    from observations of the writes themselves (no second pass)."""
    version = f"{uuid.uuid4().hex[:12]}"
    results = []
    # One scan of the snapshot table feeds all four marts; the grouped rows
    # (one per group, spilling to disk if needed) are kept while the four
    # marts are written, and recomputed from lineage if an executor is lost.
    groups = marts.mart_groups(silver).persist(StorageLevel.MEMORY_AND_DISK)
    built = marts.marts_from_groups(groups, now)
    for name in marts.MART_NAMES:
        mart = built[name]
        obs = Observation(f"{name}_{version}")
        path = lake.gold(name, version)
        write_new(mart.observe(obs, F.count(F.lit(1)).alias("rows"),
                               F.coalesce(F.sum("total_views"), F.lit(0)).alias("total_views")), path)
        publish(spark, lake, name, path, now)
        got = obs.get
        results.append((name, int(got["rows"]), int(got["total_views"])))
    groups.unpersist()
    return spark.createDataFrame(results, "mart string, rows bigint, total_views bigint")


def build_mart(spark: SparkSession, lake: Lake, name: str, silver: DataFrame, now) -> DataFrame:
    """Rebuild one mart in full and make it the current version; returns the
    stored rows."""
    path = lake.gold(name, uuid.uuid4().hex[:12])
    write_new(marts.MART_BUILDERS[name](silver, now), path)
    publish(spark, lake, name, path, now)
    return read_mart(spark, lake, name)


def read_mart(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return spark.table(f"`{lake.db}`.`{name}`")


def landed_days(landing: DataFrame) -> list[str]:
    """Distinct landed batch dates in ascending order (one per calendar day)."""
    return [r[0] for r in landing.select("batch_date").distinct().orderBy("batch_date").collect()]

