"""Storage reports over the lake's data-file inventory.

Retention is reported, never executed against the inventory's paths: a file
qualifies when a 168-hour retention would delete it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.silver import as_timestamp

RETENTION_HOURS = 168


def _cleaned_tables():
    """Tables that retention cleans: the snapshot table and the marts."""
    return (F.col("table_name") == "silver_videos") | F.col("table_name").startswith("gold_")


def retention(files: DataFrame, now, hours: int = RETENTION_HOURS) -> DataFrame:
    """Files of cleaned tables that a retention of ``hours`` would delete."""
    now_c = as_timestamp(now)
    cutoff = now_c - F.make_dt_interval(hours=F.lit(hours))
    since = F.when(F.col("tracked"), F.col("removed_at")).otherwise(F.col("added_at"))
    reason = (F.when(F.col("tracked") & F.col("removed_at").isNotNull() & (F.col("removed_at") < cutoff),
                     F.lit("removed"))
              .when(~F.col("tracked") & (F.col("added_at") < cutoff), F.lit("untracked")))
    age = F.floor((F.unix_micros(now_c) - F.unix_micros(since)) / F.lit(3_600_000_000)).cast("long")
    return (files.where(_cleaned_tables()).select("path", "store", "table_name", "size_bytes",
                                                  reason.alias("reason"), age.alias("age_hours"))
            .where(F.col("reason").isNotNull()))


def _live(now_c):
    return F.col("tracked") & (F.col("added_at") <= now_c) & (
        F.col("removed_at").isNull() | (F.col("removed_at") > now_c))


def by_table(files: DataFrame, now) -> DataFrame:
    """Live, retired-but-kept and untracked bytes per store and table."""
    now_c = as_timestamp(now)
    f = files.where(F.col("added_at") <= now_c)
    live = F.col("tracked") & (F.col("removed_at").isNull() | (F.col("removed_at") > now_c))
    retired = F.col("tracked") & ~live
    size = F.col("size_bytes")
    out = f.groupBy("store", "table_name").agg(
        F.count_if(live).alias("live_files"),
        F.coalesce(F.sum(F.when(live, size)), F.lit(0)).alias("live_bytes"),
        F.coalesce(F.sum(F.when(retired, size)), F.lit(0)).alias("retired_bytes"),
        F.coalesce(F.sum(F.when(~F.col("tracked"), size)), F.lit(0)).alias("untracked_bytes"))
    return out.withColumn("total_bytes", F.col("live_bytes") + F.col("retired_bytes") + F.col("untracked_bytes"))


def growth_daily(files: DataFrame, hours: int = RETENTION_HOURS) -> DataFrame:
    """End-of-day live and held bytes per store for every day of the
    inventory's range, assuming retention deletes cleaned files ``hours``
    after they stop being referenced.

    Each file becomes at most three dated deltas (added, removed, deleted);
    a running sum over a per-store day spine gives the daily totals.  The
    spine holds one row per store and calendar day, so the window over it is
    bounded by the calendar, not by the number of files.
    """
    ret = F.make_dt_interval(hours=F.lit(hours))
    delete_at = F.when(~_cleaned_tables(), F.lit(None).cast("timestamp")).when(
        F.col("tracked"), F.col("removed_at") + ret).otherwise(F.col("added_at") + ret)
    size = F.col("size_bytes")
    ev = files.select("store", F.explode(F.array(
        F.struct(F.to_date("added_at").alias("day"),
                 F.when(F.col("tracked"), size).otherwise(0).alias("dl"), size.alias("dh")),
        F.struct(F.to_date("removed_at").alias("day"),
                 F.when(F.col("tracked"), -size).otherwise(0).alias("dl"), F.lit(0).cast("long").alias("dh")),
        F.struct(F.to_date(delete_at).alias("day"), F.lit(0).cast("long").alias("dl"), (-size).alias("dh")),
    )).alias("e")).where(F.col("e.day").isNotNull())
    deltas = ev.groupBy("store", F.col("e.day").alias("day")).agg(
        F.sum("e.dl").alias("dl"), F.sum("e.dh").alias("dh"))
    bounds = files.agg(F.min(F.to_date("added_at")).alias("lo"), F.max(F.to_date("added_at")).alias("hi"))
    stores = files.select("store").distinct()
    # One row per store and day of the inventory's range.
    # ``bounds`` is a global aggregate (one row), so broadcasting it is bounded.
    b = bounds.withColumn("_k", F.lit(0))
    spine = (stores.withColumn("_k", F.lit(0)).join(F.broadcast(b), "_k")
             .select("store", F.explode(F.sequence("lo", "hi")).alias("day")))
    w = Window.partitionBy("store").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # Deltas dated before the range's first day cannot exist (adds start it);
    # deltas after the last day do not affect it.
    joined = spine.join(deltas, ["store", "day"], "left").fillna(0, ["dl", "dh"])
    return joined.select("store", F.date_format("day", "yyyy-MM-dd").alias("day"),
                         F.sum("dl").over(w).cast("long").alias("live_bytes"),
                         F.sum("dh").over(w).cast("long").alias("held_bytes"))


def fragmented_partitions(files: DataFrame, now, small_bytes: int) -> DataFrame:
    """Partitions with at least two small live files, ranked by small files."""
    now_c = as_timestamp(now)
    live = files.where(_live(now_c))
    small = F.col("size_bytes") < small_bytes
    out = live.groupBy("store", "table_name", "partition").agg(
        F.count_if(small).alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0)).alias("small_bytes"),
        F.count("*").alias("live_files"), F.sum("size_bytes").alias("live_bytes"))
    return out.where(F.col("small_files") >= 2)


def compaction_bins(files: DataFrame, now, small_bytes: int, target_bytes: int) -> DataFrame:
    """Assign each partition's small live files to rewrite bins of about
    ``target_bytes``: files in path order are cut where their running size
    crosses a multiple of the target, so a bin overshoots by less than one
    small file.  One row per file with its bin and the bin's totals (bins of
    a single file are left alone), so no bin's file list is gathered in one
    place."""
    now_c = as_timestamp(now)
    keys = ["store", "table_name", "partition"]
    small = files.where(_live(now_c) & (F.col("size_bytes") < small_bytes))
    w = Window.partitionBy(*keys).orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size_bytes").over(w), F.lit(0))
    binned = small.withColumn("bin", F.floor(before / F.lit(target_bytes)).cast("int"))
    wb = Window.partitionBy(*keys, "bin")
    return (binned.select(*keys, "bin", "path", "size_bytes",
                          F.count("*").over(wb).alias("bin_files"),
                          F.sum("size_bytes").over(wb).alias("bin_bytes"))
            .where(F.col("bin_files") >= 2))
