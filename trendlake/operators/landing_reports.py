"""Audits of the landed documents, before and during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json_paths import field_paths
from trendlake.functions.columns import WHITE, is_integer_text, parse_counter, region_of_path, trim_spaces
from trendlake.operators.documents import landed_items, no_item_reason, parse_body


def corrupt_documents(landing: DataFrame) -> DataFrame:
    """Landed files whose document yields no item, with the first reason that
    applies and the body length in characters."""
    doc = parse_body(F.col("body"))
    return (landing.select("file_path", "batch_date", "landed_at",
                           no_item_reason(F.col("body"), doc).alias("reason"),
                           F.char_length("body").cast("long").alias("body_chars"))
            .where(F.col("reason").isNotNull()))


def file_item_counts(landing: DataFrame) -> DataFrame:
    """Per landed file: its day, whether the body is non-empty (a bronze row),
    and how many items its document holds (0 when not parseable)."""
    doc = parse_body(F.col("body"))
    return landing.select("file_path", "batch_date", (F.col("body") != "").alias("non_empty"),
                          F.coalesce(F.size(doc["items"]), F.lit(0)).alias("n_items"))


def stage_counts(landing: DataFrame) -> DataFrame:
    """Rows after each ingest step per batch date, from one parse of every
    body: an outer explode keeps one row for a file without items, and a
    file's first row carries the file-level counts."""
    doc = parse_body(F.col("body"))
    rows = landing.select("batch_date", (F.col("body") != "").alias("non_empty"),
                          F.posexplode_outer(doc["items"]).alias("pos", "item"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    is_item = F.col("pos").isNotNull()
    item_id = F.when(is_item, F.col("item.id"))
    out = rows.groupBy("batch_date").agg(
        F.count_if(first).alias("raw_files"),
        F.count_if(first & F.col("non_empty")).alias("bronze_rows"),
        F.count_if(is_item).alias("exploded_items"),
        (F.count_distinct(item_id)
         + F.coalesce(F.max(is_item & F.col("item.id").isNull()).cast("long"), F.lit(0))).alias("deduplicated_rows"))
    return out.select("batch_date", "raw_files", "bronze_rows", "exploded_items",
                      F.col("exploded_items").alias("typed_rows"), "deduplicated_rows")


def not_empty_check(landing: DataFrame) -> DataFrame:
    """Per landed day: bronze rows it contributes, items for context, and
    whether the batch passed (at least one row)."""
    files = file_item_counts(landing)
    return files.groupBy("batch_date").agg(
        F.count_if("non_empty").alias("rows"),
        F.sum(F.greatest(F.col("n_items"), F.lit(0))).cast("long").alias("items")).withColumn(
        "passed", F.col("rows") > 0)


COUNTER_FIELDS = ["viewCount", "likeCount", "commentCount"]


def counter_failures(landing: DataFrame) -> DataFrame:
    """Counter values present but not 64-bit decimal integers, by day, field
    and raw text."""
    items = landed_items(landing, keep=("batch_date",))
    vals = items.select("batch_date", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"item.statistics.{f}").alias("raw_value"))
        for f in COUNTER_FIELDS])).alias("c"))
    bad = vals.where(F.col("c.raw_value").isNotNull() & ~is_integer_text(F.col("c.raw_value")))
    return bad.groupBy("batch_date", F.col("c.field").alias("field"),
                       F.col("c.raw_value").alias("raw_value")).agg(F.count("*").alias("occurrences"))


def region_reach(landing: DataFrame) -> DataFrame:
    """In how many regional lists (and files) each video appeared per day."""
    items = landed_items(landing.withColumn("region", region_of_path(F.col("file_path"))),
                         keep=("file_path", "batch_date", "region"))
    ids = items.where(F.col("item.id").isNotNull()).select(
        F.col("item.id").alias("video_id"), "batch_date", "region", "file_path")
    # Collapse repeated listings first: one row per (video, day, file); a
    # file belongs to one region, so files are then plain counts.
    listed = ids.distinct()
    return listed.groupBy("video_id", "batch_date").agg(
        F.count_distinct("region").alias("regions"), F.count(F.lit(1)).alias("files"),
        F.min("region").alias("first_region"))


def duplicate_observations(landing: DataFrame) -> DataFrame:
    """Videos listed more than once on a landed day, with the spread of their
    view counters."""
    items = landed_items(landing)
    ids = items.where(F.col("item.id").isNotNull()).select(
        F.col("item.id").alias("video_id"), "batch_date", "file_path",
        parse_counter(F.col("item.statistics.viewCount")).alias("views"))
    return (ids.groupBy("video_id", "batch_date").agg(
        F.count("*").alias("listings"), F.count_distinct("file_path").alias("files"),
        F.min("views").alias("min_views"), F.max("views").alias("max_views"))
        .where(F.col("listings") >= 2).withColumn("kept_views", F.col("max_views")))


def title_quality(landing: DataFrame) -> DataFrame:
    """Per landed day: titles, titles changed by trimming spaces, titles still
    edged by other white space, titles with non-ASCII text, longest title."""
    items = landed_items(landing, keep=("batch_date",))
    t = items.select("batch_date", F.col("item.snippet.title").alias("t")).where(F.col("t").isNotNull())
    trimmed = trim_spaces(F.col("t"))
    return t.groupBy("batch_date").agg(
        F.count("*").alias("items"),
        F.count_if(trimmed != F.col("t")).alias("trimmed"),
        F.count_if(trimmed.rlike(f"^{WHITE}|{WHITE}$")).alias("other_edge_space"),
        F.count_if(F.col("t").rlike(r"[^\x{00}-\x{7F}]")).alias("non_ascii"),
        F.max(F.char_length("t")).cast("int").alias("max_chars"))


def schema_drift(landing: DataFrame) -> DataFrame:
    """Each field path with the first and last landed day carrying it and the
    number of documents carrying it.  Walking arbitrary nested JSON needs a
    parser that sees keys whatever their values, so the per-document path
    list comes from a small pandas UDF; Spark groups the paths."""
    p = landing.select("batch_date", F.explode(field_paths(F.col("body"))).alias("field_path"))
    return p.groupBy("field_path").agg(F.min("batch_date").alias("first_batch_date"),
                                       F.max("batch_date").alias("last_batch_date"),
                                       F.count("*").alias("documents"))


def approx_region_videos(landing: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per region: exact file count and a HyperLogLog estimate of distinct
    video ids listed over all days, from one parse of every body (an outer
    explode keeps one row for a file without items; its first row counts
    the file)."""
    doc = parse_body(F.col("body"))
    rows = landing.select(region_of_path(F.col("file_path")).alias("region"),
                          F.posexplode_outer(doc["items"]).alias("pos", "item"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("region").agg(
        F.count_if(first).alias("files"),
        F.approx_count_distinct(F.col("item.id"), rsd).cast("long").alias("videos_est"))


def region_view_growth(landing: DataFrame, gains: DataFrame) -> DataFrame:
    """Per region and landed day: videos the region's lists carried, how many
    of them have a view gain from the snapshot history for that day, and
    their mean and total daily view gain (gain divided by the days since the
    previous observation).

    ``gains`` is ``(video_id, _batch_date, days_between, view_gain)``.  Both
    sides are keyed by (video, day), so the join is one shuffle of each side
    on that key (or a broadcast when the runtime sizes allow)."""
    items = landed_items(landing.withColumn("region", region_of_path(F.col("file_path"))),
                         keep=("batch_date", "region"))
    listed = (items.where(F.col("item.id").isNotNull())
              .select(F.col("item.id").alias("video_id"), "batch_date", "region").distinct())
    daily = gains.select("video_id", F.col("_batch_date").alias("batch_date"),
                         (F.col("view_gain") / F.col("days_between")).alias("daily_gain"))
    joined = listed.join(daily, ["video_id", "batch_date"], "left")
    return joined.groupBy("region", "batch_date").agg(
        F.count("*").alias("videos"), F.count("daily_gain").alias("videos_with_gain"),
        F.avg("daily_gain").alias("mean_daily_view_gain"),
        F.sum("daily_gain").alias("total_daily_view_gain"))
