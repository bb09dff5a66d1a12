"""Reports on how completely, and how often, the pages of regional lists were
fetched.

A landed file ``trending_<date>_<region>_p<page>_<hex>.json`` is one fetch of a
page; files named otherwise take no part.  It delivers the page if its document
has at least one item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.columns import is_integer_text
from trendlake.operators.documents import landed_items, parse_body

PAGE = ["batch_date", "region", "page"]
_FILE_NAME = r"(?:^|/)trending_[^_/]*_([^/]*)_p([0-9]+)_[0-9A-Fa-f]+\.json\z"
# Elements may be of any type, so they are read as text.
_LIST = T.StructType([T.StructField("items", T.ArrayType(T.StringType())), T.StructField("nextPageToken", T.StringType())])


def fetches(landing: DataFrame) -> DataFrame:
    """One row per landed page file: the page, the file, when it landed,
    whether it delivers the page and whether it names a next page."""
    number = F.regexp_extract("file_path", _FILE_NAME, 2).try_cast("int")
    doc = parse_body(F.col("body"), _LIST)
    return (landing.withColumns({"region": F.regexp_extract("file_path", _FILE_NAME, 1), "page": number})
            .where(F.col("page").isNotNull()).withColumn("doc", doc).select(
                *PAGE, "file_path", "landed_at", F.coalesce(F.size("doc.items") > 0, F.lit(False)).alias("delivers"),
                F.coalesce(F.col("doc.nextPageToken") != "", F.lit(False)).alias("continues")))


def fetch_gaps(landing: DataFrame) -> DataFrame:
    """Expected pages that no file delivered, as 'broken' (it has files) or
    'missing'.

    Expected are the first page of every region on every day, all pages up to
    the last that has a file, and the page after a delivered one that names a
    next page."""
    pages = fetches(landing).groupBy(*PAGE).agg(
        F.count("*").alias("files"), F.max("delivers").alias("delivered"),
        F.max(F.col("delivers") & F.col("continues")).alias("continues"))
    lists = pages.groupBy("batch_date", "region").agg(
        F.least(F.min("page"), F.lit(1)).alias("first"), F.max(F.col("page") + F.col("continues").cast("int")).alias("last"))
    # Days are one per calendar day, also those without any page file.
    days = F.array(*[F.lit(r[0]) for r in landing.select("batch_date").distinct().collect()]).cast("array<string>")
    every = lists.select("region").distinct().select(F.explode(days).alias("batch_date"), "region")
    expected = every.join(lists, ["batch_date", "region"], "left").select(
        "batch_date", "region",
        F.explode(F.sequence(F.coalesce("first", F.lit(1)), F.greatest("last", F.lit(1)))).alias("page"))
    return (expected.join(pages, PAGE, "left").where(~F.coalesce("delivered", F.lit(False)))
            .select(*PAGE, F.when(F.col("files").isNull(), "missing").otherwise("broken").alias("reason"),
                    F.coalesce("files", F.lit(0)).cast("long").alias("files")))


def _counter(name: str) -> Column:
    value = F.col(f"item.statistics.{name}")
    return F.when(is_integer_text(value), value.try_cast("long"))


def retry_drift(landing: DataFrame) -> DataFrame:
    """Per landed day, how far counters rose between the first and the last
    fetch that delivered a page.

    Only files that are the first or last of a page fetched again are parsed
    for their items.  A video listed twice in a fetch counts with its highest
    value; a counter is compared where both fetches have an integer."""
    fetch = F.struct("landed_at", "file_path")
    pages = fetches(landing).where("delivers").groupBy(*PAGE).agg(
        F.count("*").alias("n"), F.min(fetch).alias("first"), F.max(fetch).alias("last")).where("n > 1")
    compared = pages.select(*PAGE, F.explode(F.array(
        F.struct(F.lit(False).alias("again"), F.col("first.file_path").alias("file_path")),
        F.struct(F.lit(True).alias("again"), F.col("last.file_path").alias("file_path")))).alias("of")).select(*PAGE, "of.*")
    items = landed_items(landing.join(compared, ["batch_date", "file_path"]), keep=[*PAGE, "again"])
    names = {"views": "viewCount", "likes": "likeCount", "comments": "commentCount"}
    values = [F.max(F.when(F.col("again") == again, _counter(key))).alias(f"{name}_{int(again)}")
              for name, key in names.items() for again in (False, True)]
    videos = items.where("item.id IS NOT NULL").groupBy(*PAGE, F.col("item.id").alias("video_id")).agg(
        F.count_distinct("again").alias("fetches"), *values).where("fetches = 2")
    rise = {name: F.col(f"{name}_1") - F.col(f"{name}_0") for name in names}
    sums = videos.groupBy("batch_date").agg(
        F.count("*").alias("compared_videos"), F.sum(F.when(rise["views"].isNotNull(), F.col("views_0"))).alias("first_views"),
        F.sum(rise["views"]).alias("view_rise"), F.sum(rise["likes"]).alias("like_rise"),
        F.sum(rise["comments"]).alias("comment_rise"), F.max(rise["views"]).alias("max_view_rise"))
    minutes = (F.unix_micros("last.landed_at") - F.unix_micros("first.landed_at")) / 60_000_000
    gaps = pages.groupBy("batch_date").agg(F.count("*").alias("retried_pages"), F.avg(minutes).alias("mean_gap_minutes"))
    days = landing.select("batch_date").distinct().join(gaps, "batch_date", "left").join(sums, "batch_date", "left")
    none = ["retried_pages", "compared_videos", "first_views", "view_rise", "like_rise", "comment_rise"]
    return days.fillna(0, none).select(
        "batch_date", "retried_pages", "mean_gap_minutes", "compared_videos", "first_views", "view_rise", "like_rise",
        "comment_rise", "max_view_rise")
