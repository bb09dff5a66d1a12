"""Reports on the words of titles and the links in descriptions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.documents import landed_items

# A link's scheme, then (looked at but not consumed, so that a link within it is
# found as well) an optional user part, and its host.
_LINK = r"""(?i)https?://(?=(?>(?:[^\p{IsWhite_Space}"'<>/?#]*@)?)([a-z0-9.\-]*))"""

_DESCRIBED = T.StructType([T.StructField("items", T.ArrayType(T.StructType([T.StructField("snippet", T.StructType([
    T.StructField("channelId", T.StringType()), T.StructField("description", T.StringType())]))])))])


@F.pandas_udf(T.StringType())
def composed_lower(texts: pd.Series) -> pd.Series:
    """Texts in lower case and composed form (NFC)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")


def title_terms(title: Column) -> Column:
    """The distinct runs of letters, combining marks and decimal digits in a
    title, in lower case and composed form."""
    return F.array_distinct(F.regexp_extract_all(composed_lower(title), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def term_trends(snapshots: DataFrame) -> DataFrame:
    """Per calendar week (from Monday) and title term: the videos with the term
    in a title, their share of the week's videos, the share in the week before
    and the difference.

    Titles repeat from day to day, so they are split once a week and video."""
    week = F.date_trunc("week", F.to_date("_batch_date")).cast("date")
    titles = snapshots.where("video_id IS NOT NULL AND video_title IS NOT NULL").select(
        week.alias("week"), "video_id", "video_title").distinct()
    terms = titles.select("week", "video_id", F.explode(title_terms(F.col("video_title"))).alias("term")).distinct()
    # One row per calendar week, so the broadcast is bounded.
    weeks = titles.select("week", "video_id").distinct().groupBy("week").count()
    counts = terms.groupBy("week", "term").agg(F.count("*").alias("videos"))
    shares = counts.join(F.broadcast(weeks), "week").select("week", "term", "videos", (F.col("videos") / F.col("count")).alias("share"))
    following = shares.select(F.date_add("week", 7).alias("week"), "term", F.col("share").alias("before"))
    had_rows = weeks.select(F.date_add("week", 7).alias("week"), F.lit(0.0).alias("no_share"))
    found = shares.join(following, ["week", "term"], "left").join(F.broadcast(had_rows), "week", "left")
    before = F.coalesce("before", "no_share")
    return found.select(F.date_format("week", "yyyy-MM-dd").alias("week_start"), "term", "videos", "share",
                        before.alias("previous_share"), (F.col("share") - before).alias("rise"))


def link_domains(description: Column) -> Column:
    """The domain of every link in a text, repeats included."""
    hosts = F.regexp_extract_all(description, F.lit(_LINK), F.lit(1))
    return F.filter(F.transform(hosts, lambda h: F.regexp_replace(F.lower(h), r"\.+\z", "")), lambda d: d != "")


def description_links(landing: DataFrame) -> DataFrame:
    """Per landed day and linked domain: items whose descriptions link to it,
    links, and those items' channels; a row with a null domain has the same for
    links to any domain.  ``total_items`` counts all items of the day."""
    items = landed_items(landing, keep=("batch_date",), schema=_DESCRIBED).select(
        "batch_date", F.col("item.snippet.channelId").alias("channel_id"),
        F.coalesce(link_domains(F.col("item.snippet.description")), F.array().cast("array<string>")).alias("domains"))
    any_domain = F.array(F.lit(None).cast("string"))
    rows = items.select("batch_date", "channel_id", "domains", F.explode(F.concat(any_domain, F.array_distinct("domains"))).alias("domain"))
    links = F.when(F.col("domain").isNull(), F.size("domains")).otherwise(
        F.size(F.filter("domains", lambda d: d == F.col("domain"))))
    found = rows.withColumn("links", links).groupBy("batch_date", "domain").agg(
        F.count_if(F.col("links") > 0).alias("items"), F.sum("links").alias("links"),
        F.count_distinct(F.when(F.col("links") > 0, F.col("channel_id"))).alias("channels"), F.count("*").alias("rows"))
    days = landing.select("batch_date").distinct()
    totals = days.join(found.where("domain IS NULL"), "batch_date", "left").fillna(0, ["items", "links", "channels", "rows"])
    columns = ["batch_date", "domain", "items", "links", "channels"]
    # One row per landed day.
    named = found.where("domain IS NOT NULL").select(*columns).join(
        F.broadcast(totals.select("batch_date", F.col("rows").alias("total_items"))), "batch_date")
    return totals.select(*columns, F.col("rows").alias("total_items")).unionByName(named)
