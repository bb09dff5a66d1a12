"""Reports over the snapshot table (one row per video per observation day).

Per-video windows are bounded by the number of days a video trends, and
per-day or per-category windows run on already aggregated rows, so no window
here holds an unbounded group of raw rows.  Top-k filters sit directly on
their ``row_number`` so Spark applies a partial group limit map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.quantiles import exact_quantiles
from trendlake.operators.silver import keep_best

DAY = "_batch_date"


def _with_id(df: DataFrame) -> DataFrame:
    return df.where(F.col("video_id").isNotNull())


def top_videos(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` snapshot rows with the most views (a video may repeat)."""
    return (silver.select("video_title", "channel_title", "view_count", "engagement_rate")
            .orderBy(F.col("view_count").desc_nulls_last(), "video_title", "channel_title",
                     "engagement_rate")
            .limit(k))


def latest_batch(silver: DataFrame) -> DataFrame:
    """Latest observation day and its row count; ``(null, 0)`` when empty.

    Rows are first counted per day (a partial aggregation, one row per day),
    then the latest day is picked from that small result.
    """
    per_day = silver.groupBy(DAY).count()
    return per_day.agg(
        F.max(DAY).alias("latest_batch"),
        F.coalesce(F.max_by("count", DAY), F.lit(0)).cast("long").alias("videos_in_latest_batch"))


def top_per_day(silver: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` videos by views on every observation day, ranked 1..k."""
    best = keep_best(_with_id(silver).select(DAY, "video_id", "video_title", "channel_id", "view_count"))
    w = Window.partitionBy(DAY).orderBy(F.col("view_count").desc(), "video_id")
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(DAY, "rank", "video_id", "video_title", "channel_id", "view_count"))


def latest_snapshot(silver: DataFrame) -> DataFrame:
    """One row per video: its latest day's row (highest views on that day),
    with the number of days observed and the first day."""
    cols = ["channel_id", "video_title", "channel_title", "category_id", "view_count",
            "like_count", "comment_count", "engagement_rate", DAY]
    agg = _with_id(silver).groupBy("video_id").agg(
        F.max_by(F.struct(*cols), F.struct(DAY, "view_count")).alias("r"),
        F.min(DAY).alias("first_batch_date"),
        F.count_distinct(DAY).alias("days_observed"))
    return agg.select("video_id", *[F.col(f"r.{c}").alias(c) for c in cols],
                      "first_batch_date", "days_observed")


def view_gain(silver: DataFrame) -> DataFrame:
    """Counter gains between a video's consecutive observation days."""
    # Hash-partitioning on the video alone satisfies both the per-(video, day)
    # de-duplication and the per-video window: one shuffle instead of two.
    # A video's rows are bounded by the days it trends.
    narrow = _with_id(silver).select("video_id", DAY, "view_count", "like_count", "comment_count")
    best = keep_best(narrow.repartition("video_id"))
    w = Window.partitionBy("video_id").orderBy(DAY)
    prev = {c: F.lag(c).over(w) for c in (DAY, "view_count", "like_count", "comment_count")}
    return (best.select("video_id", DAY, prev[DAY].alias("previous_batch_date"),
                        (F.col("view_count") - prev["view_count"]).alias("view_gain"),
                        (F.col("like_count") - prev["like_count"]).alias("like_gain"),
                        (F.col("comment_count") - prev["comment_count"]).alias("comment_gain"))
            .where(F.col("previous_batch_date").isNotNull())
            .select("video_id", DAY, "previous_batch_date",
                    F.datediff(F.to_date(DAY), F.to_date("previous_batch_date")).alias("days_between"),
                    "view_gain", "like_gain", "comment_gain"))


def trending_streaks(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive observation days per video."""
    days = (_with_id(silver).repartition("video_id").groupBy("video_id", DAY)
            .agg(F.max("view_count").alias("views"))
            .withColumn("_d", F.datediff(F.to_date(DAY), F.lit("1970-01-01").cast("date"))))
    w = Window.partitionBy("video_id").orderBy("_d")
    runs = days.withColumn("_g", F.col("_d") - F.row_number().over(w))
    return (runs.groupBy("video_id", "_g").agg(
        F.min(DAY).alias("streak_start"), F.max(DAY).alias("streak_end"),
        F.count("*").cast("int").alias("days"), F.max("views").alias("peak_views"))
        .drop("_g"))


def day_diff(silver: DataFrame) -> DataFrame:
    """Videos entering, staying in and departing the trending set per day.

    The day list is tiny (one row per calendar day) and is broadcast; the
    video/day pairs are joined to themselves on ``(video, previous day)``.
    """
    pairs = _with_id(silver).select("video_id", DAY).distinct()
    days = pairs.groupBy(DAY).agg(F.count("*").alias("n"))
    # One row per calendar day: the global ordering window stays small.
    days = days.withColumn("previous_batch_date", F.lag(DAY).over(Window.orderBy(DAY)))
    prev_of = days.select(DAY, "previous_batch_date")
    stayed = (pairs.join(F.broadcast(prev_of), DAY)
              .join(pairs.withColumnRenamed(DAY, "previous_batch_date"),
                    ["video_id", "previous_batch_date"])
              .groupBy(DAY).agg(F.count("*").alias("stayed")))
    prev_n = days.select(F.col(DAY).alias("previous_batch_date"), F.col("n").alias("prev_n"))
    out = (days.join(stayed, DAY, "left").join(F.broadcast(prev_n), "previous_batch_date", "left")
           .fillna(0, ["stayed", "prev_n"]))
    return out.select(DAY, "previous_batch_date",
                      (F.col("n") - F.col("stayed")).alias("entered"),
                      F.col("stayed").cast("long").alias("stayed"),
                      (F.col("prev_n") - F.col("stayed")).alias("departed"))


def publication_lag(silver: DataFrame) -> DataFrame:
    """Days from publication to a video's first trending day."""
    first = _with_id(silver).groupBy("video_id").agg(
        F.min(F.struct(DAY, F.col("published_date").isNull().alias("_n"), "published_date")).alias("f"))
    return first.select(
        "video_id", F.col("f.published_date").alias("published_date"),
        F.col(f"f.{DAY}").alias("first_batch_date"),
        F.datediff(F.to_date(F.col(f"f.{DAY}")), F.col("f.published_date")).cast("int").alias("lag_days"))


def rolling_reach(silver: DataFrame, days: int = 7) -> DataFrame:
    """Distinct videos and rows of each channel over the ``days`` days ending
    on every day the channel trended, plus that day's views."""
    base = silver.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull())
    dnum = F.datediff(F.to_date(DAY), F.lit("1970-01-01").cast("date"))
    per_day = (base.groupBy("channel_id", DAY).agg(F.count("*").alias("rows_day"),
                                                    F.sum("view_count").alias("views_today"))
               .withColumn("_d", dnum))
    w = Window.partitionBy("channel_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    per_day = per_day.withColumn("rows_7d", F.sum("rows_day").over(w))
    # A video counts from a day it trended to the end of the span, or to its next
    # such day, where its count begins anew.  So two marks a row make a running sum.
    seen = base.select("channel_id", "video_id", dnum.alias("_v")).distinct()
    following = F.lead("_v").over(Window.partitionBy("channel_id", "video_id").orderBy("_v"))
    marks = seen.withColumn("_next", following).select("channel_id", F.explode(F.array(
        F.struct(F.col("_v").alias("_d"), F.lit(1).alias("more")),
        F.struct(F.least(F.col("_v") + days, "_next").alias("_d"), F.lit(-1).alias("more")))).alias("m")).groupBy(
        "channel_id", "m._d").agg(F.sum("m.more").alias("more"))
    running = F.sum("more").over(Window.partitionBy("channel_id").orderBy("_d"))
    reach = marks.select("channel_id", "_d", running.alias("videos_7d"))
    return (per_day.join(reach, ["channel_id", "_d"], "left")
            .select("channel_id", DAY, "videos_7d", F.col("rows_7d").cast("long").alias("rows_7d"),
                    "views_today"))


def engagement_leaders(silver: DataFrame, min_views: int = 100000, k: int = 10) -> DataFrame:
    """Per category and observation month, the top-``k`` videos by engagement
    among each video's best row of the month with enough views."""
    base = _with_id(silver).withColumn("month", F.substring(DAY, 1, 7))
    per_month = keep_best(base.select("video_id", "month", "category_id", "engagement_rate",
                                      "view_count"), keys=("video_id", "month"))
    qual = per_month.where(F.col("view_count") >= min_views)
    w = Window.partitionBy("category_id", "month").orderBy(F.col("engagement_rate").desc(),
                                                           F.col("view_count").desc(), "video_id")
    return (qual.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category_id", "month", "rank", "video_id", "engagement_rate", "view_count"))


def channel_latest_totals(silver: DataFrame) -> DataFrame:
    """Channel totals counting each video once, from its latest observation."""
    base = silver.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull())
    latest = latest_snapshot(base)
    return latest.groupBy("channel_id").agg(
        F.max_by("channel_title", DAY).alias("latest_title"),
        F.count("*").alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.max(DAY).alias("last_seen"))


def title_history(silver: DataFrame) -> DataFrame:
    """Every (channel, title) pair with first and last day, rows, and how many
    titles the channel carried overall (null counting as one)."""
    pairs = (silver.where(F.col("channel_id").isNotNull())
             .groupBy("channel_id", "channel_title").agg(
                 F.min(DAY).alias("first_batch_date"), F.max(DAY).alias("last_batch_date"),
                 F.count("*").alias("rows")))
    return pairs.withColumn("titles_for_channel",
                            F.count("*").over(Window.partitionBy("channel_id")))


def category_share(silver: DataFrame) -> DataFrame:
    """Each category's share of the day's snapshot views."""
    g = silver.groupBy(DAY, "category_id").agg(F.sum("view_count").alias("views"),
                                                F.count("video_id").alias("videos"))
    total = F.sum("views").over(Window.partitionBy(DAY))
    return g.withColumn("view_share", F.when(total != 0, F.col("views") / total))


def layer_counts(named: dict[str, DataFrame]) -> DataFrame:
    """``(layer, rows)`` for each named DataFrame, as one UNION ALL."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with ``fraction``.

    A seeded hash of the row decides, so the sample is the same however the
    input is split.  Exact repeats are numbered, so that they are drawn one by
    one; only they are shuffled whole."""
    columns = df.columns

    def drawn(number) -> F.Column:
        return F.pmod(F.xxhash64("_h", number, F.lit(seed)), F.lit(1 << 40)) < int(fraction * (1 << 40))

    # Exploded, the hash is a column of its own to the optimizer.  As an expression
    # of all columns it would be copied into ever more filters.
    hashed = df.select("*", F.explode(F.array(F.xxhash64(*columns))).alias("_h"))
    repeated = hashed.groupBy("_h").count().where("count > 1").select("_h")
    numbered = hashed.join(repeated, "_h", "left_semi").withColumn(
        "_n", F.row_number().over(Window.partitionBy("_h").orderBy("_h")))
    return hashed.where(drawn(F.lit(1))).join(repeated, "_h", "left_anti").select(*columns).unionByName(
        numbered.where(drawn(F.col("_n"))).select(*columns))


def merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """What merging ``source`` into ``target`` changes, per source batch date:
    inserts, matches, and matches whose view count goes down or up or whose
    counters stay the same.  A key matching several target rows is compared
    with its highest-view row."""
    keys = ["video_id", DAY]
    src = source.where(F.col("video_id").isNotNull()).select(
        *keys, "view_count", "like_count", "comment_count")
    tgt = keep_best(_with_id(target).select(*keys, "view_count", "like_count", "comment_count"), keys=keys)
    t = tgt.select(*keys, *[F.col(c).alias(f"t_{c}") for c in ("view_count", "like_count", "comment_count")])
    j = src.join(t, keys, "left")
    matched = F.col("t_view_count").isNotNull()
    same = ((F.col("view_count") == F.col("t_view_count")) & (F.col("like_count") == F.col("t_like_count"))
            & (F.col("comment_count") == F.col("t_comment_count")))
    return j.groupBy(F.col(DAY).alias("batch_date")).agg(
        F.count("*").alias("source_rows"), F.count_if(~matched).alias("inserted"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & (F.col("view_count") < F.col("t_view_count"))).alias("views_lowered"),
        F.count_if(matched & (F.col("view_count") > F.col("t_view_count"))).alias("views_raised"),
        F.count_if(matched & same).alias("unchanged_counts"))


def weekly_channel_churn(silver: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday) of observation: channels with at least
    one trending snapshot, channels new since the previous week, and
    channels of the previous week that no longer trend.  The previous week
    is the calendar week before, whether or not it has rows.

    One shuffle builds the distinct (channel, week) pairs; a second joins
    them to themselves on the following week, so every channel's weeks
    stay where the channel is."""
    pairs = (silver.where(F.col("channel_id").isNotNull())
             .select("channel_id", F.date_trunc("week", F.to_date(DAY)).cast("date").alias("week"))
             .distinct())
    nxt = pairs.select("channel_id", F.date_add("week", 7).alias("week"), F.lit(True).alias("was"))
    both = pairs.withColumn("is", F.lit(True)).join(nxt, ["channel_id", "week"], "full")
    weeks = pairs.select("week").distinct()
    # Weeks are one row per calendar week: a bounded broadcast.
    counted = (both.join(F.broadcast(weeks), "week")
               .groupBy("week").agg(
                   F.count_if(F.col("is")).alias("channels"),
                   F.count_if(F.col("is") & F.col("was").isNull()).alias("new_channels"),
                   F.count_if(F.col("was") & F.col("is").isNull()).alias("dropped_channels"),
                   F.count_if(F.col("is") & F.col("was")).alias("returning_channels")))
    return counted.select(F.date_format("week", "yyyy-MM-dd").alias("week_start"), "channels",
                          "new_channels", "returning_channels", "dropped_channels")


def category_mix(snapshots: DataFrame) -> DataFrame:
    """Per channel and month, the share of its rows in each category and its
    change since the channel's previous month with rows.  A category that the
    channel had then and no longer has gives a row with 0.

    Each cell is counted for its own month and carried to the channel's next
    one, so one aggregation brings both together."""
    month = ["channel_id", "month"]
    cells = snapshots.where(F.col("channel_id").isNotNull()).groupBy(
        "channel_id", F.substring(DAY, 1, 7).alias("month"), "category_id").agg(F.count("*").alias("rows"))
    # A channel has one row per calendar month here.
    months = cells.groupBy(*month).agg(F.sum("rows").alias("all")).withColumns({
        "next": F.lead("month").over(Window.partitionBy("channel_id").orderBy("month")),
        "first": F.row_number().over(Window.partitionBy("channel_id").orderBy("month")) == 1})
    shares = cells.join(months, month).withColumn("share", F.col("rows") / F.col("all"))
    own = F.struct("month", "rows", "share", F.lit(0.0).alias("before"), "first")
    carried = F.struct(F.col("next").alias("month"), F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("share"),
                       F.col("share").alias("before"), F.lit(False).alias("first"))
    both = shares.select("channel_id", "category_id", F.explode(F.array(own, carried)).alias("of")).where("of.month IS NOT NULL")
    return both.groupBy("channel_id", "of.month", "category_id").agg(
        F.sum("of.rows").alias("rows"), F.sum("of.share").alias("share"), F.sum("of.before").alias("before"),
        F.max("of.first").alias("first")).select(
        *month, "category_id", "rows", "share", F.when(~F.col("first"), F.col("share") - F.col("before")).alias("share_change"))


def missing_values(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Per day and field, the rows without a value (null, or the default that
    typing puts in its place) and the same share over the ``days`` calendar days
    before."""
    missing = {name: F.col(name).isNull() for name in ("video_id", "published_at", "channel_id", "video_title", "channel_title",
                                                      "category_id", "duration")}
    missing |= {name: F.coalesce(F.col(name) == 0, F.lit(True)) for name in ("view_count", "like_count", "comment_count")}
    missing["definition"] = F.coalesce(F.col("definition") == "unknown", F.lit(True))
    daily = snapshots.groupBy(DAY).agg(F.count("*").alias("rows"), *[F.count_if(c).alias(name) for name, c in missing.items()])
    cells = daily.select(DAY, "rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("missing")) for name in missing])).alias("of")).select(DAY, "rows", "of.*")
    # A field has one row per calendar day.
    before = Window.partitionBy("field").orderBy(F.unix_date(F.to_date(DAY))).rangeBetween(-days, -1)
    return cells.select(DAY, "field", "rows", "missing", (F.col("missing") / F.col("rows")).alias("share"),
                        (F.sum("missing").over(before) / F.sum("rows").over(before)).alias("previous_share"))


def growth_curve(snapshots: DataFrame) -> DataFrame:
    """Quartiles of videos' views per category and age in days; each video
    counts once per age, with its highest count."""
    age = F.datediff(F.to_date(DAY), "published_date").alias("age_days")
    best = snapshots.where("video_id IS NOT NULL AND published_date IS NOT NULL").groupBy("category_id", age, "video_id").agg(
        F.max("view_count").alias("views"))
    found = exact_quantiles(best, ["category_id", "age_days"], "views", [0.25, 0.5, 0.75])
    return found.select("category_id", "age_days", F.col("n").alias("videos"), *[
        F.col("quantiles")[k]["between"].alias(name) for k, name in enumerate(("views_p25", "views_p50", "views_p75"))])
