"""Forecasts learned from the feed's history with plain aggregations.

Each model is a table of group statistics (mean log growth, exit rates, a
least-squares trend) computed by one distributed aggregation and joined
back to the rows to score; the fitted tables are small (one row per
feature bucket or per account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.silver import keep_best

DAY = "_batch_date"
GIB4 = 4294967296.0


def _daynum(col):
    return F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date"))


def _age_bucket(age):
    """Days since publication, bucketed: 0, 1, 2, 3-6, 7-13, 14+ (null: -1)."""
    return (F.when(age.isNull(), -1).when(age <= 0, 0).when(age == 1, 1).when(age == 2, 2)
            .when(age <= 6, 3).when(age <= 13, 7).otherwise(14))


def video_series(snapshots: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One row per video and day: stored snapshots, overridden by newer landed
    counters for the same video and day when given."""
    cols = ["video_id", DAY, "category_id", "published_date", "view_count"]
    base = keep_best(snapshots.where(F.col("video_id").isNotNull()).select(*cols), keys=("video_id", DAY))
    if landed is not None:
        fresh = keep_best(landed.where(F.col("video_id").isNotNull()).select(*cols), keys=("video_id", DAY))
        base = base.join(fresh.select("video_id", DAY), ["video_id", DAY], "left_anti").unionByName(fresh)
    return base.withColumn("_d", _daynum(DAY))


def growth_pairs(series: DataFrame) -> DataFrame:
    """Consecutive observations of each video with the daily log growth of
    views between them and the features at the first one."""
    w = Window.partitionBy("video_id").orderBy("_d")
    nxt_v, nxt_d = F.lead("view_count").over(w), F.lead("_d").over(w)
    age = F.col("_d") - _daynum(F.col("published_date"))
    return (series.select("video_id", "_d", "category_id", _age_bucket(age).alias("age_bucket"),
                          "view_count", nxt_v.alias("next_views"), nxt_d.alias("next_d"))
            .where(F.col("next_d").isNotNull())
            .withColumn("rate", (F.log1p("next_views") - F.log1p("view_count")) / (F.col("next_d") - F.col("_d"))))


def fit_growth(pairs: DataFrame) -> DataFrame:
    """Mean daily log growth per (category, age bucket) and per age bucket."""
    by_cat = pairs.groupBy("category_id", "age_bucket").agg(F.avg("rate").alias("rate_cat"),
                                                            F.count("*").alias("n_cat"))
    by_age = pairs.groupBy("age_bucket").agg(F.avg("rate").alias("rate_age"))
    return by_cat.join(by_age, "age_bucket", "full")


def forecast_views(series: DataFrame, model: DataFrame, min_support: int = 5) -> DataFrame:
    """Next-day view forecast of every video in the latest day's lists."""
    last_day = series.agg(F.max("_d")).first()[0]
    latest = series.where(F.col("_d") == F.lit(last_day))
    age = F.col("_d") - _daynum(F.col("published_date"))
    scored = latest.withColumn("age_bucket", _age_bucket(age))
    cat = model.where(F.col("category_id").isNotNull() | F.col("n_cat").isNotNull())
    joined = (scored.join(cat.select("category_id", "age_bucket", "rate_cat", "n_cat"), ["category_id", "age_bucket"], "left")
              .join(model.select("age_bucket", "rate_age").distinct(), "age_bucket", "left"))
    rate = F.coalesce(F.when(F.col("n_cat") >= min_support, F.col("rate_cat")), F.col("rate_age"), F.lit(0.0))
    return joined.select(
        "video_id", F.col(DAY).alias("last_batch_date"), F.col("view_count").alias("last_views"),
        F.date_format(F.date_add(F.to_date(DAY), 1), "yyyy-MM-dd").alias("forecast_batch_date"),
        rate.alias("daily_log_growth"),
        F.greatest(F.round(F.expm1(F.log1p("view_count") + rate)), F.col("view_count") * 0).cast("long").alias("forecast_views"))


def exit_examples(snapshots: DataFrame) -> DataFrame:
    """Per video and observation day: streak length so far, views rank of the
    day (bucketed), and whether the video is absent the next calendar day
    (null when that day has no observations at all)."""
    pairs = (snapshots.where(F.col("video_id").isNotNull()).groupBy("video_id", DAY)
             .agg(F.max("view_count").alias("views")).withColumn("_d", _daynum(DAY)))
    w = Window.partitionBy("video_id").orderBy("_d")
    run_id = F.col("_d") - F.row_number().over(w)
    streak = F.row_number().over(Window.partitionBy("video_id", "_run").orderBy("_d"))
    # Views decile of the day (0 = top tenth) from approximate per-day
    # boundaries: one small row per day, broadcast, instead of ranking all
    # of a day's videos in one task.
    deciles = pairs.groupBy("_d").agg(
        F.percentile_approx("views", [i / 10 for i in range(1, 10)], 1000).alias("_q"))
    below = F.size(F.filter(F.col("_q"), lambda b: b < F.col("views")))
    days = pairs.select("_d").distinct()
    feats = (pairs.withColumn("_run", run_id).withColumn("streak", streak)
             .join(F.broadcast(deciles), "_d")
             .withColumn("rank_bucket", (F.lit(9) - below).cast("int")).drop("_q")
             .withColumn("next_seen", F.lead("_d").over(w) == F.col("_d") + 1))
    # Day list is one row per calendar day: bounded, broadcast.
    has_next = F.broadcast(days.select((F.col("_d") - 1).alias("_d"), F.lit(True).alias("next_day_exists")))
    return (feats.join(has_next, "_d", "left")
            .withColumn("exited", F.when(F.col("next_day_exists"), ~F.coalesce(F.col("next_seen"), F.lit(False))))
            .withColumn("streak_bucket", F.least(F.col("streak"), F.lit(7)))
            .select("video_id", DAY, "_d", "streak", "streak_bucket", "rank_bucket", "exited"))


def fit_exit(examples: DataFrame, prior: float = 50.0) -> DataFrame:
    """Smoothed exit rate per (streak bucket, rank bucket): (exits + prior *
    base rate) / (n + prior).  The prior shrinks sparse buckets toward the
    overall rate, so buckets without real signal predict the base rate."""
    labelled = examples.where(F.col("exited").isNotNull())
    base = labelled.agg(F.avg(F.col("exited").cast("double")).alias("base")).withColumn("_k", F.lit(0))
    g = labelled.groupBy("streak_bucket", "rank_bucket").agg(
        F.sum(F.col("exited").cast("double")).alias("exits"), F.count("*").alias("n")).withColumn("_k", F.lit(0))
    # ``base`` is a one-row global aggregate.
    return g.join(F.broadcast(base), "_k").select(
        "streak_bucket", "rank_bucket", "n",
        ((F.col("exits") + prior * F.col("base")) / (F.col("n") + prior)).alias("exit_rate"), "base")


def predict_exit(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Exit probability for the videos of the latest observation day."""
    last = examples.agg(F.max("_d").alias("_d"))
    today = examples.join(F.broadcast(last), "_d")
    base = model.agg(F.first("base").alias("base")).withColumn("_k", F.lit(0))
    scored = (today.join(model.select("streak_bucket", "rank_bucket", "exit_rate"),
                         ["streak_bucket", "rank_bucket"], "left")
              .withColumn("_k", F.lit(0)).join(F.broadcast(base), "_k"))
    p = F.coalesce(F.col("exit_rate"), F.col("base"))
    return scored.select("video_id", DAY, "streak", "rank_bucket", p.alias("exit_probability"),
                         (p >= 0.5).alias("predicted_exit"))


def capacity_trend(metrics: DataFrame, threshold: float = GIB4, window_hours: int = 6) -> DataFrame:
    """Per storage account: a least-squares trend of used bytes over time and
    the first time its ``window_hours`` mean is forecast to exceed
    ``threshold`` (now, when the latest window mean already does; null when
    the trend is flat or falling)."""
    m = (metrics.where((F.col("metric") == "UsedCapacity") & F.col("value").isNotNull())
         .select("resource_id", "ts", "value").dropDuplicates())
    hours = F.unix_seconds("ts") / F.lit(3600.0)
    fit = m.groupBy("resource_id").agg(
        F.regr_slope("value", hours).alias("slope"), F.regr_intercept("value", hours).alias("intercept"),
        F.max("ts").alias("last_ts"))
    recent = (m.join(fit.select("resource_id", "last_ts"), "resource_id")
              .where(F.col("ts") > F.col("last_ts") - F.make_dt_interval(hours=F.lit(window_hours)))
              .groupBy("resource_id").agg(F.avg("value").alias("current_mean")))
    last_h = F.unix_seconds("last_ts") / F.lit(3600.0)
    # The window mean at time t is the trend at its midpoint t - window/2.
    cross_h = (F.lit(threshold) - F.col("intercept")) / F.col("slope") + F.lit(window_hours / 2.0)
    breach_h = (F.when(F.col("current_mean") > threshold, last_h)
                .when(F.col("slope") > 0, F.greatest(cross_h, last_h)))
    out = fit.join(recent, "resource_id", "left")
    return out.select(
        "resource_id", F.col("last_ts").alias("last_sample_at"), "current_mean",
        F.col("slope").alias("slope_bytes_per_hour"),
        F.timestamp_seconds((breach_h * 3600).cast("long")).alias("forecast_breach_at"),
        (breach_h - last_h).alias("hours_to_breach"))
