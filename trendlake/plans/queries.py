"""Named jobs over a folder of feed tables.

Each function takes a session and the folder holding the feed's Parquet
tables (``<root>/<table>.parquet``) and returns the job's result as a
DataFrame.  Parameters a scheduler would pass (the run time, thresholds,
sample seeds) have defaults here and are explicit arguments of the
underlying operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import (
    alerts, approx, jobs, landing_reports, pages, reuploads, silver, snapshots, storage,
    text_reports,
)
from trendlake.session import configure, settled
from trendlake.sources.tables import feed_table, spread

# Run time stamped on rebuilt tables, and the "as of" time of reports, when a
# job is run without one: the morning after the last landed day.
DEFAULT_NOW = dt.datetime(2025, 1, 15, 6, 0, 0)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return feed_table(spark, root, name)


def _snap(spark, root):
    return _t(spark, root, "video_snapshots")


def _landing(spark, root):
    # Bodies are parsed per row: make sure the parse runs on every core.
    return spread(_t(spark, root, "landing_files"))


def _metrics(spark, root):
    return _t(spark, root, "monitor_metrics")


def _runs(spark, root):
    return _t(spark, root, "job_runs")


def _files(spark, root):
    return _t(spark, root, "table_files")


# Snapshot table and marts

def silver_transform(spark, root, now=DEFAULT_NOW):
    return silver.silver_transform(_landing(spark, root), now)


def dedup_keep_best(spark, root):
    return silver.keep_best(_snap(spark, root))


def top_videos(spark, root, k=10):
    return snapshots.top_videos(_snap(spark, root), k)


def top_videos_per_day(spark, root, k=10):
    return snapshots.top_per_day(_snap(spark, root), k)


def latest_batch_summary(spark, root):
    return snapshots.latest_batch(_snap(spark, root))


def video_latest_snapshot(spark, root):
    return snapshots.latest_snapshot(_snap(spark, root))


def daily_view_gain(spark, root):
    return snapshots.view_gain(_snap(spark, root))


def trending_streaks(spark, root):
    return snapshots.trending_streaks(_snap(spark, root))


def snapshot_day_diff(spark, root):
    return snapshots.day_diff(_snap(spark, root))


def publication_to_trend_lag(spark, root):
    return snapshots.publication_lag(_snap(spark, root))


def channel_rolling_7day_reach(spark, root):
    return snapshots.rolling_reach(_snap(spark, root), 7)


def engagement_leaders_by_category(spark, root, min_views=100000, k=10):
    return snapshots.engagement_leaders(_snap(spark, root), min_views, k)


def channel_mart_latest_snapshot(spark, root):
    return snapshots.channel_latest_totals(_snap(spark, root))


def channel_title_history(spark, root):
    return snapshots.title_history(_snap(spark, root))


def category_daily_share(spark, root):
    return snapshots.category_share(_snap(spark, root))


def sample_snapshots(spark, root, fraction=0.1, seed=42):
    return snapshots.sample_rows(_snap(spark, root), fraction, seed)


def approx_unique_channels_daily(spark, root):
    return approx.unique_channels_daily(_snap(spark, root))


def approx_view_quantiles_by_category(spark, root):
    return approx.view_quantiles(_snap(spark, root))


def approx_heavy_channels(spark, root):
    return approx.heavy_channels(_snap(spark, root))


def silver_null_id_check(spark, root):
    from trendlake.operators import quality
    return quality.not_null_report(_snap(spark, root), "video_id", "video_id_not_null")


# Landed documents

def corrupt_document_report(spark, root):
    return landing_reports.corrupt_documents(_landing(spark, root))


def schema_drift_report(spark, root):
    return landing_reports.schema_drift(_landing(spark, root))


def stage_row_counts(spark, root):
    return landing_reports.stage_counts(_landing(spark, root))


def counter_parse_failures(spark, root):
    return landing_reports.counter_failures(_landing(spark, root))


def bronze_not_empty_check(spark, root):
    return landing_reports.not_empty_check(_landing(spark, root))


def region_reach(spark, root):
    return landing_reports.region_reach(_landing(spark, root))


def duplicate_observation_report(spark, root):
    return landing_reports.duplicate_observations(_landing(spark, root))


def title_cleaning_report(spark, root):
    return landing_reports.title_quality(_landing(spark, root))


def approx_distinct_videos_by_region(spark, root):
    return landing_reports.approx_region_videos(_landing(spark, root))


# Metrics and alerts

def alert_run_failed(spark, root):
    return alerts.threshold_alerts(_metrics(spark, root), alerts.RULES["run_failed"])


def alert_run_succeeded(spark, root):
    return alerts.threshold_alerts(_metrics(spark, root), alerts.RULES["run_succeeded"])


def alert_activity_failed(spark, root):
    return alerts.threshold_alerts(_metrics(spark, root), alerts.RULES["activity_failed"])


def alert_capacity(spark, root):
    return alerts.threshold_alerts(_metrics(spark, root), alerts.RULES["capacity"])


def alert_incidents(spark, root):
    return alerts.incidents(alerts.all_alerts(_metrics(spark, root)))


def late_sample_report(spark, root, delay="1 hour"):
    return alerts.late_samples(_metrics(spark, root), delay)


def metric_duplicate_report(spark, root):
    return alerts.duplicate_report(_metrics(spark, root))


def capacity_daily_peak(spark, root):
    return alerts.capacity_daily(_metrics(spark, root))


# Job runs

def daily_health_check(spark, root):
    return jobs.daily_health(_runs(spark, root))


def task_timeout_breaches(spark, root):
    return jobs.timeout_breaches(_runs(spark, root))


def freshness_sla(spark, root):
    return jobs.freshness(_runs(spark, root))


def run_duration_stats(spark, root):
    return jobs.duration_stats(_runs(spark, root))


def approx_task_duration_quantiles(spark, root):
    return jobs.approx_duration_quantiles(_runs(spark, root))


def failure_causes(spark, root):
    return jobs.failure_groups(_runs(spark, root))


def stuck_runs(spark, root, now=DEFAULT_NOW):
    return jobs.stuck(_runs(spark, root), now)


def job_run_board(spark, root):
    return jobs.job_run_summary(_runs(spark, root))


# Lake files

SMALL_FILE_BYTES = 32 * 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024


def retention_candidates(spark, root, now=DEFAULT_NOW):
    return storage.retention(_files(spark, root), now)


def storage_by_table(spark, root, now=DEFAULT_NOW):
    return storage.by_table(_files(spark, root), now)


def storage_growth_daily(spark, root):
    return storage.growth_daily(_files(spark, root))


def compaction_candidates(spark, root, now=DEFAULT_NOW, small_bytes=SMALL_FILE_BYTES):
    return storage.fragmented_partitions(_files(spark, root), now, small_bytes)


def compaction_plan(spark, root, now=DEFAULT_NOW, small_bytes=SMALL_FILE_BYTES,
                    target_bytes=TARGET_FILE_BYTES):
    return storage.compaction_bins(_files(spark, root), now, small_bytes, target_bytes)


# Incremental mart, layer counts and forecasts

BEFORE = dt.datetime(2025, 1, 14, 6, 0, 0)


def view_count_forecast(spark, root, now=DEFAULT_NOW):
    from trendlake.operators import forecast
    # Both levels of the model and the forecast read the series: compute it once.
    series = settled(forecast.video_series(_snap(spark, root), silver.silver_transform(_landing(spark, root), now)))
    model = forecast.fit_growth(forecast.growth_pairs(series))
    return forecast.forecast_views(series, model)


def trend_exit_prediction(spark, root):
    from trendlake.operators import forecast
    ex = forecast.exit_examples(_snap(spark, root))
    return forecast.predict_exit(ex, forecast.fit_exit(ex))


def capacity_forecast(spark, root):
    from trendlake.operators import forecast
    return forecast.capacity_trend(_metrics(spark, root))


def merge_change_report(spark, root, now=DEFAULT_NOW):
    return snapshots.merge_changes(_snap(spark, root), silver.silver_transform(_landing(spark, root), now))


# Single operators over the landed documents, for inspecting one step of the
# pipeline on all landed files.

def _typed(spark, root, now=DEFAULT_NOW):
    from trendlake.operators.documents import landed_items
    return silver.typed_items(landed_items(_landing(spark, root)), now)


def exploded_items(spark, root):
    """One row per item of every parseable document, with its file and day."""
    from trendlake.operators.documents import landed_items
    return landed_items(_landing(spark, root))


def flattened_items(spark, root, now=DEFAULT_NOW):
    """Every item typed and cleaned into snapshot columns, before de-duplication."""
    return _typed(spark, root, now)


def counter_casts(spark, root):
    """Raw counter text next to the parsed 64-bit counters (0 when malformed)."""
    from trendlake.functions.columns import parse_counter
    items = exploded_items(spark, root)
    cols = []
    for raw, name in (("viewCount", "view_count"), ("likeCount", "like_count"), ("commentCount", "comment_count")):
        c = F.col(f"item.statistics.{raw}")
        cols += [c.alias(f"raw_{name}"), parse_counter(c).alias(name)]
    return items.select("file_path", "batch_date", F.col("item.id").alias("video_id"), *cols)


def timestamp_parsing(spark, root):
    """Raw publication text next to the parsed UTC timestamp and its date parts."""
    from trendlake.functions.columns import parse_utc, with_date_parts
    items = exploded_items(spark, root).select(
        "batch_date", F.col("item.id").alias("video_id"), F.col("item.snippet.publishedAt").alias("raw_published_at"),
        parse_utc(F.col("item.snippet.publishedAt")).alias("published_at"))
    return with_date_parts(items, "published_at")


def engagement_rates(spark, root):
    """Likes, views and likes per thousand views of every typed item."""
    return _typed(spark, root).select("video_id", "_batch_date", "like_count", "view_count", "engagement_rate")


def title_trimming(spark, root):
    """Raw titles next to the titles with leading and trailing spaces removed."""
    from trendlake.functions.columns import trim_spaces
    items = exploded_items(spark, root)
    return items.select("batch_date", F.col("item.id").alias("video_id"),
                        F.col("item.snippet.title").alias("raw_title"),
                        trim_spaces(F.col("item.snippet.title")).alias("video_title"),
                        F.col("item.snippet.channelTitle").alias("raw_channel_title"),
                        trim_spaces(F.col("item.snippet.channelTitle")).alias("channel_title"))


def year_month_labels(spark, root):
    """Every publication year and month of the snapshot table with its label."""
    from trendlake.functions.columns import year_month
    return (_snap(spark, root).select("published_year", "published_month").distinct()
            .withColumn("year_month", year_month(F.col("published_year"), F.col("published_month"))))


def documents_scan(spark, root):
    """All landed documents flattened as the raw-zone scan gives them, corrupt
    bodies kept in ``_corrupt_record``, schema inferred from all documents."""
    from trendlake.sources.landing import infer_document_schema, scan_documents, with_document_columns
    landing = _landing(spark, root).select("file_path", "batch_date", "body")
    return with_document_columns(scan_documents(landing, infer_document_schema(landing)),
                                 keep=("file_path", "batch_date"))


def lineage_stamped_documents(spark, root, now=DEFAULT_NOW, source="video_api"):
    """Bronze rows of all landed documents: document columns plus lineage."""
    from trendlake.plans.medallion import bronze_rows
    from trendlake.schemas import BRONZE_SCHEMA
    from trendlake.sources.tables import conform
    return conform(bronze_rows(documents_scan(spark, root), now, source), BRONZE_SCHEMA)


def snapshot_table(spark, root):
    """The whole stored snapshot table, conformed to its declared schema."""
    from trendlake.schemas import SILVER_SCHEMA
    from trendlake.sources.tables import conform
    return conform(_snap(spark, root), SILVER_SCHEMA)


def channel_weekly_churn(spark, root):
    return snapshots.weekly_channel_churn(_snap(spark, root))


def video_growth_by_region(spark, root):
    gains = snapshots.view_gain(_snap(spark, root))
    return landing_reports.region_view_growth(_landing(spark, root), gains)


def fetch_gap_report(spark, root):
    return pages.fetch_gaps(_landing(spark, root))


def retry_counter_drift(spark, root):
    return pages.retry_drift(_landing(spark, root))


def title_term_trends(spark, root):
    return text_reports.term_trends(_snap(spark, root))


def reupload_report(spark, root, min_similarity=0.8):
    return reuploads.reuploads(_snap(spark, root), min_similarity)


def description_link_report(spark, root):
    return text_reports.description_links(_landing(spark, root))


def channel_category_mix(spark, root):
    return snapshots.category_mix(_snap(spark, root))


def missing_value_drift(spark, root, days=7):
    return snapshots.missing_values(_snap(spark, root), days)


def view_growth_curve(spark, root):
    return snapshots.growth_curve(_snap(spark, root))
