"""Expected results stated as SQL (DuckDB dialect), used to test some jobs.

Each file in ``operators/sql`` computes one job's result over the feed
tables registered as views under their own names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"

# Job name -> file computing the same result.
EXPECTED_SQL_FILES = {
    "gold_top_channels": "channel_mart.sql",
    "gold_trending_monthly": "monthly_mart.sql",
    "gold_category_stats": "category_mart.sql",
    "gold_daily_summary": "daily_mart.sql",
    "latest_batch_summary": "latest_batch.sql",
    "category_daily_share": "category_share.sql",
    "channel_title_history": "title_history.sql",
    "trending_streaks": "trending_streaks.sql",
    "snapshot_day_diff": "day_diff.sql",
    "channel_rolling_7day_reach": "rolling_reach.sql",
    "alert_activity_failed": "alert_activity_failed.sql",
    "alert_capacity": "alert_capacity.sql",
    "capacity_daily_peak": "capacity_daily.sql",
    "late_sample_report": "late_samples.sql",
    "metric_duplicate_report": "duplicate_report.sql",
    "retention_candidates": "retention.sql",
    "storage_by_table": "by_table.sql",
    "compaction_candidates": "fragmented_partitions.sql",
    "run_duration_stats": "duration_stats.sql",
    "stuck_runs": "stuck.sql",
    "freshness_sla": "freshness.sql",
    "region_reach": "landed_items_region_reach.sql",
    "duplicate_observation_report": "landed_duplicates.sql",
    "stage_row_counts": "landed_stage_counts.sql",
    "bronze_not_empty_check": "landed_not_empty.sql",
    "counter_parse_failures": "landed_counter_failures.sql",
    "corrupt_document_report": "landed_corrupt_documents.sql",
    "job_run_board": "job_run_board.sql",
    "storage_growth_daily": "storage_growth.sql",
    "daily_health_check": "daily_health.sql",
    "task_timeout_breaches": "timeout_breaches.sql",
    "channel_weekly_churn": "weekly_channel_churn.sql",
    "video_growth_by_region": "region_view_growth.sql",
}


def expected_sql(name: str) -> str:
    return (SQL_DIR / EXPECTED_SQL_FILES[name]).read_text()
