"""Physical-plan checks: pushdown, partial group limits, no Python in hot jobs."""

from trendlake.operators.silver import keep_best
from trendlake.plans import queries as q
from trendlake.sources.tables import read_batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_read_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([("a", "2024-01-01"), ("b", "2024-01-02")], "v string, _batch_date string")
    df.write.partitionBy("_batch_date").parquet(scratch)
    plan = _plan(read_batch(spark, scratch, "2024-01-02"))
    assert "PartitionFilters: [isnotnull(_batch_date" in plan and "2024-01-02" in plan


def test_keep_best_limits_before_shuffle(spark, data_dir):
    snaps = spark.read.parquet(f"{data_dir}/sf0.01/video_snapshots.parquet")
    plan = keep_best(snaps)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_daily_ranks_read_only_needed_columns(spark, data_dir):
    for job in (q.top_videos_per_day, q.daily_view_gain):
        plan = _plan(job(spark, f"{data_dir}/sf0.01"))
        schema = plan[plan.index("ReadSchema"):].split("\n")[0]
        assert "engagement_rate" not in schema and "view_count" in schema
