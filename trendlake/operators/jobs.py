"""Run-health reports over task runs of the daily job.

A job run is the set of task rows sharing ``parent_run_id`` (a handful of
tasks), so windows partitioned by job run are small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.quantiles import exact_quantiles
from trendlake.functions.columns import first_line, seconds_between
from trendlake.operators.silver import as_timestamp
from trendlake.schemas import JOB_LIMIT_S, TASK_KEYS, TASK_LIMITS_S

FAILED_STATES = ["FAILED", "TIMEDOUT", "CANCELED"]


def task_limit(task_key: Column, default=None) -> Column:
    """Time limit in seconds of a task key; ``default`` for unlimited tasks."""
    expr = F.lit(default).cast("int")
    for key, limit in TASK_LIMITS_S.items():
        expr = F.when(task_key == key, F.lit(limit)).otherwise(expr)
    return expr


def with_effective_date(runs: DataFrame) -> DataFrame:
    """Add ``eff_date``: the run's date parameter, or when that is '' the UTC
    date of the job run's earliest task start."""
    first_start = F.min("started_at").over(Window.partitionBy("parent_run_id"))
    return runs.withColumn("eff_date", F.when(F.col("batch_date") == "", F.date_format(first_start, "yyyy-MM-dd"))
                           .otherwise(F.col("batch_date")))


def job_run_summary(runs: DataFrame) -> DataFrame:
    """One row per job run: name, date parameter, attempt, task count, overall
    state, first start and last end (null while a task has no end)."""
    success_keys = F.count_distinct(F.when((F.col("state") == "SUCCESS") & F.col("task_key").isin(TASK_KEYS),
                                           F.col("task_key")))
    first_bad = F.min_by("state", F.when(F.col("state") != "SUCCESS",
                                         F.struct("started_at", "run_id")))
    g = runs.groupBy("parent_run_id").agg(
        F.first("job_name").alias("job_name"), F.first("batch_date").alias("batch_date"),
        F.first("attempt").alias("attempt"), F.count("*").alias("tasks"),
        success_keys.alias("_ok"), F.max(F.col("state") == "RUNNING").alias("_running"),
        first_bad.alias("_first_bad"),
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("ended_at").isNull()) == 0, F.max("ended_at")).alias("ended_at"))
    state = (F.when(F.col("_ok") == len(TASK_KEYS), F.lit("SUCCESS"))
             .when(F.col("_running"), F.lit("RUNNING")).otherwise(F.col("_first_bad")))
    return g.select("parent_run_id", "job_name", "batch_date", "attempt", "tasks",
                    state.alias("state"), "started_at", "ended_at")


def daily_health(runs: DataFrame) -> DataFrame:
    """Per job and effective date: attempts, whether any run completed all six
    tasks, when the first successful run finished and the latest state."""
    r = with_effective_date(runs)
    per_run = r.groupBy("job_name", "eff_date", "parent_run_id").agg(
        (F.count_distinct(F.when((F.col("state") == "SUCCESS") & F.col("task_key").isin(TASK_KEYS),
                                 F.col("task_key"))) == len(TASK_KEYS)).alias("ok"),
        F.min("started_at").alias("run_start"),
        F.max("ended_at").alias("run_end"),
        F.max_by("state", F.struct("started_at", "run_id")).alias("last_task_state"))
    out = per_run.groupBy("job_name", "eff_date").agg(
        F.count("*").alias("attempts"),
        F.max("ok").alias("succeeded"),
        F.min_by("run_end", F.when(F.col("ok"), F.struct("run_start", "parent_run_id"))).alias("first_success_at"),
        F.max_by("last_task_state", F.struct("run_start", "parent_run_id")).alias("last_state"))
    return out.select("job_name", F.col("eff_date").alias("batch_date"), "attempts", "succeeded",
                      "first_success_at", "last_state")


def timeout_breaches(runs: DataFrame) -> DataFrame:
    """Task runs at or over their limit (or timed out) and job runs spanning at
    least the job limit; rows without an end time are skipped."""
    done = runs.where(F.col("ended_at").isNotNull())
    dur = seconds_between(F.col("started_at"), F.col("ended_at"))
    limit = task_limit(F.col("task_key"))
    tasks = (done.select("run_id", "job_name", "task_key", dur.alias("duration_s"),
                         limit.alias("limit_s"), "state")
             .where((F.col("duration_s") >= F.col("limit_s")) | (F.col("state") == "TIMEDOUT"))
             .select(F.lit("task").alias("scope"), F.col("run_id").alias("id"), "job_name", "task_key",
                     "duration_s", "limit_s", "state"))
    states = job_run_summary(runs).select("parent_run_id", "state")
    spans = (done.groupBy("parent_run_id").agg(
        F.first("job_name").alias("job_name"),
        seconds_between(F.min("started_at"), F.max("ended_at")).alias("duration_s"))
        .where(F.col("duration_s") >= JOB_LIMIT_S)
        .join(states, "parent_run_id", "left")
        .select(F.lit("job").alias("scope"), F.col("parent_run_id").alias("id"), "job_name",
                F.lit(None).cast("string").alias("task_key"), "duration_s",
                F.lit(JOB_LIMIT_S).alias("limit_s"), "state"))
    return tasks.unionByName(spans)


def freshness(runs: DataFrame, target: str = "06:30:00") -> DataFrame:
    """When the marts were first ready per job and effective date, against a
    same-day UTC target time."""
    r = with_effective_date(runs)
    gold_ok = (F.col("task_key") == "gold_build") & (F.col("state") == "SUCCESS")
    g = r.groupBy("job_name", "eff_date").agg(F.min(F.when(gold_ok, F.col("ended_at"))).alias("ready_at"))
    deadline = F.to_timestamp(F.concat(F.col("eff_date"), F.lit(" " + target)))
    late_min = F.floor(seconds_between(deadline, F.col("ready_at")) / 60).cast("long")
    on_time = F.coalesce(F.col("ready_at") <= deadline, F.lit(False))
    return g.select("job_name", F.col("eff_date").alias("batch_date"), "ready_at",
                    on_time.alias("on_time"),
                    F.when(F.col("ready_at").isNull(), F.lit(None).cast("long"))
                    .when(on_time, F.lit(0).cast("long")).otherwise(late_min).alias("minutes_late"))


def _successful_durations(runs: DataFrame) -> DataFrame:
    return (runs.where((F.col("state") == "SUCCESS") & F.col("ended_at").isNotNull())
            .select("task_key", seconds_between(F.col("started_at"), F.col("ended_at")).alias("d")))


def duration_stats(runs: DataFrame) -> DataFrame:
    """Exact per-task duration statistics; ``p50_s`` is the lower median."""
    durations = _successful_durations(runs)
    medians = exact_quantiles(durations, ["task_key"], "d", [0.5]).select(
        F.col("task_key").alias("of"), F.col("quantiles")[0]["low"].alias("p50_s"))
    return durations.groupBy("task_key").agg(
        F.count("*").alias("runs"), F.avg("d").alias("mean_s"), F.min("d").alias("min_s"),
        F.max("d").alias("max_s")).join(medians, F.col("task_key").eqNullSafe(F.col("of"))).drop("of")


def approx_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th and 95th percentile durations per task (a mergeable
    quantile sketch per group, rank error about 1/accuracy)."""
    return _successful_durations(runs).groupBy("task_key").agg(
        F.count("*").alias("runs"),
        F.percentile_approx("d", [0.5, 0.95], accuracy).alias("q")).select(
        "task_key", "runs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"))


def failure_groups(runs: DataFrame) -> DataFrame:
    """Failed task runs grouped by task, state and first error line."""
    f = runs.where(F.col("state").isin(FAILED_STATES)).withColumn("error_head", first_line(F.col("error_message")))
    return f.groupBy("task_key", "state", "error_head").agg(
        F.count("*").alias("runs"), F.count_distinct("job_name").alias("jobs"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))


def stuck(runs: DataFrame, now) -> DataFrame:
    """Task runs still running past their limit (3,600 s when a task has none)
    as of ``now``."""
    now_c = as_timestamp(now)
    elapsed = seconds_between(F.col("started_at"), now_c)
    return (runs.where((F.col("state") == "RUNNING") & F.col("ended_at").isNull()
                       & (F.col("started_at") <= now_c))
            .select("run_id", "job_name", "task_key", "started_at", elapsed.alias("elapsed_s"),
                    task_limit(F.col("task_key"), JOB_LIMIT_S).alias("_limit"))
            .where(F.col("elapsed_s") > F.col("_limit")).drop("_limit"))
