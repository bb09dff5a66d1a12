"""Windowed threshold alerts and metric-quality reports.

Each alert rule is a sliding event-time window aggregate per resource,
followed by a threshold filter.  The same function serves a batch table and
a stream: on a stream it adds a watermark and emits each window once it is
closed.  Exact re-delivered samples are removed first so they never count
twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GIB4 = 4294967296.0

METRIC_COLUMNS = ["resource_id", "metric", "ts", "value", "unit", "received_at"]
ALERT_COLUMNS = ["resource_id", "window_start", "window_end", "value", "severity"]


@dataclass(frozen=True)
class AlertRule:
    """A metric alert: ``agg`` of ``metric`` over sliding windows above ``threshold``."""
    name: str
    metric: str
    agg: str
    window: str
    slide: str
    threshold: float
    severity: int


# The four monitored rules: failed runs, successful runs, failed activities
# (sum over 15 minutes every 5 minutes, above 0) and used capacity (mean over
# 6 hours every hour, above 4 GiB).
RULES = {
    "run_failed": AlertRule("run_failed", "PipelineFailedRuns", "sum", "15 minutes", "5 minutes", 0.0, 1),
    "run_succeeded": AlertRule("run_succeeded", "PipelineSucceededRuns", "sum", "15 minutes", "5 minutes", 0.0, 3),
    "activity_failed": AlertRule("activity_failed", "ActivityFailedRuns", "sum", "15 minutes", "5 minutes", 0.0, 1),
    "capacity": AlertRule("capacity", "UsedCapacity", "avg", "6 hours", "1 hour", GIB4, 2),
}


def distinct_samples(metrics: DataFrame) -> DataFrame:
    """Samples with exact re-deliveries (equal in all six columns) collapsed."""
    return metrics.select(*METRIC_COLUMNS).dropDuplicates()


def threshold_alerts(metrics: DataFrame, rule: AlertRule, dedupe: bool = True) -> DataFrame:
    """Firing windows of one rule: ``(resource_id, window_start, window_end,
    value, severity)``, one row per resource and window above the threshold."""
    m = metrics.where((F.col("metric") == rule.metric) & F.col("value").isNotNull())
    if dedupe:
        m = distinct_samples(m)
    agg = F.sum("value") if rule.agg == "sum" else F.avg("value")
    out = (m.groupBy("resource_id", F.window("ts", rule.window, rule.slide).alias("w"))
           .agg(agg.alias("value"))
           .where(F.col("value") > F.lit(rule.threshold)))
    return out.select("resource_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "value",
                      F.lit(rule.severity).cast("int").alias("severity"))


def _seconds(text: str) -> int:
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    n, unit = text.split()
    return int(n) * units[unit.lower().rstrip("s")]


def all_alerts(metrics: DataFrame) -> DataFrame:
    """Firing windows of every rule, labelled with the rule name.

    One pass for all rules: samples are de-duplicated once, each sample is
    expanded to the sliding windows of its own rule (window starts are
    multiples of the rule's slide since the epoch, as with ``window``), and
    one aggregation keyed by (rule, resource, window) serves every rule.
    The threshold filter reads aggregate outputs, so it stays above the
    aggregation."""
    rules = list(RULES.values())
    samples = distinct_samples(metrics.where(F.col("metric").isin([r.metric for r in rules])
                                             & F.col("value").isNotNull()))

    def per_rule(attr):
        expr = None
        for r in rules:
            expr = (F.when(F.col("metric") == r.metric, F.lit(attr(r))) if expr is None
                    else expr.when(F.col("metric") == r.metric, F.lit(attr(r))))
        return expr

    size, slide = per_rule(lambda r: _seconds(r.window)), per_rule(lambda r: _seconds(r.slide))
    t = F.unix_seconds("ts")
    last = t - F.pmod(t, slide)
    starts = F.transform(F.sequence(F.lit(0), F.floor(size / slide).cast("int") - 1), lambda i: last - i * slide)
    expanded = samples.select("metric", "resource_id", "value", size.alias("_size"),
                              F.explode(starts).alias("_s"))
    g = expanded.groupBy("metric", "resource_id", "_s", "_size").agg(
        F.sum("value").alias("_sum"), F.avg("value").alias("_avg"))
    is_sum = per_rule(lambda r: r.agg == "sum")
    value = F.when(is_sum, F.col("_sum")).otherwise(F.col("_avg"))
    return (g.select(per_rule(lambda r: r.name).alias("rule"), "resource_id",
                     F.timestamp_seconds("_s").alias("window_start"),
                     F.timestamp_seconds(F.col("_s") + F.col("_size")).alias("window_end"),
                     value.alias("value"), per_rule(lambda r: r.severity).cast("int").alias("severity"),
                     per_rule(lambda r: r.threshold).alias("_thr"))
            .where(F.col("value") > F.col("_thr")).drop("_thr"))


def incidents(alerts: DataFrame) -> DataFrame:
    """Chain firing windows that overlap or touch into incidents per rule and
    resource.  Windows are already aggregated (at most one per slide step per
    resource), so each (rule, resource) partition is bounded by time span,
    not by data volume."""
    keys = ["rule", "resource_id"]
    w = Window.partitionBy(*keys).orderBy("window_start", "window_end")
    prev_end = F.max("window_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = alerts.withColumn("_new", F.when(prev_end.isNull() | (F.col("window_start") > prev_end), 1)
                                .otherwise(0))
    numbered = flagged.withColumn("_inc", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "_inc").agg(
        F.min("window_start").alias("started_at"), F.max("window_end").alias("ended_at"),
        F.count("*").alias("windows"), F.max("value").alias("peak_value"),
        F.first("severity").alias("severity"))
        .drop("_inc"))


def late_samples(metrics: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Per metric: samples, samples later than ``delay``, and the largest delay
    in whole seconds (negative delays count as 0)."""
    delay_s = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    bound = _interval_seconds(delay)
    m = metrics.select("metric", delay_s.alias("d"))
    return m.groupBy("metric").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("d") > F.lit(bound)).alias("late_samples"),
        F.greatest(F.floor(F.max("d")), F.lit(0)).cast("long").alias("max_delay_seconds"))


def _interval_seconds(text: str) -> float:
    """Seconds of a duration such as ``'90 minutes'`` or ``'2 hours'``."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    n, unit = text.split()
    unit = unit.lower().rstrip("s")
    return float(n) * units[unit]


def duplicate_report(metrics: DataFrame) -> DataFrame:
    """Re-delivered rows and conflicting samples per resource and metric.

    Three reducing aggregations: exact rows with their multiplicity, then
    per timestamp, then per resource and metric.
    """
    exact = metrics.groupBy(*METRIC_COLUMNS).agg(F.count("*").alias("n"))
    per_ts = exact.groupBy("resource_id", "metric", "ts").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"),
        F.count_distinct("value").alias("values"))
    out = per_ts.groupBy("resource_id", "metric").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count_if(F.col("values") >= 2).alias("conflicting_samples"))
    return out.select("resource_id", "metric", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "conflicting_samples")


def capacity_daily(metrics: DataFrame, threshold: float = GIB4) -> DataFrame:
    """Daily peak, mean and sample count of used bytes per account, with the
    number of distinct UTC hours holding a value above ``threshold``."""
    m = distinct_samples(metrics.where((F.col("metric") == "UsedCapacity") & F.col("value").isNotNull()))
    return m.groupBy("resource_id", F.to_date("ts").alias("day")).agg(
        F.max("value").alias("max_bytes"), F.avg("value").alias("mean_bytes"),
        F.count("*").alias("samples"),
        F.count_distinct(F.when(F.col("value") > threshold, F.date_trunc("hour", "ts"))).alias("hours_over"))
