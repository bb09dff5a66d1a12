"""Reports checked against brute-force answers on the feed tables."""

import math

import pytest

from trendlake.operators import alerts, approx, jobs, snapshots
from trendlake.operators.silver import keep_best
from trendlake.sources.tables import feed_table


@pytest.fixture(scope="module")
def snaps(spark, data_dir):
    return feed_table(spark, f"{data_dir}/sf0.01", "video_snapshots")


@pytest.fixture(scope="module")
def snaps_pd(snaps):
    return snaps.toPandas()


def test_dedup_keeps_max_views(snaps, snaps_pd):
    got = keep_best(snaps).select("video_id", "_batch_date", "view_count").toPandas()
    exp = snaps_pd.groupby(["video_id", "_batch_date"], dropna=False)["view_count"].max().reset_index()
    assert len(got) == len(exp)
    m = got.merge(exp, on=["video_id", "_batch_date"], suffixes=("", "_e"))
    assert (m["view_count"] == m["view_count_e"]).all()


def test_top_per_day_brute_force(snaps, snaps_pd):
    got = snapshots.top_per_day(snaps).toPandas()
    best = snaps_pd[snaps_pd.video_id.notna()].groupby(["video_id", "_batch_date"])["view_count"].max().reset_index()
    for day, g in best.groupby("_batch_date"):
        exp = sorted(g["view_count"], reverse=True)[:10]
        assert sorted(got[got._batch_date == day]["view_count"], reverse=True) == exp


def test_heavy_channels_bounds(snaps, snaps_pd):
    got = {r["channel_id"]: r["rows_est"] for r in approx.heavy_channels(snaps).collect()}
    counts = snaps_pd[snaps_pd.channel_id.notna()].groupby("channel_id").size()
    n = counts.sum()
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_quantiles_rank_error(snaps, snaps_pd):
    for r in approx.view_quantiles(snaps).collect():
        g = snaps_pd[snaps_pd.category_id.isna()] if r["category_id"] is None else snaps_pd[snaps_pd.category_id == r["category_id"]]
        vals = sorted(g["view_count"])
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_distinct_channel_estimates(snaps, snaps_pd):
    exact = snaps_pd.groupby("_batch_date")["channel_id"].nunique()
    for r in approx.unique_channels_daily(snaps).collect():
        e = exact[r["_batch_date"]]
        assert abs(r["unique_channels_est"] - e) <= (2 if e < 100 else 0.02 * e)


def test_sample_is_reproducible_and_sized(snaps):
    a = snapshots.sample_rows(snaps, 0.1, 7)
    n, k = snaps.count(), a.count()
    assert abs(k - n * 0.1) <= 5 * math.sqrt(n * 0.1 * 0.9)
    assert a.exceptAll(snapshots.sample_rows(snaps, 0.1, 7)).isEmpty()


def test_capacity_exactly_at_threshold_does_not_fire(spark):
    import datetime as dt
    rows = [("acct", "UsedCapacity", dt.datetime(2024, 1, 1, h), 4294967296.0, "Bytes", dt.datetime(2024, 1, 1, h))
            for h in range(3)]
    m = spark.createDataFrame(rows, "resource_id string, metric string, ts timestamp, value double, unit string, received_at timestamp")
    assert alerts.threshold_alerts(m, alerts.RULES["capacity"]).isEmpty()


def test_incidents_chain_touching_windows(spark):
    import datetime as dt
    def t(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    rows = [("r", "x", t(0), t(15), 1.0, 1), ("r", "x", t(15), t(30), 3.0, 1), ("r", "x", t(40), t(55), 2.0, 1)]
    df = spark.createDataFrame(rows, "rule string, resource_id string, window_start timestamp, window_end timestamp, value double, severity int")
    got = sorted((r["started_at"], r["windows"], r["peak_value"]) for r in alerts.incidents(df).collect())
    assert got == [(t(0), 2, 3.0), (t(40), 1, 2.0)]


def test_job_board_states(spark):
    import datetime as dt
    def ts(minute):
        return dt.datetime(2025, 1, 1, 6, minute)

    keys = ["fetch_trending", "land_raw", "bronze_ingest", "silver_transform", "gold_build", "optimize_tables"]
    rows = [(i, 1, "job", k, "", 1, "SUCCESS", ts(i), ts(i + 1), None) for i, k in enumerate(keys)]
    rows += [(10, 2, "job", "fetch_trending", "", 2, "SUCCESS", ts(0), ts(1), None),
             (11, 2, "job", "land_raw", "", 2, "FAILED", ts(1), ts(2), "boom\nmore"),
             (12, 2, "job", "bronze_ingest", "", 2, "SKIPPED", ts(2), ts(2), None)]
    df = spark.createDataFrame(rows, "run_id long, parent_run_id long, job_name string, task_key string, batch_date string, attempt int, state string, started_at timestamp, ended_at timestamp, error_message string")
    board = {r["parent_run_id"]: r["state"] for r in jobs.job_run_summary(df).collect()}
    assert board == {1: "SUCCESS", 2: "FAILED"}
    causes = jobs.failure_groups(df).collect()
    assert [(c["task_key"], c["error_head"]) for c in causes] == [("land_raw", "boom")]
    health = jobs.daily_health(df).first()
    assert health["attempts"] == 2 and health["succeeded"] and health["batch_date"] == "2025-01-01"


def test_capacity_forecast_finds_the_crossing(spark):
    import datetime as dt
    from trendlake.operators.forecast import capacity_trend
    gib4 = 4294967296.0
    start = dt.datetime(2024, 1, 1)
    rows = []
    # Made-up accounts: one rising 1 MB per hour from 4 GiB - 100 MB, one
    # already above the level, one falling.
    for h in range(48):
        t = start + dt.timedelta(hours=h)
        rows.append(("rising", "UsedCapacity", t, gib4 - 100e6 + 1e6 * h, "Bytes", t))
        rows.append(("above", "UsedCapacity", t, gib4 + 5e6, "Bytes", t))
        rows.append(("falling", "UsedCapacity", t, gib4 - 1e6 * h, "Bytes", t))
    m = spark.createDataFrame(rows, "resource_id string, metric string, ts timestamp, value double, unit string, received_at timestamp")
    got = {r["resource_id"]: r for r in capacity_trend(m).collect()}
    rising = got["rising"]
    assert abs(rising["slope_bytes_per_hour"] - 1e6) < 1e-3
    # The 6-hour mean reaches 4 GiB when its midpoint does: 100 h + 3 h after start.
    assert abs(rising["forecast_breach_at"] - (start + dt.timedelta(hours=103))) < dt.timedelta(minutes=1)
    assert got["above"]["forecast_breach_at"] == got["above"]["last_sample_at"]
    assert got["falling"]["forecast_breach_at"] is None
