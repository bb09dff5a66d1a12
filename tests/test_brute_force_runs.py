"""Job-run and snapshot reports compared with brute-force pandas."""

import datetime as dt
import math

import duckdb
import pytest

from trendlake.plans import queries as q

KEYS = ["fetch_trending", "land_raw", "bronze_ingest", "silver_transform", "gold_build", "optimize_tables"]
LIMITS = {"bronze_ingest": 600, "silver_transform": 900, "gold_build": 600, "optimize_tables": 600}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _df(folder, table):
    return duckdb.sql(f"SELECT * FROM '{folder}/{table}.parquet'").df()


def _naive(ts):
    if ts is None or (isinstance(ts, float) and math.isnan(ts)):
        return None
    import pandas as pd
    if ts is pd.NaT:
        return None
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime() if ts.tzinfo else ts.to_pydatetime()


def _runs(folder):
    import pandas as pd
    r = _df(folder, "job_runs")
    first = r.groupby("parent_run_id")["started_at"].transform("min")
    r["eff"] = r["batch_date"].where(r["batch_date"] != "", first.dt.tz_convert("UTC").dt.strftime("%Y-%m-%d"))
    r["dur"] = (r["ended_at"] - r["started_at"]) / pd.Timedelta(seconds=1)
    return r


def test_job_board_and_health(spark, folder):
    r = _runs(folder)
    board = {}
    for pid, g in r.groupby("parent_run_id"):
        ok = all(((g.task_key == k) & (g.state == "SUCCESS")).any() for k in KEYS)
        bad = g[g.state != "SUCCESS"].sort_values(["started_at", "run_id"])
        state = "SUCCESS" if ok else ("RUNNING" if (g.state == "RUNNING").any() else bad.state.iloc[0])
        ended = None if g.ended_at.isna().any() else _naive(g.ended_at.max())
        board[pid] = (g.job_name.iloc[0], len(g), state, _naive(g.started_at.min()), ended, ok,
                      g.eff.iloc[0], _naive(g.ended_at.max()), g.sort_values(["started_at", "run_id"]).state.iloc[-1])
    got = {x["parent_run_id"]: (x["job_name"], x["tasks"], x["state"], x["started_at"], x["ended_at"])
           for x in q.job_run_board(spark, folder).collect()}
    assert got == {k: v[:5] for k, v in board.items()}
    health = {}
    for (job, eff), pids in _group(board):
        runs = sorted(pids, key=lambda p: (board[p][3], p))
        okr = [p for p in runs if board[p][5]]
        health[(job, eff)] = (len(runs), bool(okr), board[okr[0]][7] if okr else None, board[runs[-1]][8])
    got = {(x["job_name"], x["batch_date"]): (x["attempts"], x["succeeded"], x["first_success_at"], x["last_state"])
           for x in q.daily_health_check(spark, folder).collect()}
    assert got == health


def _group(board):
    import collections
    g = collections.defaultdict(list)
    for pid, v in board.items():
        g[(v[0], v[6])].append(pid)
    return g.items()


def test_timeouts_and_failures(spark, folder):
    r = _runs(folder)
    done = r[r.ended_at.notna()]
    exp = set()
    for _, x in done.iterrows():
        lim = LIMITS.get(x.task_key)
        if (lim is not None and x.dur >= lim) or x.state == "TIMEDOUT":
            exp.add(("task", x.run_id, round(x.dur, 6)))
    for pid, g in done.groupby("parent_run_id"):
        span = (g.ended_at.max() - g.started_at.min()).total_seconds()
        if span >= 3600:
            exp.add(("job", pid, round(span, 6)))
    got = {(x["scope"], x["id"], round(x["duration_s"], 6)) for x in q.task_timeout_breaches(spark, folder).collect()}
    assert got == exp
    f = r[r.state.isin(["FAILED", "TIMEDOUT", "CANCELED"])].copy()
    f["head"] = f.error_message.fillna("").map(lambda s: s.replace("\r", "\n").split("\n")[0].strip())
    exp = {(k[0], k[1], k[2]): (len(g), g.job_name.nunique()) for k, g in f.groupby(["task_key", "state", "head"])}
    got = {(x["task_key"], x["state"], x["error_head"]): (x["runs"], x["jobs"]) for x in q.failure_causes(spark, folder).collect()}
    assert got == exp


def test_snapshot_reports(spark, folder):
    s = _df(folder, "video_snapshots")
    s = s[s.video_id.notna()]
    best = s.sort_values("view_count", ascending=False).drop_duplicates(["video_id", "_batch_date"])
    latest = {}
    for vid, g in best.groupby("video_id"):
        g = g.sort_values("_batch_date")
        latest[vid] = (g._batch_date.iloc[-1], g.view_count.iloc[-1], g._batch_date.iloc[0], len(g))
    got = {x["video_id"]: (x["_batch_date"], x["view_count"], x["first_batch_date"], x["days_observed"])
           for x in q.video_latest_snapshot(spark, folder).collect()}
    assert got == latest
    gains = {}
    for vid, g in best.sort_values("_batch_date").groupby("video_id"):
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            gains[(vid, b._16)] = (a._16, b.view_count - a.view_count)
    got = {(x["video_id"], x["_batch_date"]): (x["previous_batch_date"], x["view_gain"])
           for x in q.daily_view_gain(spark, folder).collect()}
    assert got == gains
    allowed = {}
    for vid, g in s.groupby("video_id"):
        first = g._batch_date.min()
        dates = {getattr(d, "date", lambda d=d: d)() for d in g[(g._batch_date == first) & g.published_date.notna()].published_date}
        allowed[vid] = (first, {(dt.date.fromisoformat(first) - d).days for d in dates} or {None})
    got = {x["video_id"]: (x["first_batch_date"], x["lag_days"]) for x in q.publication_to_trend_lag(spark, folder).collect()}
    assert set(got) == set(allowed)
    assert all(got[v][0] == allowed[v][0] and got[v][1] in allowed[v][1] for v in got)
