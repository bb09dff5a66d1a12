"""More jobs compared with brute-force Python on the feed tables."""

import collections
import datetime as dt
import json
import math

import duckdb
import pytest
from trendlake.functions.json_paths import paths_of
from trendlake.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_schema_drift(spark, folder):
    per = {}
    for day, body in duckdb.sql(f"SELECT batch_date, body FROM '{folder}/landing_files.parquet'").fetchall():
        for p in paths_of(body):
            lo, hi, n = per.get(p, (day, day, 0))
            per[p] = (min(lo, day), max(hi, day), n + 1)
    got = {r["field_path"]: (r["first_batch_date"], r["last_batch_date"], r["documents"])
           for r in q.schema_drift_report(spark, folder).collect()}
    assert got == per
    assert "items[].snippet.title" in got and "items[].topicDetails.topicCategories" in got


def test_paths_of_rules():
    # Made-up document for the test.
    doc = json.dumps({"a": None, "b": {"c": [1, 2]}, "d": [{"e": 1}, {"f": {"g": None}}], "h": [[{"i": 1}]]})
    assert paths_of(doc) == ["a", "b", "b.c", "d", "d[].e", "d[].f", "d[].f.g", "h", "h[][].i"]
    assert paths_of("[1]") == [] and paths_of("{broken") == []


def test_channel_latest_totals(spark, folder):
    s = duckdb.sql(f"SELECT * FROM '{folder}/video_snapshots.parquet' WHERE video_id IS NOT NULL AND channel_id IS NOT NULL").df()
    latest = s.sort_values(["_batch_date", "view_count"], ascending=False).drop_duplicates("video_id")
    exp = {}
    for ch, g in latest.groupby("channel_id"):
        last = g._batch_date.max()
        titles = set(s[(s.channel_id == ch) & (s._batch_date == last)].channel_title)
        exp[ch] = (len(g), int(g.view_count.sum()), int(g.like_count.sum()), last, titles)
    got = q.channel_mart_latest_snapshot(spark, folder).collect()
    assert {r["channel_id"] for r in got} == set(exp)
    for r in got:
        e = exp[r["channel_id"]]
        assert (r["videos"], r["total_views"], r["total_likes"], r["last_seen"]) == e[:4]
        assert r["latest_title"] in e[4]


def test_sketch_bounds(spark, folder):
    import re
    lf = duckdb.sql(f"SELECT file_path, body FROM '{folder}/landing_files.parquet'").fetchall()
    files, ids = collections.Counter(), collections.defaultdict(set)
    for path, body in lf:
        region = re.search(r"trending_[^_/]*_([^/]*)_p[0-9]+_[^_/]*$", path).group(1)
        files[region] += 1
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            for it in doc.get("items") or []:
                if isinstance(it, dict) and it.get("id") is not None:
                    ids[region].add(it["id"])
    for r in q.approx_distinct_videos_by_region(spark, folder).collect():
        exact = len(ids[r["region"]])
        assert r["files"] == files[r["region"]]
        assert abs(r["videos_est"] - exact) <= (2 if exact < 100 else 0.02 * exact)
    runs = duckdb.sql(f"SELECT task_key, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d FROM '{folder}/job_runs.parquet' "
                      "WHERE state = 'SUCCESS' AND ended_at IS NOT NULL").fetchall()
    per = collections.defaultdict(list)
    for k, d in runs:
        per[k].append(d)
    for r in q.approx_task_duration_quantiles(spark, folder).collect():
        vals = sorted(per[r["task_key"]])
        n = len(vals)
        assert r["runs"] == n
        for qq, v in ((0.5, r["p50_s"]), (0.95, r["p95_s"])):
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - math.ceil(qq * n)) for k in ranks) <= 0.01 * n + 1
