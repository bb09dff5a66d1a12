"""Ranking reports and the compaction plan checked with brute force."""

import datetime as dt

import duckdb
import pytest

from trendlake.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _snaps(folder):
    return duckdb.sql(f"SELECT * FROM '{folder}/video_snapshots.parquet'").df()


def test_engagement_leaders(spark, folder):
    s = _snaps(folder)
    s = s[s.video_id.notna()].copy()
    s["month"] = s._batch_date.str[:7]
    best = s.sort_values("view_count", ascending=False).drop_duplicates(["video_id", "month"])
    qual = best[best.view_count >= 100000]
    got = q.engagement_leaders_by_category(spark, folder).toPandas()
    for (cat, month), g in qual.groupby(["category_id", "month"], dropna=False):
        exp = sorted(g.engagement_rate, reverse=True)[:10]
        mask = (got.month == month) & ((got.category_id == cat) if cat == cat and cat is not None else got.category_id.isna())
        rows = got[mask].sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(exp) + 1))
        assert sorted(rows.engagement_rate, reverse=True) == exp
        assert list(rows.engagement_rate) == sorted(rows.engagement_rate, reverse=True)


def test_top_videos(spark, folder):
    s = _snaps(folder)
    got = [r["view_count"] for r in q.top_videos(spark, folder).collect()]
    assert got == sorted(s.view_count, reverse=True)[:10]


def test_compaction_plan_bins(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    now = dt.datetime(2025, 1, 15, 6)
    small, target = 32 * 1024 * 1024, 128 * 1024 * 1024
    plan = q.compaction_plan(spark, folder).toPandas()
    files = duckdb.sql(f"SELECT path, size_bytes, tracked, added_at, removed_at FROM '{folder}/table_files.parquet'").df()
    info = files.set_index("path")
    assert plan.path.is_unique
    for _, r in plan.iterrows():
        f = info.loc[r.path]
        assert f.tracked and f.size_bytes < small
        assert f.added_at.tz_convert(None) <= now and (f.removed_at is None or f.removed_at != f.removed_at
                                                       or f.removed_at.tz_convert(None) > now)
    for _, g in plan.groupby(["store", "table_name", "partition", "bin"], dropna=False):
        assert len(g) == g.bin_files.iloc[0] >= 2
        assert g.size_bytes.sum() == g.bin_bytes.iloc[0] < target + small
