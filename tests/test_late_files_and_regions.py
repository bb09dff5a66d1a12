"""Reloading days for late files, and the regional listing table."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from brute import items_of, typed
from compare import same_rows
from docs import body, landing
from trendlake.operators.silver import silver_transform
from trendlake.plans import medallion as m
from trendlake.plans import regions
from trendlake.plans.lake import Lake
from trendlake.sources.tables import read_table

NOW = dt.datetime(2024, 3, 9, 6, 0)


def _file(day, region, page, *items, text=None):
    return f"raw/{day}/trending_{day}_{region}_p{page}_aa.json", day, body(*items) if text is None else text


def _snapshots(spark, lake):
    return {(r.video_id, r._batch_date): r.view_count for r in m.read_silver(spark, lake).collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_region_mart_of_the_feed(spark, scratch, data_dir, name):
    """Days merged in two parts and one of them twice give the same mart as all
    listings at once in plain Python."""
    from trendlake.functions.columns import region_of_path
    lake = Lake(scratch, db=f"regions_{name.replace('.', '_')}")
    files = spark.read.parquet(f"{data_dir}/{name}/landing_files.parquet")
    for part in ("landed_at < '2025-01-03'", "landed_at >= '2025-01-03'", "batch_date = '2025-01-02'"):
        regions.merge_listings(spark, lake, files.where(part))
    found = regions.build_region_mart(spark, lake, NOW)

    best, paths = {}, {r[0]: r[1] for r in files.select("file_path", region_of_path("file_path")).collect()}
    for path, day, text in duckdb.sql(f"SELECT file_path, batch_date, body FROM '{data_dir}/{name}/landing_files.parquet'").fetchall():
        for one in (typed(i, day) for i in items_of(text) or []):
            if one["video_id"] is not None:
                order = (-one["view_count"], -one["like_count"], one["channel_id"] is None, one["channel_id"] or "")
                key = (paths[path], day, one["video_id"])
                best[key] = min(best.get(key, (order, one)), (order, one), key=lambda b: b[0])
    groups, where = defaultdict(list), defaultdict(set)
    for (region, day, video), (_, one) in best.items():
        groups[region, day].append(one)
        where[day, video].add(region)
    expected = [(region, day, len(own), len({o["channel_id"] for o in own} - {None}), sum(o["view_count"] for o in own),
                 sum(o["engagement_rate"] for o in own) / len(own), sum(len(where[day, o["video_id"]]) == 1 for o in own), NOW)
                for (region, day), own in groups.items()]
    ok, why = same_rows(found.collect(), expected)
    assert ok, why
    assert read_table(spark, lake.listings).count() == len(best)
