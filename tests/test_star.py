"""The star schema: every fact meets one row of each dimension."""

import pytest

from trendlake.plans import star
from trendlake.plans.lake import Lake
from trendlake.plans.record import current
from trendlake.schemas import SILVER_SCHEMA
from trendlake.sources.tables import feed_table

TABLES = {star.FACTS, *star.DIMENSIONS}


def _lake(scratch):
    return Lake(scratch, db="star_" + scratch[-8:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_snapshots(spark, data_dir, scratch, folder):
    snapshots = feed_table(spark, f"{data_dir}/{folder}", "video_snapshots")
    lake = _lake(scratch)
    report = {r.table_name: (r.rows, r.total_views) for r in star.publish_star(spark, lake, snapshots).collect()}
    rows = snapshots.select("video_id", "channel_id", "category_id", "_batch_date", "view_count").collect()
    best = {}
    for r in rows:
        best[r.video_id, r._batch_date] = max(r.view_count, best.get((r.video_id, r._batch_date), 0))
    assert report[star.FACTS] == (len(best), sum(best.values()))
    for name, column in [("dim_video", "video_id"), ("dim_channel", "channel_id"), ("dim_category", "category_id")]:
        assert report[name] == (len({r[column] for r in rows} - {None}) + 1, sum(best.values()))
    assert report["dim_date"][1] == sum(best.values())
    repeated = star.publish_star(spark, lake, snapshots.union(snapshots))
    assert {r.table_name: (r.rows, r.total_views) for r in repeated.collect()} == report
    assert set(current(spark, lake)) == TABLES
    joined = spark.sql(f"SELECT sum(view_count) FROM {lake.db}.fact_video_day JOIN {lake.db}.dim_channel USING (channel_key)")
    assert joined.first()[0] == sum(best.values())


def _snapshots(spark, rows):
    """Made-up rows of (video, channel, category, day, views, title)."""
    names = ["video_id", "channel_id", "category_id", "_batch_date", "view_count", "video_title"]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(f) for f in SILVER_SCHEMA.names) for r in rows], SILVER_SCHEMA)


def test_missing_ids_titles_and_days(spark, scratch):
    rows = [("unknown", "c", "1", "2024-02-27", 5, "old"), ("unknown", "c", None, "2024-03-02", 3, "new"),
            (None, None, "1", "2024-03-02", 7, "x"), ("", "C", "1", "2024-03-02", 11, None)]
    lake = _lake(scratch)
    report = {r.table_name: (r.rows, r.total_views) for r in star.publish_star(spark, lake, _snapshots(spark, rows)).collect()}
    assert report == {"fact_video_day": (4, 26), "dim_video": (3, 26), "dim_channel": (3, 26), "dim_category": (2, 26),
                      "dim_date": (5, 26)}
    titles = {r.video_key: r.video_title for r in spark.table(f"{lake.db}.dim_video").collect()}
    assert titles == {"id:unknown": "new", "unknown": None, "id:": None}


def test_no_snapshots(spark, scratch):
    report = {r.table_name: (r.rows, r.total_views) for r in star.publish_star(spark, _lake(scratch), _snapshots(spark, [])).collect()}
    assert report == {"fact_video_day": (0, 0), "dim_video": (1, 0), "dim_channel": (1, 0), "dim_category": (1, 0), "dim_date": (0, 0)}


def test_nothing_is_published_when_a_fact_finds_no_row(spark, scratch, monkeypatch):
    lake = _lake(scratch)
    rows = _snapshots(spark, [("a", "c", "1", "2024-02-27", 5, "t")])
    star.publish_star(spark, lake, rows)
    before = current(spark, lake)
    built = star.star_tables
    monkeypatch.setattr(star, "star_tables", lambda s: {**built(s), "dim_channel": built(s)["dim_channel"].limit(0)})
    with pytest.raises(star.MissingDimensionRows):
        star.publish_star(spark, lake, rows)
    assert current(spark, lake) == before
