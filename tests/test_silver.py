"""Typing, cleaning and de-duplication of landed items."""

import datetime as dt
import json

from docs import body, item, landing
from trendlake.operators.landing_reports import corrupt_documents, counter_failures, stage_counts
from trendlake.operators.silver import silver_transform

NOW = dt.datetime(2025, 1, 1, 6, 0)


def rows_by_id(df):
    return {r["video_id"]: r for r in df.collect()}


def test_keeps_highest_views_per_video_and_day(spark):
    lf = landing(spark, [("a.json", "2024-03-06", body(item("v1", views="10"), item("v1", views="20"))),
                         ("b.json", "2024-03-06", body(item("v1", views="15"))),
                         ("c.json", "2024-03-07", body(item("v1", views="30")))])
    out = silver_transform(lf, NOW).collect()
    got = sorted((r["video_id"], r["_batch_date"], r["view_count"]) for r in out)
    assert got == [("v1", "2024-03-06", 20), ("v1", "2024-03-07", 30)]


def test_tied_views_pick_the_same_row_in_any_order(spark):
    items = [item("v1", views="50", title=f"T{i}") for i in range(6)]
    winners = set()
    for order in (items, items[::-1], items[2:] + items[:2]):
        lf = landing(spark, [("a.json", "2024-03-06", body(*order))])
        winners.add(silver_transform(lf, NOW).first()["video_title"])
    assert len(winners) == 1


def test_counters_titles_dates_and_defaults(spark):
    lf = landing(spark, [("a.json", "2024-03-06", body(
        item("v1", views="n/a", likes="5", title=" First clip ", channel_title="\tTabbed "),
        item("v2", views="2000", likes=None, comments=None, definition=None),
        item("v3", views="99999999999999999999", published="2024-03-05T10:00:00.5Z"),
        item("v4", views="+12", likes="-3", published="unknown"),
        item("v5", views=" 7", published="2024-02-30T10:00:00Z")))])
    r = rows_by_id(silver_transform(lf, NOW))
    assert r["v1"]["view_count"] == 0 and r["v1"]["engagement_rate"] == 5000.0
    assert r["v1"]["video_title"] == "First clip" and r["v1"]["channel_title"] == "\tTabbed"
    assert r["v1"]["published_at"] == dt.datetime(2024, 3, 5, 10, 0)
    assert (r["v1"]["published_year"], r["v1"]["published_month"]) == (2024, 3)
    assert r["v2"]["like_count"] == 0 and r["v2"]["comment_count"] == 0 and r["v2"]["definition"] == "unknown"
    assert r["v3"]["view_count"] == 0 and r["v3"]["published_at"] is None and r["v3"]["published_date"] is None
    assert r["v4"]["view_count"] == 12 and r["v4"]["like_count"] == -3 and r["v4"]["published_year"] is None
    assert r["v5"]["view_count"] == 0 and r["v5"]["published_at"] is None


def test_rate_rounds_half_up(spark):
    lf = landing(spark, [("a.json", "2024-03-06", body(item("v1", views="2000", likes="50"),
                                                       item("v2", views="3", likes="1")))])
    r = rows_by_id(silver_transform(lf, NOW))
    assert r["v1"]["engagement_rate"] == 25.0
    assert r["v2"]["engagement_rate"] == 333.3333


def test_broken_documents_yield_no_rows_and_are_reported(spark):
    # Deliberately broken documents, made up for the test.
    truncated = body(item("v1"))[:40]
    lf = landing(spark, [("t.json", "2024-03-06", truncated), ("e.json", "2024-03-06", ""),
                         ("w.json", "2024-03-06", "  \n"), ("n.json", "2024-03-06", "[1, 2]"),
                         ("x.json", "2024-03-06", json.dumps({"error": {"code": 403, "message": "quota"}})),
                         ("z.json", "2024-03-06", body()), ("ok.json", "2024-03-06", body(item("v9", views="1"))),
                         ("both.json", "2024-03-06", body(item("v8", views="2"), error={"code": 500}))])
    assert sorted(r["video_id"] for r in silver_transform(lf, NOW).collect()) == ["v8", "v9"]
    reasons = {r["file_path"]: r["reason"] for r in corrupt_documents(lf).collect()}
    assert reasons == {"t.json": "malformed", "e.json": "empty", "w.json": "empty", "n.json": "not_object",
                       "x.json": "api_error", "z.json": "no_items"}
    counts = stage_counts(lf).first()
    assert (counts["raw_files"], counts["bronze_rows"], counts["exploded_items"], counts["deduplicated_rows"]) == (8, 7, 2, 2)


def test_null_ids_form_one_group_per_day(spark):
    lf = landing(spark, [("a.json", "2024-03-06", body(item(None, views="1"), item(None, views="9"))),
                         ("b.json", "2024-03-07", body(item(None, views="4")))])
    got = sorted((r["_batch_date"], r["view_count"]) for r in silver_transform(lf, NOW).collect())
    assert got == [("2024-03-06", 9), ("2024-03-07", 4)]


def test_counter_failures_keep_raw_text(spark):
    lf = landing(spark, [("a.json", "2024-03-06", body(item("v1", views="n/a", likes=" 5"),
                                                       item("v2", views="12", comments="1.5")))])
    got = sorted((r["field"], r["raw_value"], r["occurrences"]) for r in counter_failures(lf).collect())
    assert got == [("commentCount", "1.5", 1), ("likeCount", " 5", 1), ("viewCount", "n/a", 1)]
