"""Landing zone, bronze, upsert, marts publishing and layout, on a temporary lake."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from docs import body, item, landing
from trendlake.functions.canonical_json import canonical_items
from trendlake.operators.silver import silver_transform
from trendlake.plans import medallion as m
from trendlake.plans.lake import Lake
from trendlake.sources.landing import LandingFolderMissing, read_landing, write_landing

NOW = dt.datetime(2025, 1, 1, 6, 0)


def _lf(spark):
    # Made-up landed documents over two days, one with a field the first day lacks.
    d1 = body(item("v1", views="10", title="Tab\there"), item("v2", views="20", title="été 🎉"))
    d2 = body(item("v1", views="30"), item("v3", views="5", topicDetails={"topicCategories": ["x"]}))
    return landing(spark, [("raw/videos/2024-03-06/trending_2024-03-06_US_p1_aa.json", "2024-03-06", d1),
                           ("raw/videos/2024-03-06/trending_2024-03-06_GB_p1_bb.json", "2024-03-06", "{broken"),
                           ("raw/videos/2024-03-07/trending_2024-03-07_US_p1_cc.json", "2024-03-07", d2)])


def test_landing_round_trip_and_scan(spark, scratch):
    lake = Lake(scratch)
    lf = _lf(spark)
    written = {r["file_path"]: r["bytes"] for r in write_landing(lf, lake.landing).collect()}
    for r in lf.collect():
        name = r["file_path"].rsplit("/", 1)[1]
        with open(f"{lake.landing}/{r['batch_date']}/{name}", "rb") as fh:
            data = fh.read()
        assert data == r["body"].encode() and written[r["file_path"]] == len(data)
    scan = {r["file_path"]: r for r in read_landing(spark, lake.landing, "2024-03-06", relative_to=lake.root).collect()}
    good = scan["raw/videos/2024-03-06/trending_2024-03-06_US_p1_aa.json"]
    bad = scan["raw/videos/2024-03-06/trending_2024-03-06_GB_p1_bb.json"]
    assert good["items_json"] == canonical_items(lf.collect()[0]["body"])
    assert json.loads(good["items_json"])[1]["snippet"]["title"] == "été 🎉"
    assert bad["_corrupt_record"] == "{broken" and bad["kind"] is None
    with pytest.raises(LandingFolderMissing):
        read_landing(spark, lake.landing, "1999-01-01")


def test_bronze_appends_and_evolves(spark, scratch):
    lake = Lake(scratch)
    write_landing(_lf(spark), lake.landing).count()
    m.ingest_bronze(spark, lake, ["2024-03-06"], NOW, "api")
    m.ingest_bronze(spark, lake, ["2024-03-07"], NOW, "api")
    m.ingest_bronze(spark, lake, ["2024-03-06"], NOW, "api")
    b = m.read_bronze(spark, lake)
    per_day = {r["_batch_date"]: r["count"] for r in b.groupBy("_batch_date").count().collect()}
    assert per_day == {"2024-03-06": 4, "2024-03-07": 1}
    assert b.schema["_batch_date"].dataType.simpleString() == "string"
    assert spark.table(f"{lake.db}.bronze_raw").count() == 5


def test_upsert_source_wins_and_is_idempotent(spark, scratch):
    lake = Lake(scratch)
    lf = _lf(spark)
    src = silver_transform(lf, NOW)
    m.merge_landed(spark, lake, src)
    first = sorted(tuple(r) for r in m.read_silver(spark, lake).collect())
    lower = src.withColumn("view_count", F.when(F.col("video_id") == "v1", 1).otherwise(F.col("view_count")))
    m.merge_landed(spark, lake, lower)
    m.merge_landed(spark, lake, lower)
    after = {(r["video_id"], r["_batch_date"]): r["view_count"] for r in m.read_silver(spark, lake).collect()}
    assert len(after) == len(first) and after[("v1", "2024-03-07")] == 1


def test_null_target_ids_never_match(spark):
    cols = "video_id string, _batch_date string, view_count long"
    target = spark.createDataFrame([(None, "d", 1), ("a", "d", 5)], cols)
    source = spark.createDataFrame([("a", "d", 2), ("b", "d", 3)], cols)
    got = sorted((tuple(r) for r in m.merge_rows(target, source).collect()), key=str)
    assert got == sorted([(None, "d", 1), ("a", "d", 2), ("b", "d", 3)], key=str)


def test_upsert_moving_all_rows_out_of_a_month(spark, scratch):
    lake = Lake(scratch, db="move_test")
    # Made-up documents: v1 first published in March, then corrected to April.
    first = landing(spark, [("a.json", "2024-03-06", body(item("v1", published="2024-03-05T10:00:00Z")))])
    m.merge_landed(spark, lake, silver_transform(first, NOW))
    moved = landing(spark, [("a.json", "2024-03-06", body(item("v1", views="500", published="2024-04-01T10:00:00Z")))])
    m.merge_landed(spark, lake, silver_transform(moved, NOW))
    rows = m.read_silver(spark, lake).collect()
    assert [(r["video_id"], r["published_month"], r["view_count"]) for r in rows] == [("v1", 4, 500)]
    assert spark.table(f"{lake.db}.silver_videos").count() == 1


def test_document_schema_inference_keeps_awkward_keys(spark):
    from trendlake.sources.landing import infer_document_schema
    # Made-up documents with keys holding spaces, colons, dots and backticks.
    docs = spark.createDataFrame([('{"a b": 1, "c:d": {"x.y": "s"}, "items": [{"id": "v"}]}',),
                                  ('{"`q`": null}',), ("[1, 2]",), ("{broken",)], "body string")
    schema = infer_document_schema(docs)
    assert schema.fieldNames() == ["`q`", "a b", "c:d", "items", "_corrupt_record"]
    assert schema["c:d"].dataType.fieldNames() == ["x.y"]


def test_command_line_lists_landed_days(spark, scratch):
    from trendlake.__main__ import _days
    lake = Lake(scratch)
    write_landing(_lf(spark), lake.landing).count()
    assert _days(spark, lake, None, None) == ["2024-03-06", "2024-03-07"]
    assert _days(spark, lake, "2024-03-07", None) == ["2024-03-07"]
    assert _days(spark, lake, None, "2024-03-06") == ["2024-03-06"]
