"""No rows are lost or doubled: odd documents, interrupted runs, rewrites."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from docs import body, item, landing
from trendlake.operators.forecast import DAY, fit_growth, forecast_views, growth_pairs, video_series
from trendlake.operators.landing_reports import corrupt_documents
from trendlake.operators.silver import silver_transform
from trendlake.operators.snapshots import merge_changes, sample_rows
from trendlake.plans import medallion as m
from trendlake.plans.lake import Lake
from trendlake.schemas import SILVER_SCHEMA
from trendlake.session import configure
from trendlake.sources.landing import write_landing
from trendlake.sources.tables import conform, feed_table

NOW = dt.datetime(2024, 3, 9, 6, 0)
PATH = "raw/videos/{d}/trending_{d}_US_p{k}_aa.json"


def _odd_documents():
    """Made-up bodies with one oddity each: (body, ids of its items, why it has none)."""
    good = json.loads(body(item("v1", views="12")))
    return [
        (json.dumps({**good, "pageInfo": {"totalResults": "n/a"}}), ["v1"], None),
        (json.dumps({**good, "pageInfo": 3, "kind": {"x": 1}}), ["v1"], None),
        (json.dumps({**good, "error": {"code": "quotaExceeded"}}), ["v1"], None),
        (json.dumps({**good, "error": {"code": 403}}), ["v1"], None),
        (json.dumps(good) + " xyz", [], "malformed"),
        (json.dumps(good) * 2, [], "malformed"),
        (json.dumps([good]), [], "not_object"),
        (body(item("v1", views="12\n")), ["v1"], None),
        (body(item("v1", title="half \ud83d")), ["v1"], None),
    ]


@pytest.fixture(scope="module")
def snaps(spark, data_dir):
    return conform(feed_table(spark, f"{data_dir}/sf0.01", "video_snapshots"), SILVER_SCHEMA)


def _rows_per_shuffle(df):
    """How many rows each shuffle writes when ``df`` is computed."""
    df.collect()
    rows, nodes = {}, [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if "QueryStage" in node.getClass().getSimpleName():
            node = node.plan()
        if node.nodeName() == "Exchange":
            rows[node.id()] = node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return list(rows.values())


def _landed(spark, lake):
    rows = landing(spark, [(PATH.format(d=f"2024-03-0{k}", k=1), f"2024-03-0{k}", body(item("v1", views=str(k)), item(f"w{k}")))
                           for k in (5, 6, 7)])
    write_landing(rows, lake.landing).count()
    return m.landed_days(rows)


def test_python_workers_get_large_documents_in_small_batches(spark):
    configure(spark)
    documents = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("body"))

    def sizes(batches):
        for batch in batches:
            yield batch.body.str.len().agg(["sum"]).to_frame("size")

    got = [r.size for r in documents.mapInPandas(sizes, "size long").collect()]
    assert sum(got) == 24 << 20 and max(got) <= 8 << 20


def test_a_merge_shuffles_only_rows_of_its_days(spark, scratch, monkeypatch):
    lake = Lake(scratch, db="merge_by_day")
    rows = landing(spark, [(PATH.format(d=f"2024-03-0{k}", k=1), f"2024-03-0{k}", body(item("v1", views=str(k)), item(f"w{k}")))
                           for k in (5, 6)])
    m.merge_landed(spark, lake, silver_transform(rows, NOW))
    compared, merge = [], m.merge_rows
    monkeypatch.setattr(m, "merge_rows", lambda target, source: compared.append(target.count()) or merge(target, source))
    m.merge_landed(spark, lake, silver_transform(rows.where("batch_date = '2024-03-06'"), NOW))
    assert compared == [2]
    assert m.read_silver(spark, lake).exceptAll(silver_transform(rows, NOW)).isEmpty() and m.read_silver(spark, lake).count() == 4


def test_merge_changes_are_counted(spark):
    def rows(*values):
        return spark.createDataFrame([(v, "2024-03-06", n, 1, 1) for v, n in values],
                                     "video_id string, _batch_date string, view_count long, like_count long, comment_count long")

    got = merge_changes(rows(("a", 5), ("b", 5), ("c", 5)), rows(("a", 9), ("b", 2), ("c", 5), ("d", 1))).first()
    assert (got.source_rows, got.inserted, got.matched, got.views_lowered, got.views_raised, got.unchanged_counts) == (4, 1, 3, 1, 1, 1)


def test_samples_do_not_depend_on_splits(snaps):
    first, second = (sample_rows(df, 0.1, 7) for df in (snaps, snaps.repartition(13)))
    same, why = same_rows(first.collect(), second.collect())
    assert same, why
    total = snaps.count()
    assert abs(first.count() - 0.1 * total) < 5 * (0.09 * total) ** 0.5


def test_forecasts_cover_the_latest_lists_and_beat_persistence(snaps):
    series = video_series(snaps)
    days = [r[0] for r in series.select(DAY).distinct().orderBy(DAY).collect()]
    known = series.where(F.col(DAY) < days[-1])
    forecasts = forecast_views(known, fit_growth(growth_pairs(known)))
    assert {r[0] for r in forecasts.select("last_batch_date").distinct().collect()} == {days[-2]}
    both = forecasts.join(series.where(F.col(DAY) == days[-1]).select("video_id", "view_count"), "video_id").toPandas()
    error = (both.forecast_views - both.view_count).abs() / both.view_count.clip(lower=1)
    assert len(both) > 10 and error.mean() < ((both.last_views - both.view_count).abs() / both.view_count.clip(lower=1)).mean()
