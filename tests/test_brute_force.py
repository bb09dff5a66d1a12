"""Jobs over landed documents and snapshots compared with brute-force Python."""

import collections
import datetime as dt

import duckdb
import pytest

from brute import silver_best_views, typed_rows
from trendlake.plans import queries as q

NOW = dt.datetime(2025, 1, 15, 6, 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _landing(folder):
    return duckdb.sql(f"SELECT batch_date, body, file_path FROM '{folder}/landing_files.parquet'").fetchall()


def test_silver_transform(spark, folder):
    rows = _landing(folder)
    best = silver_best_views([(d, b) for d, b, _ in rows])
    got = q.silver_transform(spark, folder).collect()
    assert len(got) == len(best)
    assert {(r["video_id"], r["_batch_date"]): r["view_count"] for r in got} == best
    # Every returned row is one of the typed items of its key, whole.
    typed = collections.defaultdict(list)
    for t in typed_rows([(d, b) for d, b, _ in rows]):
        typed[(t["video_id"], t["_batch_date"])].append(t)
    for r in got:
        d = r.asDict()
        assert d["_silver_processed_at"] == NOW and d["_layer"] == "silver"
        cand = [t for t in typed[(d["video_id"], d["_batch_date"])] if t["view_count"] == d["view_count"]]
        assert any(all(t[k] == d[k] for k in t) for t in cand), d


def test_item_level_reports(spark, folder):
    rows = _landing(folder)
    from brute import counter, items_of
    listings = collections.defaultdict(list)
    regions = collections.defaultdict(set)
    files = collections.defaultdict(set)
    for day, b, path in rows:
        region = path.rsplit("/", 1)[1].split("_")[2]
        for it in items_of(b) or []:
            if isinstance(it, dict) and it.get("id") is not None:
                k = (it["id"], day)
                listings[k].append(counter((it.get("statistics") or {}).get("viewCount")))
                regions[k].add(region)
                files[k].add(path)
    dup = {(r["video_id"], r["batch_date"]): (r["listings"], r["files"], r["min_views"], r["max_views"], r["kept_views"])
           for r in q.duplicate_observation_report(spark, folder).collect()}
    exp = {k: (len(v), len(files[k]), min(v), max(v), max(v)) for k, v in listings.items() if len(v) >= 2}
    assert dup == exp
    reach = {(r["video_id"], r["batch_date"]): (r["regions"], r["files"], r["first_region"])
             for r in q.region_reach(spark, folder).collect()}
    assert reach == {k: (len(v), len(files[k]), min(v)) for k, v in regions.items()}


def test_stage_and_not_empty_counts(spark, folder):
    from brute import items_of
    per = collections.defaultdict(lambda: [0, 0, 0, set()])
    for day, b, _ in _landing(folder):
        p = per[day]
        p[0] += 1
        p[1] += b != ""
        its = items_of(b) or []
        p[2] += len(its)
        for it in its:
            p[3].add(it.get("id") if isinstance(it, dict) else None)
    got = {r["batch_date"]: (r["raw_files"], r["bronze_rows"], r["exploded_items"], r["typed_rows"], r["deduplicated_rows"])
           for r in q.stage_row_counts(spark, folder).collect()}
    assert got == {d: (p[0], p[1], p[2], p[2], len(p[3])) for d, p in per.items()}
    chk = {r["batch_date"]: (r["rows"], r["items"], r["passed"]) for r in q.bronze_not_empty_check(spark, folder).collect()}
    assert chk == {d: (p[1], p[2], p[1] > 0) for d, p in per.items()}


def test_title_report(spark, folder):
    from brute import items_of
    per = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for day, b, _ in _landing(folder):
        for it in items_of(b) or []:
            t = ((it or {}).get("snippet") or {}).get("title") if isinstance(it, dict) else None
            if t is None:
                continue
            p = per[day]
            s = t.strip(" ")
            p[0] += 1
            p[1] += s != t
            p[2] += bool(s) and (s[0].isspace() or s[-1].isspace())
            p[3] += any(ord(c) > 127 for c in t)
            p[4] = max(p[4], len(t))
    got = {r["batch_date"]: (r["items"], r["trimmed"], r["other_edge_space"], r["non_ascii"], r["max_chars"])
           for r in q.title_cleaning_report(spark, folder).collect()}
    assert got == {d: tuple(p) for d, p in per.items()}
