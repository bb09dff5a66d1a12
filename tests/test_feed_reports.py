"""Reports on pages, titles, descriptions and categories against plain Python."""

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from brute import INT_RE, items_of
from compare import same_rows
from docs import body, item, landing
from trendlake.operators import pages, snapshots, text_reports
from trendlake.operators.quantiles import exact_quantiles
from trendlake.plans import queries as q

NAME = re.compile(r"(?:^|/)trending_[^_/]*_([^/]*)_p([0-9]+)_[0-9A-Fa-f]+\.json\Z")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(folder, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def _fetches(files):
    """(day, region, page) -> [(landed_at, path, items, next page token)]"""
    pages = defaultdict(list)
    for path, day, landed, text in files:
        if name := NAME.search(path):
            items = items_of(text) or []
            token = json.loads(text).get("nextPageToken") if items else None
            pages[day, name[1], int(name[2])].append((landed, path, items, token))
    return pages


def _gaps(files):
    fetched = _fetches(files)
    expected = {(day, region, 1) for day in {f[1] for f in files} for _, region, _ in fetched}
    for (day, region, page), found in fetched.items():
        last = page + any(items and token for _, _, items, token in found)
        expected |= {(day, region, p) for p in [page, *range(1, last + 1)]}
    return [(*page, "broken" if page in fetched else "missing", len(fetched.get(page, [])))
            for page in expected if not any(items for _, _, items, _ in fetched.get(page, []))]


def _number(value):
    text = value if isinstance(value, str) else json.dumps(value)
    return int(text) if INT_RE.match(text) and -2**63 <= int(text) < 2**63 else None


def _best(items, field):
    best = {}
    for one in items:
        value = _number((one.get("statistics") or {}).get(field)) if one.get("id") is not None else None
        if one.get("id") is not None:
            best[one["id"]] = max((v for v in (best.get(one["id"]), value) if v is not None), default=None)
    return best


def _drift(files):
    result = {day: [0, [], 0, 0, 0, 0, 0, None] for _, day, _, _ in files}
    for (day, _, _), found in _fetches(files).items():
        found = sorted((f[:3] for f in found if f[2]), key=lambda f: f[:2])
        if len(found) < 2:
            continue
        row = result[day]
        row[0] += 1
        row[1].append((found[-1][0] - found[0][0]).total_seconds() / 60)
        for at, field in ((4, "viewCount"), (5, "likeCount"), (6, "commentCount")):
            first, last = _best(found[0][2], field), _best(found[-1][2], field)
            if at == 4:
                row[2] += len(first.keys() & last.keys())
            for video in first.keys() & last.keys():
                if first[video] is not None and last[video] is not None:
                    rise = last[video] - first[video]
                    row[at] += rise
                    if at == 4:
                        row[3] += first[video]
                        row[7] = rise if row[7] is None else max(row[7], rise)
    return [(day, n, sum(gaps) / n if n else None, *rest) for day, (n, gaps, *rest) in result.items()]


def test_pages_of_the_feed(spark, folder):
    files = _rows(folder, "landing_files", "file_path, batch_date, landed_at, body")
    for found, expected in ((q.fetch_gap_report, _gaps), (q.retry_counter_drift, _drift)):
        ok, why = same_rows(found(spark, folder).collect(), expected(files))
        assert ok, why


def test_pages_of_made_up_files(spark):
    """Later pages imply earlier ones, a token implies a next page, and names
    of another form are ignored."""
    made = [("trending_2024-03-01_U_S_p3_0a.json", "2024-03-01", body(item("a", views=5), nextPageToken="t")),
            ("trending_2024-03-01_U_S_p0_0a.json", "2024-03-01", body()),
            ("trending_2024-03-01_U_S_p3_0b.json", "2024-03-01", body(item("a", views="9"), item("a", views="7"), item(None))),
            ("trending_2024-03-02_us_p1_0b.json", "2024-03-02", "{broken"), ("trending_2024-03-02_us_px.json", "2024-03-02", body(item("a"))),
            ("x/trending_2024-03-02_us_p1_0b.json", "2024-03-02", '{"items": [3], "nextPageToken": ""}'), ("other", "2024-03-03", "")]
    rows = landing(spark, made)
    files = [(path, day, dt.datetime(2024, 3, 6, 6, 0), text) for path, day, text in made]
    assert same_rows(pages.fetch_gaps(rows).collect(), _gaps(files))[0]
    assert ("2024-03-01", "U_S", 4, "missing", 0) in {tuple(r) for r in pages.fetch_gaps(rows).collect()}
    found = {r.batch_date: r for r in pages.retry_drift(rows).collect()}
    assert (found["2024-03-01"].compared_videos, found["2024-03-01"].view_rise) == (1, 4)
    assert found["2024-03-03"].retried_pages == 0
    assert pages.fetch_gaps(rows.limit(0)).count() == pages.retry_drift(rows.limit(0)).count() == 0


def _terms(title):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " "
                   for c in unicodedata.normalize("NFC", title.lower()))
    return set(kept.split(" ")) - {""}


def _trends(rows):
    weeks, videos = defaultdict(set), defaultdict(set)
    for day, video, title in rows:
        if video is not None and title is not None:
            date = dt.date.fromisoformat(day)
            week = date - dt.timedelta(days=date.weekday())
            weeks[week].add(video)
            for term in _terms(title):
                videos[week, term].add(video)
    result = []
    for (week, term), own in videos.items():
        before = week - dt.timedelta(days=7)
        share = len(own) / len(weeks[week])
        previous = len(videos.get((before, term), ())) / len(weeks[before]) if weeks.get(before) else None
        result.append((week.isoformat(), term, len(own), share, previous, None if previous is None else share - previous))
    return result


def test_title_terms_by_week(spark, folder):
    expected = _trends(_rows(folder, "video_snapshots", "_batch_date, video_id, video_title"))
    ok, why = same_rows(q.title_term_trends(spark, folder).collect(), expected)
    assert ok, why


def test_title_terms_of_made_up_titles(spark):
    rows = [("2024-03-04", "a", "CAFÉ café A-1"), ("2024-03-10", "a", "Straße_İ ٣x"), ("2024-03-11", "b", "1 हिन्दी!"),
            ("2024-03-25", "b", "1"), ("2024-03-25", None, "x"), ("2024-03-25", "c", None), ("2024-03-25", "d", "...")]
    found = text_reports.term_trends(spark.createDataFrame(rows, "_batch_date string, video_id string, video_title string"))
    assert same_rows(found.collect(), _trends(rows))[0]


def _links(text):
    for start in re.finditer("https?://", text, re.I | re.A):
        rest = text[start.end():]
        user = re.match(r"[^\s\"'<>/?#]*@", rest)
        host = re.match(r"[A-Za-z0-9.\-]*", rest[user.end() if user else 0:])[0].lower().rstrip(".")
        if host:
            yield host


def _link_report(files):
    items = defaultdict(list)
    for day, text in files:
        items[day] += [(snippet.get("channelId"), list(_links(snippet.get("description") or "")))
                       for one in items_of(text) or [] for snippet in [one.get("snippet") or {}]]
    for day, own in items.items():
        for domain in {None, *(d for _, links in own for d in links)}:
            linking = [(channel, [d for d in links if domain in (None, d)]) for channel, links in own]
            linking = [one for one in linking if one[1]]
            yield day, domain, len(linking), sum(len(links) for _, links in linking), len({c for c, _ in linking} - {None}), len(own)


def test_links_in_descriptions(spark, folder):
    expected = list(_link_report(_rows(folder, "landing_files", "batch_date, body")))
    ok, why = same_rows(q.description_link_report(spark, folder).collect(), expected)
    assert ok, why


def test_links_of_odd_forms(spark):
    """Made-up links within links, with users, without hosts and with dots."""
    texts = ["see HTTP://A.com/http://b.org?x", "http://http://c.net", "https://me:pw@x@D.de./", "http://@/ http:// https://...",
             "http://u@ e.com", "xhttps://f-g.h:80", "http://ü.de", 'http://a"b@i.com', None]
    made = [{"id": "v", "snippet": {"channelId": "c" if k % 2 else None, "description": text}} for k, text in enumerate(texts)]
    rows = [("f1", "2024-03-01", body(*made)), ("f2", "2024-03-02", "")]
    found = text_reports.description_links(landing(spark, rows)).collect()
    assert same_rows(found, list(_link_report([r[1:] for r in rows])))[0]
    assert {r.domain for r in found} == {None, "a.com", "b.org", "http", "c.net", "d.de", "f-g.h", "a"}


def test_category_mix_by_month(spark, folder):
    counts = defaultdict(Counter)
    for channel, day, category in _rows(folder, "video_snapshots", "channel_id, _batch_date, category_id"):
        if channel is not None:
            counts[channel, day[:7]][category] += 1
    expected, before = [], {}
    for channel, month in sorted(counts):
        own, last = counts[channel, month], before.get(channel)
        for category in {*own, *(last or ())}:
            share = own[category] / own.total()
            expected.append((channel, month, category, own[category], share,
                             None if last is None else share - last[category] / last.total()))
        before[channel] = own
    ok, why = same_rows(q.channel_category_mix(spark, folder).collect(), expected)
    assert ok, why


def test_exact_repeats_are_sampled_one_by_one(spark):
    rows = spark.createDataFrame([(f"v{k // 2}",) for k in range(2000)], "video_id string").repartition(7)
    kept = Counter(r[0] for r in snapshots.sample_rows(rows, 0.5, 1).collect())
    assert 900 < kept.total() < 1100 and 400 < sum(n == 1 for n in kept.values()) < 600


def _missing(rows, fields, days):
    defaults = {"view_count": 0, "like_count": 0, "comment_count": 0, "definition": "unknown"}
    total, missing = Counter(), Counter()
    for day, *values in rows:
        total[day] += 1
        missing.update((day, name) for name, v in zip(fields, values) if v is None or v == defaults.get(name, ()))
    for day in total:
        before = [(dt.date.fromisoformat(day) - dt.timedelta(days=k)).isoformat() for k in range(1, days + 1)]
        known = sum(total[d] for d in before)
        for name in fields:
            yield (day, name, total[day], missing[day, name], missing[day, name] / total[day],
                   sum(missing[d, name] for d in before) / known if known else None)


def test_missing_values_by_day(spark, folder):
    fields = ["video_id", "published_at", "channel_id", "video_title", "channel_title", "category_id", "view_count",
              "like_count", "comment_count", "duration", "definition"]
    rows = _rows(folder, "video_snapshots", "_batch_date, " + ", ".join(fields))
    for days in (1, 7):
        ok, why = same_rows(q.missing_value_drift(spark, folder, days).collect(), list(_missing(rows, fields, days)))
        assert ok, why


def _quantile(values, share):
    at = share * (len(values) - 1)
    low = int(at)
    return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (at - low)


def test_view_quartiles_by_age(spark, folder):
    best = defaultdict(dict)
    for video, category, published, day, views in _rows(folder, "video_snapshots", "video_id, category_id, published_date, _batch_date, view_count"):
        if video is not None and published is not None:
            own = best[category, (dt.date.fromisoformat(day) - published).days]
            own[video] = max(own.get(video, views), views)
    expected = [(*key, len(own), *(_quantile(sorted(own.values()), s) for s in (0.25, 0.5, 0.75))) for key, own in best.items()]
    ok, why = same_rows(q.view_growth_curve(spark, folder).collect(), expected)
    assert ok, why


def test_quantiles_are_exact_beyond_the_sketch(spark):
    """Groups much larger than the sketch, one of them with many ties."""
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, null, id % 2) AS k", "if(id % 4 = 1, 500, (id * 7919) % 60000) AS v")
    shares = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    found = exact_quantiles(rows, ["k"], "v", shares, accuracy=200).collect()
    values = defaultdict(list)
    for k, v in rows.collect():
        values[k].append(v)
    assert {r.k: r.n for r in found} == {k: len(own) for k, own in values.items()}
    for r in found:
        own = sorted(values[r.k])
        assert [x.between for x in r.quantiles] == pytest.approx([_quantile(own, s) for s in shares])
        assert [x.low for x in r.quantiles] == [own[int(s * (len(own) - 1))] for s in shares]
