"""Repeated uploads against a comparison of all rows."""

import datetime as dt
import re
import unicodedata

import pytest

from compare import same_rows
from trendlake.operators.reuploads import reuploads
from trendlake.sources.tables import feed_table

COLUMNS = "video_id string, channel_id string, duration string, video_title string, published_at timestamp"


def _terms(title):
    text = unicodedata.normalize("NFC", title.lower())
    return frozenset("".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " "
                             for c in text).split(" ")) - {""}


def _all_pairs(rows, least):
    by_length, published, best = {}, {}, {}
    for video, channel, duration, title, at in rows:
        if video is not None and at is not None:
            published[video] = min(at, published.get(video, at))
        if None not in (video, channel, duration, title) and duration != "P0D" and _terms(title):
            by_length.setdefault(duration, set()).add((video, channel, _terms(title)))
    for same in by_length.values():
        for video, channel, terms in same:
            for other, elsewhere, others in same:
                share = len(terms & others) / len(terms | others)
                if video < other and channel != elsewhere and share >= least:
                    best[video, other] = max(share, best.get((video, other), 0))
    return [(a, b, share, published.get(a), published.get(b)) for (a, b), share in best.items()]


@pytest.mark.parametrize("least", [0.3, 0.8])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_snapshots(spark, data_dir, folder, least):
    rows = feed_table(spark, f"{data_dir}/{folder}", "video_snapshots").select(*re.findall(r"(\w+) \w+", COLUMNS))
    expected = _all_pairs([tuple(r) for r in rows.collect()], least)
    ok, why = same_rows(reuploads(rows, least).collect(), expected)
    assert ok, why


@pytest.mark.parametrize("least", [0.1, 0.5, 0.6, 2 / 3, 0.8, 1.0])
def test_made_up_titles(spark, least):
    day = dt.datetime(2024, 3, 1)
    words = ["new", "song", "live", "Tour", "2024", "café", "café", "हिन्दी"]
    rows = [(f"v{k % 37:02d}", f"c{k % 5}", f"PT{k % 3}M", " ".join(w for n, w in enumerate(words) if k * 7 >> n & 1), day + dt.timedelta(k))
            for k in range(120)]
    rows += [("v01", "c9", "PT1M", "SONG! new", None), ("w", "c1", "P0D", "new song", day), ("x", "c2", "P0D", "new song", day),
             (None, "c3", "PT1M", "new song", day), ("y", None, "PT1M", "new song", day), ("z", "c3", None, "new song", day),
             ("u", "c3", "PT1M", None, day), ("t", "c3", "PT1M", "...", day), ("s", "c3", "PT1M", "...", day)]
    expected = _all_pairs(rows, least)
    assert expected
    ok, why = same_rows(reuploads(spark.createDataFrame(rows * 2, COLUMNS), least).collect(), expected)
    assert ok, why


def test_no_rows_and_wrong_limits(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert reuploads(none).count() == 0
    with pytest.raises(ValueError):
        reuploads(none, 0)
