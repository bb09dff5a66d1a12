"""Builders of small landed documents for tests.  All ids, titles and counts
are made up for the tests."""

import json


def item(vid, views="100", likes="5", comments="1", title="Clip", channel="c1", channel_title="One",
         published="2024-03-05T10:00:00Z", category="10", definition="hd", **extra):
    stats = {"viewCount": views, "likeCount": likes, "commentCount": comments}
    stats = {k: v for k, v in stats.items() if v is not None}
    d = {"kind": "vidapi#video", "id": vid,
         "snippet": {"publishedAt": published, "channelId": channel, "title": title,
                     "channelTitle": channel_title, "categoryId": category},
         "statistics": stats,
         "contentDetails": {"duration": "PT4M13S", **({"definition": definition} if definition else {})}}
    d.update(extra)
    return d


def body(*items, **top):
    return json.dumps({"kind": "vidapi#videoListResponse", "etag": "e", "items": list(items),
                       "pageInfo": {"totalResults": len(items), "resultsPerPage": 50}, **top})


def landing(spark, rows):
    """rows: (file_path, batch_date, body) tuples."""
    import datetime as dt
    data = [(p, d, dt.datetime(2024, 3, 6, 6, 0), b) for p, d, b in rows]
    return spark.createDataFrame(data, "file_path string, batch_date string, landed_at timestamp, body string")
