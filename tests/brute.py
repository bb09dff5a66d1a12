"""Plain-Python statements of what some jobs return, used as brute-force
checks on small tables."""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

INT_RE = re.compile(r"[+-]?[0-9]+\Z")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\Z")


def counter(v):
    if isinstance(v, str) and INT_RE.match(v):
        n = int(v)
        if -2**63 <= n < 2**63:
            return n
    return 0


def parse_ts(v):
    if isinstance(v, str) and TS_RE.match(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return None
    return None


def rate(likes, views):
    x = likes / max(views, 1) * 1000
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def strip_spaces(s):
    return None if s is None else s.strip(" ")


def items_of(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict):
        return None
    return doc.get("items") or []


def typed(item, day):
    it = item if isinstance(item, dict) else {}
    sn = it.get("snippet") or {}
    st = it.get("statistics") or {}
    cd = it.get("contentDetails") or {}
    ts = parse_ts(sn.get("publishedAt"))
    v, lk, c = counter(st.get("viewCount")), counter(st.get("likeCount")), counter(st.get("commentCount"))
    return {"video_id": it.get("id"), "published_at": ts, "channel_id": sn.get("channelId"),
            "video_title": strip_spaces(sn.get("title")), "channel_title": strip_spaces(sn.get("channelTitle")),
            "category_id": sn.get("categoryId"), "view_count": v, "like_count": lk, "comment_count": c,
            "duration": cd.get("duration"),
            "definition": cd.get("definition") if cd.get("definition") is not None else "unknown",
            "published_year": ts.year if ts else None, "published_month": ts.month if ts else None,
            "published_date": ts.date() if ts else None, "engagement_rate": rate(lk, v), "_batch_date": day}


def silver_best_views(landing_rows):
    """{(video_id, day): highest view_count} over typed items of all files."""
    best = {}
    for day, body in landing_rows:
        for item in items_of(body) or []:
            t = typed(item, day)
            k = (t["video_id"], day)
            best[k] = max(best.get(k, -math.inf), t["view_count"])
    return best


def typed_rows(landing_rows):
    out = []
    for day, body in landing_rows:
        for item in items_of(body) or []:
            out.append(typed(item, day))
    return out
