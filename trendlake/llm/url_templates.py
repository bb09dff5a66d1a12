"""Allows or blocks pages by their URLs, from a few rules and what those teach.

A rule such as ``example.org/en/`` decides on its host, all subdomains and all
paths that start like its own.  URLs that no rule decides are judged by a tree
of path templates for each host.  A level of the tree looks at one segment of
the path.  Numbers are one wildcard (``#``); segments too rare in their place
are another (``?``); neither sign can occur in a path.  Sibling branches whose
shares of blocked URLs do not differ significantly are merged.  Every template's
share of blocked URLs is smoothed towards that of the branch it grows from, the
host's towards that of all URLs, and templates with too large a share are
rejected.

URLs are first counted by host and path with numbers replaced, so that the tree
grows from counts.  All steps are joins and aggregations in SQL functions."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from trendlake.session import settled

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BRANCH = "struct<rate: double, labelled: bigint, blocked: bigint, segments: array<string>>"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case;
    empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path from its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))


def _similar(a: Column, b: Column) -> Column:
    """Whether two branches' shares of blocked URLs may be the same: a test of
    two proportions at 5 %.  Branches without labels are like no other."""
    rate = (a["blocked"] + b["blocked"]) / (a["labelled"] + b["labelled"])
    spread = F.sqrt(rate * (1 - rate) * (1 / a["labelled"] + 1 / b["labelled"]))
    return (a["labelled"] > 0) & (b["labelled"] > 0) & (F.abs(a["rate"] - b["rate"]) <= 1.96 * spread)


def _joined(merged: Column, branch: Column) -> Column:
    """``branch`` added to the last of the ``merged`` ones if they are similar,
    or else behind it."""
    last = F.get(merged, F.size(merged) - 1)
    labelled, blocked = last["labelled"] + branch["labelled"], last["blocked"] + branch["blocked"]
    both = F.struct((blocked / labelled).alias("rate"), labelled.alias("labelled"), blocked.alias("blocked"),
                    F.concat(last["segments"], branch["segments"]).alias("segments"))
    return F.when(_similar(last, branch), F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(both))).otherwise(
        F.concat(merged, F.array(branch)))


def _smoothed(blocked: Column, labelled: Column, towards: Column, weight: float) -> Column:
    return (blocked + weight * towards) / (labelled + weight)


def _grown(shapes: DataFrame, level: int, least_share: float, least_rows: int, weight: float) -> DataFrame:
    """``shapes`` with their templates longer by the segment at ``level``."""
    node, sums = ["host", "template"], [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    shapes = shapes.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    cells = shapes.groupBy(*node, "segment").agg(*sums, F.max("rate").alias("rate"))
    totals = cells.groupBy(*node).agg(*sums, F.max("rate").alias("rate"))
    # A node keeps no more branches than its URLs hold least shares.
    common = cells.join(totals.select(*node, F.col("urls").alias("all")), node).filter(
        F.col("urls") >= F.greatest(F.lit(least_rows), least_share * F.col("all")))
    rate = F.coalesce(F.try_divide("blocked", "labelled"), F.lit(-1.0))
    branches = common.groupBy(*node).agg(
        F.sort_array(F.collect_list(F.struct(rate.alias("rate"), "labelled", "blocked", F.array("segment").alias("segments")))).alias("kept"),
        F.sum("labelled").alias("kept_labelled"), F.sum("blocked").alias("kept_blocked"))
    merged = F.aggregate("kept", F.expr(f"cast(array() as array<{_BRANCH}>)"), _joined)
    named = F.transform(merged, lambda b: F.struct(
        F.array_join(F.array_sort(b["segments"]), "|").alias("name"), b["segments"].alias("segments"),
        _smoothed(b["blocked"], b["labelled"], F.col("rate"), weight).alias("rate")))
    rest = [F.col(c) - F.coalesce(f"kept_{c}", F.lit(0)) for c in ("blocked", "labelled")]
    level_table = totals.join(branches, node, "left").select(
        *node, named.alias("branches"), _smoothed(*rest, F.col("rate"), weight).alias("rest_rate"))
    branch = F.get(F.filter("branches", lambda b: F.array_contains(b["segments"], F.col("segment"))), F.lit(0))
    return shapes.drop("rate").join(level_table, node).select(
        "host", "segments", "urls", "labelled", "blocked",
        F.concat("template", F.lit("/"), F.coalesce(branch["name"], F.lit("?"))).alias("template"),
        F.coalesce(branch["rate"], "rest_rate").alias("rate"))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], limit: float = 0.5, depth: int = 6,
               least_share: float = 0.02, least_rows: int = 10, weight: float = 5.0) -> DataFrame:
    """Every row of ``pages`` (page_id, url) with host, path, the rule that
    decides (the longest that fits, null if none), verdict ('allow' or 'block'),
    template and rate (the template's smoothed share of blocked URLs).

    ``allow`` and ``block`` are short lists of rules.  Without a fitting rule a
    URL is blocked if its template's rate is over ``limit``.  A branch has a
    segment of its own with ``least_rows`` URLs and ``least_share`` of those in
    its place; ``weight`` is how many URLs the smoothing counts as.  Paths of
    more than ``depth`` segments are judged by the branch that they have reached
    there.  Null URLs and those without ``://`` have an empty host and path.  Rows with
    equal or null ids are judged one by one."""
    verdicts = {**dict.fromkeys(allow, "allow"), **dict.fromkeys(block, "block")}
    longest_first = sorted(verdicts, key=lambda r: (-len(r), -len(r.partition("/")[0]), r))
    none = F.lit(None).cast("string")
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", F.coalesce(*[F.when(_fits(r), F.lit(r)) for r in longest_first], none))
    ruled = reduce(lambda found, r: F.when(F.col("rule") == r, F.lit(verdicts[r])).otherwise(found), longest_first, none)
    numbers = F.regexp_replace("path", "[0-9]+", "#")
    rows = rows.withColumns({"ruled": ruled, "segments": F.slice(F.filter(F.split(numbers, "/"), lambda s: s != ""), 1, depth)})

    counts = [F.count("*").alias("urls"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked")]
    shapes = settled(rows.groupBy("host", "segments").agg(*counts))
    whole = shapes.agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), F.max(F.size("segments")).alias("depth")).first()
    prior = (whole.blocked + 1) / (whole.labelled + 2) if whole.depth is not None else 0.5
    hosts = shapes.groupBy("host").agg(_smoothed(F.sum("blocked"), F.sum("labelled"), F.lit(prior), weight).alias("rate"))
    shapes = shapes.join(hosts, "host").withColumn("template", F.lit(""))
    for level in range(whole.depth or 0):
        shapes = settled(_grown(shapes, level, least_share, least_rows, weight))
    judged = F.when(F.col("rate") > limit, "block").otherwise("allow")
    return rows.join(shapes.select("host", "segments", "template", "rate"), ["host", "segments"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "template", "rate")
