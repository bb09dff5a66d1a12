"""Videos that another channel seems to have uploaded again: the same length and
nearly the same title.

Titles are compared as sets of terms, and all pairs above the limit are found
without comparing all titles of a length.  A pair that shares enough terms also
shares one among the first few of both, in any fixed order of terms.  Ordered
from rare to frequent, those few are seldom shared by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.text_reports import title_terms


def _rare_first(titles: DataFrame, min_similarity: float) -> DataFrame:
    """``titles`` (duration, channel_id, terms) with the ``leading`` terms, of
    which similar titles share at least one."""
    keys = ["duration", "channel_id", "terms"]
    each = titles.select(*keys, F.explode("terms").alias("term"))
    counts = each.groupBy("term").agg(F.count("*").alias("titles"))
    ordered = each.join(counts, "term").groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("titles", "term"))).alias("order"))
    # Similar titles share at least this part of either's terms; the small
    # number keeps a product like 3.0000000000000004 from counting as 4.
    shared = F.ceil(F.size("terms") * F.lit(min_similarity) - 1e-9)
    return ordered.select(*keys, F.slice("order.term", F.lit(1), (F.size("terms") - shared + 1).cast("int")).alias("leading"))


def reuploads(snapshots: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of videos of different channels with the same duration on any days
    and titles whose common terms are at least ``min_similarity`` of all terms
    in either.  ``similarity`` is the highest such share, and each video has its
    earliest publication time.

    Rows that lack an id, a channel, a duration or a title with terms match
    nothing, nor does the duration ``P0D`` of live broadcasts."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    rows = snapshots.where("video_id IS NOT NULL AND duration != 'P0D'").select("video_id", "channel_id", "duration", "video_title")
    uploads = (rows.dropna().distinct().withColumn("terms", F.array_sort(title_terms(F.col("video_title"))))
               .where(F.size("terms") > 0).select("duration", "channel_id", "terms", "video_id").distinct())
    # Each title counts once a channel, however many of its videos carry it.
    titles = _rare_first(uploads.select("duration", "channel_id", "terms").distinct(), min_similarity)
    one = titles.select("duration", F.explode("leading").alias("term"), F.struct("channel_id", "terms", "leading").alias("a"))
    other = one.withColumnRenamed("a", "b")
    common = F.size(F.array_intersect("a.terms", "b.terms"))
    similar = (one.join(other, ["duration", "term"])
               .where("a.channel_id < b.channel_id")
               # A pair that shares several leading terms is taken at one of them.
               .where(F.col("term") == F.array_min(F.array_intersect("a.leading", "b.leading")))
               .withColumn("similarity", common / (F.size("a.terms") + F.size("b.terms") - common))
               .where(F.col("similarity") >= min_similarity)
               .select("duration", "similarity", *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("channel_id", "terms")]))
    for side in "ab":
        similar = similar.join(uploads.select("duration", *[F.col(c).alias(f"{c}_{side}") for c in ("channel_id", "terms", "video_id")]),
                               ["duration", f"channel_id_{side}", f"terms_{side}"])
    pairs = (similar.where("video_id_a != video_id_b")
             .groupBy(F.least("video_id_a", "video_id_b").alias("video_a"), F.greatest("video_id_a", "video_id_b").alias("video_b"))
             .agg(F.max("similarity").alias("similarity")))
    published = snapshots.groupBy("video_id").agg(F.min("published_at").alias("published"))
    for side in "ab":
        pairs = pairs.join(published.toDF(f"video_{side}", f"published_{side}"), f"video_{side}")
    return pairs.select("video_a", "video_b", "similarity", "published_a", "published_b")
