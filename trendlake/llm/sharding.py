"""Splits a corpus into shards of equal size that keep linked rows together.

Rows that share a link (by default: equal texts) pull each other towards one
shard.  In each round every shard's room is compared with the rows that want
to move there, and so large a part of them moves, chosen by hash, as fits.
Groups larger than the room left fill one shard and then the next.  At last
the shards' sizes are made exactly even by moving the rows at the end of the
full ones, where the rows without links are.

All steps are joins and aggregations by link, so a link that a third of all
rows share is counted before it is shuffled, and its join is split."""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.session import settled



def _coin(*columns: str, round_: int) -> Column:
    """Between 0 and 1, the same for equal values of ``columns``."""
    return F.pmod(F.xxhash64(*columns, F.lit(round_)), F.lit(1 << 20)) / float(1 << 20)


def _counts(df: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r["count"] for r in df.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _by_shard(values: list[float]) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.col("shard"))


def _propagate(linked: DataFrame, quota: float, shards: int, round_: int) -> DataFrame | None:
    """One round: each group's rows move towards the shard that holds most of
    it and has room, as far as the room goes.  None if no row wants to move."""
    loads = _counts(linked, shards)
    room = [max(quota - n, 0.0) for n in loads]
    cells = linked.groupBy("link", "shard").agg(F.count("*").alias("rows"))
    best = F.max_by(F.struct("shard", "rows"), F.struct("rows", F.xxhash64("link", "shard")))
    goals = (cells.filter(_by_shard(room) >= max(1.0, quota / 1000)).groupBy("link").agg(best.alias("goal"))
             .select("link", F.col("goal.shard").alias("goal"), F.col("goal.rows").alias("goal_rows")))
    # Only cells no larger than the goal's move, so groups gather and don't swap places.
    moves = cells.join(goals, "link").filter(
        (F.col("shard") != F.col("goal"))
        & (F.struct("rows", F.xxhash64("link", "shard")) < F.struct("goal_rows", F.xxhash64("link", "goal"))))
    wanted = {r.goal: r.rows for r in moves.groupBy("goal").agg(F.sum("rows").alias("rows")).collect()}
    if not wanted:
        return None
    chance = [min(1.0, room[s] / wanted[s]) if s in wanted else 0.0 for s in range(shards)]
    accepted = F.get(F.array(*[F.lit(c) for c in chance]), F.col("goal"))
    small = F.col("rows") + F.col("goal_rows") <= quota / 100
    moved = linked.join(moves.select("link", "shard", "goal", small.alias("small")), ["link", "shard"], "left")
    coin = F.when(F.col("small"), _coin("link", round_=round_)).otherwise(_coin("mark", round_=round_))
    return moved.select(*[c for c in linked.columns if c != "shard"],
                        F.when(F.col("goal").isNotNull() & (coin < accepted), F.col("goal")).otherwise(F.col("shard"))
                        .alias("shard"))


def _ranked(rows: DataFrame, total: int) -> DataFrame:
    """``rank`` from 0 within each shard, linked rows first.  Ranks are
    counted within slices of a shard and shifted by the slices before."""
    parts = 4
    while parts < 64 and total > 8 * parts * parts * 4096:
        parts *= 2
    slices = ["lone", "by_link", "by_mark"]
    cut = rows.withColumns({"by_link": F.pmod("link", F.lit(parts)), "by_mark": F.pmod("mark", F.lit(parts))})
    before = Window.partitionBy("shard").orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("shard", *slices).agg(F.count("*").alias("rows")).select(
        "shard", *slices, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", *slices).orderBy("link", "mark", "doc_id")
    return (cut.withColumn("number", F.row_number().over(within)).join(F.broadcast(starts), ["shard", *slices])
            .withColumn("rank", F.col("before") + F.col("number") - 1))


def shard_documents(docs: DataFrame, shards: int = 8, link: Column | None = None) -> DataFrame:
    """Every row's shard and its slot there (gapless from 0): doc_id, size
    (bytes of the text and one more), text_crc32, shard, slot.

    Shards' row counts differ by one at most.  ``link`` says which rows belong
    together; null links count as one another's, null texts as empty.  Rows
    with equal or null ids are placed one by one.  The search for better places
    ends when no row wants to move, or when three rounds in a row leave the groups in
    as many pieces as before."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text if link is None else link).alias("link"))
    rows = settled(rows.withColumn("mark", F.xxhash64("doc_id", "link")))
    total = rows.count()
    groups = rows.groupBy("link").count().filter("count > 1").select("link", F.lit(False).alias("lone"))
    placed = rows.join(groups, "link", "left").withColumns({
        "lone": F.coalesce("lone", F.lit(True)), "shard": F.pmod("mark", F.lit(shards)).cast("int")})
    placed = settled(placed)
    linked = placed.filter("not lone")
    fewest, idle = None, 0
    for k in count():
        moved = _propagate(linked, 0.95 * total / shards, shards, k)  # as many move as fit on average
        if moved is None:
            break
        linked = settled(moved)
        pieces = linked.select("link", "shard").distinct().count()
        idle = 0 if fewest is None or pieces < fewest else idle + 1
        fewest = pieces if fewest is None else min(fewest, pieces)
        if idle == 3:
            break
    placed = settled(linked.unionByName(placed.filter("lone")))

    counts = _counts(placed, shards)
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    over = [max(c - q, 0) for c, q in zip(counts, quotas)]
    under = [max(q - c, 0) for c, q in zip(counts, quotas)]
    over_before = [0, *accumulate(over)][:-1]
    under_before = [0, *accumulate(under)][:-1]
    ranked = _ranked(placed, total).withColumn(
        "extra", F.when(F.col("rank") >= _by_shard(quotas), F.col("rank") - _by_shard(quotas) + _by_shard(over_before)))
    new_shard, new_slot = F.col("shard"), F.col("rank")
    for s in range(shards):
        here = F.col("extra").between(under_before[s], under_before[s] + under[s] - 1)
        new_shard = F.when(here, F.lit(s)).otherwise(new_shard)
        new_slot = F.when(here, F.col("extra") - under_before[s] + counts[s]).otherwise(new_slot)
    return ranked.select("doc_id", "size", "text_crc32", new_shard.cast("int").alias("shard"),
                         new_slot.cast("long").alias("slot"))
