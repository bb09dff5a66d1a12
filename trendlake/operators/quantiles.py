"""Exact quantiles of groups too large for one task.

A sketch narrows each quantile down to a band of values.  Then one aggregation
counts the values below the band and keeps the few distinct ones within it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _at(band: Column, position: Column) -> Column:
    """The value at a position among sorted (value, count) pairs."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("value"))
    return F.aggregate(band, start, lambda found, one: F.struct(
        (found["seen"] + one["n"]).alias("seen"),
        F.when(found["value"].isNull() & (found["seen"] + one["n"] > position), one["value"]).otherwise(found["value"]).alias("value")))["value"]


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, shares: list[float], accuracy: int = 10_000) -> DataFrame:
    """Per group of ``keys`` (nulls are a group) the number of rows, ``n``, and for
    each of ``shares`` a struct in ``quantiles``: with the values in ascending
    order, numbered from 0, ``low`` and ``high`` are those next to position
    share * (n - 1), and ``between`` is the value on the line between them.

    ``value`` must not be null.  ``accuracy`` is that of the sketch; it changes
    how much is kept and not the result."""
    cells = rows.groupBy(*keys, F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n"))
    # The sketch is off by a rank in ``accuracy`` at most, and so by none in small groups.
    edges = [min(max(share + side * 4 / accuracy, 0.0), 1.0) for share in shares for side in (-1, 1)]
    bands = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count("*").alias("all"), F.percentile_approx(F.col(value).cast("double"), edges, accuracy).alias("edges"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    near = cells.join(bands, same)
    pair, whole = F.struct("value", "n"), F.col("all") <= accuracy
    sums = []
    for k in range(len(shares)):
        below = ~whole & (F.col("value") < F.col("edges")[2 * k])
        above = ~whole & (F.col("value") > F.col("edges")[2 * k + 1])
        sums += [F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).alias(f"below_{k}"),
                 F.sort_array(F.collect_list(F.when(~below & ~above, pair))).alias(f"band_{k}")]
    found = near.groupBy(*keys).agg(F.sum("n").alias("n"), *sums)
    quantiles = []
    for k, share in enumerate(shares):
        position = F.lit(share) * (F.col("n") - 1)
        first = F.floor(position)
        low, high = (_at(F.col(f"band_{k}"), at - F.col(f"below_{k}")) for at in (first, F.ceil(position)))
        quantiles.append(F.struct(low.alias("low"), high.alias("high"), (low + (high - low) * (position - first)).alias("between")))
    return found.select(*keys, "n", F.array(*quantiles).alias("quantiles"))
