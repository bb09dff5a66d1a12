"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Texts are equal when nothing but white space tells them apart.  Each task
reduces its texts to fingerprints, and sends every owner of a range of
fingerprints its sorted share as Golomb-coded gaps: a few bits a document.
The owners answer with bitmaps of the fingerprints that came twice.  Only
texts whose bit is set are shuffled, grouped by their very bytes; a chance
match of fingerprints costs a little shuffling and changes no result.

The bitmaps together take about four bytes a document and never more than
``2 ** max_bits`` bits.  Past that, more texts are shuffled than need be."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trendlake.llm.common import BLANK

_MESSAGE = "owner int, low int, count int, gaps binary"
#: Fingerprints per document in the bitmap, as a power of two.
_ROOM_BITS = 5


def golomb_encode(values: np.ndarray, low: int) -> bytes:
    """Sorted non-negative integers as gaps: all quotients by ``2 ** low`` in
    unary, then all remainders in ``low`` bits."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low)) & 1
    return np.packbits(np.concatenate([unary, rest.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(data: bytes, low: int, count: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    ends = _first_ones(bits, count)
    size = int(ends[-1]) + 1 if count else 0
    quotients = np.diff(ends, prepend=-1) - 1
    rest = bits[size:size + count * low].reshape(count, low).astype(np.int64) @ (1 << np.arange(low, dtype=np.int64))
    return np.cumsum((quotients << low) + rest)


def _first_ones(bits: np.ndarray, count: int) -> np.ndarray:
    """Where the first ``count`` set bits are, looking no further than needed."""
    size = 2 * count + 64
    while size < len(bits) and np.count_nonzero(bits[:size]) < count:
        size *= 2
    return np.flatnonzero(bits[:size])[:count]


def _repeated(prints: DataFrame, bits: int) -> np.ndarray:
    """The bitmap of fingerprints (column ``at``, under ``2 ** bits``) that
    more than one row has."""
    owner_bits = max(min(6, bits - 3), bits - 22)
    span = bits - owner_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch.column(0).to_numpy() for batch in batches]
        if not own:
            return
        values, counts = np.unique(np.concatenate(own), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))  # a third copy tells an owner nothing new
        cuts = np.searchsorted(values, np.arange((1 << owner_bits) + 1, dtype=np.int64) << span)
        rows = []
        for owner in np.flatnonzero(np.diff(cuts)):
            share = values[cuts[owner]:cuts[owner + 1]] - (int(owner) << span)
            low = max(0, int(math.log2((1 << span) / len(share))))
            rows.append((int(owner), low, len(share), golomb_encode(share, low)))
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["owner", "low", "count", "gaps"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.concatenate([
            golomb_decode(gaps, low, count) for low, count, gaps in zip(messages.low, messages["count"], messages.gaps)]))
        found = np.zeros(1 << span, np.uint8)
        found[values[1:][values[1:] == values[:-1]]] = 1
        return pd.DataFrame({"owner": [messages.owner.iloc[0]], "bitmap": [np.packbits(found).tobytes()]})

    whole = np.zeros(1 << bits >> 3, np.uint8)
    answers = prints.mapInArrow(send, _MESSAGE).groupBy("owner").applyInPandas(answer, "owner int, bitmap binary")
    for row in answers.toLocalIterator():
        whole[row.owner << span >> 3:(row.owner + 1) << span >> 3] = np.frombuffer(row.bitmap, np.uint8)
    return whole


def _suspected(docs: DataFrame, max_bits: int) -> DataFrame:
    """Each row (``row``) with its text without white space (``bare``), that
    text's hash (``print``) and whether another row may have the same."""
    rows = docs.select(F.struct("*").alias("row")).withColumn(
        "bare", F.regexp_replace(F.coalesce("row.text", F.lit("")), f"{BLANK}+", "")).withColumn(
        "print", F.xxhash64("bare"))
    bits = min(max_bits, max(16, math.ceil(math.log2(max(docs.count(), 1))) + _ROOM_BITS))
    at: Column = F.col("print").bitwiseAND((1 << bits) - 1)
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeated(rows.select(at.alias("at")), bits))

    @F.pandas_udf("boolean")
    def repeats(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((bitmap.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return rows.withColumn("suspect", repeats(at))


def _rank() -> Column:
    """Of equal texts the row where this is largest stays: the one with most
    characters, then with an id at all, then with the smallest."""
    return F.struct(F.coalesce(F.length("row.text"), F.lit(0)).alias("chars"),
                    F.col("row.doc_id").isNotNull().alias("has_id"), F.bitwise_not("row.doc_id").alias("id"))


def duplicate_groups(docs: DataFrame, max_bits: int = 31) -> DataFrame:
    """Every row's group of equal texts: doc_id, keep_id (the id of the row
    that stays), group_size, kept, text_sha256 (of the text without white
    space).  Null texts count as empty.  Rows that repeat both id and text of
    the one that stays are all marked kept."""
    rows = _suspected(docs.select("doc_id", "text"), max_bits)
    groups = (rows.filter("suspect").groupBy("print", "bare").agg(F.count("*").alias("size"), F.max(_rank()).alias("best"))
              .filter("size > 1").select(F.sha2("bare", 256).alias("text_sha256"), "size", "best"))
    each = rows.select("row.doc_id", F.sha2("bare", 256).alias("text_sha256"), _rank().alias("own"))
    best = F.coalesce("best", "own")
    return each.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(best["has_id"], F.bitwise_not(best["id"])).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), (F.col("own") == best).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, max_bits: int = 31) -> DataFrame:
    """The rows of ``docs`` that stay, whole: one of each group of equal
    texts.  Rows that differ from no other are not shuffled.  Of rows that
    repeat id and text, a hash of all columns picks one."""
    rows = _suspected(docs, max_bits)
    hashed = [f"row.`{c}`" for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    stay = rows.filter("suspect").groupBy("print", "bare").agg(
        F.max_by("row", F.struct(_rank(), F.xxhash64(*hashed))).alias("row"))
    return rows.filter("not suspect").select("row").union(stay.select("row")).select("row.*")
