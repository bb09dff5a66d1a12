"""Compresses vectors to a few bytes: each part of a vector becomes the number
of its nearest entry in that part's codebook.

Codebooks are learned by Lloyd's algorithm with resident members.  A partition
holds the members of some (position, entry, salt) and adds them up where they
are.  Only the sums, a fixed number of them, are gathered for the new entries.
Then parts whose nearest entry has changed move to a partition of their new
entry, and all others stay.  The salt is the partition that a part comes from,
so an entry that most parts share is spread over all partitions.

Arithmetic is in integers, so results do not depend on the order of sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, functions as F

from trendlake.session import shared_root

#: Components are multiplied by this before they are rounded down.
SCALE = 4096
#: Larger integers could overflow a 64-bit sum of squares.
_LARGEST = 1 << 27
_ROWS = 1 << 16
Members = dict[tuple[int, int], np.ndarray]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and holds finite numbers only."""
    return vectors.filter("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")


def _integers(values: np.ndarray) -> np.ndarray:
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() >= _LARGEST:
        raise ValueError(f"components must be smaller than {_LARGEST // SCALE}")
    return scaled.astype(np.int32)


def _nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's nearest entry, the first of equally near ones, and its
    squared distance."""
    found, error = np.zeros(len(members), np.int64), np.zeros(len(members), np.int64)
    for start in range(0, len(members), _ROWS):
        part = slice(start, start + _ROWS)
        own = members[part].astype(np.int64)
        distances = np.stack([((own - entry) ** 2).sum(axis=1) for entry in entries])
        found[part], error[part] = distances.argmin(axis=0), distances.min(axis=0)
    return found, error


def _sent(members: np.ndarray, position: int, entry: np.ndarray, source: int, entries: int) -> Iterator[tuple]:
    """Members by entry, each group addressed to the partition for its
    (position, entry) and the salt ``source``."""
    order = np.argsort(entry, kind="stable")
    present, starts = np.unique(entry[order], return_index=True)
    for e, block in zip(present.tolist(), np.split(members[order], starts[1:])):
        yield source + position * entries + e, (position, e, block.tobytes())


def _gathered(width: int):
    def gather(messages: Iterator[tuple]) -> Iterator[Members]:
        found: dict[tuple[int, int], list[np.ndarray]] = {}
        for _, (position, entry, block) in messages:
            found.setdefault((position, entry), []).append(np.frombuffer(block, np.int32).reshape(-1, width))
        yield {key: np.concatenate(blocks) for key, blocks in found.items()}  # one element a partition
    return gather


def _merged(pair: tuple[Members, Members]) -> Members:
    stayed, came = pair
    return {key: np.concatenate([m[key] for m in (stayed, came) if key in m]) for key in {**stayed, **came}}


def _dealt(vectors: DataFrame, books: np.ndarray, partitions: int) -> RDD:
    """The parts of all vectors, with the members of their nearest entries."""
    count, entries, width = books.shape

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId()
        for batch in batches:
            rows = _integers(batch.column(0).flatten().to_numpy(zero_copy_only=False)).reshape(-1, count, width)
            sent = [(to, *group) for p in range(count)
                    for to, group in _sent(rows[:, p], p, _nearest(rows[:, p], books[p])[0], source, entries)]
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*sent)) or [()] * 4, kinds)],
                                             ["to", "position", "entry", "members"])

    messages = vectors.select("embedding").mapInArrow(deal, "to int, position int, entry int, members binary")
    return (messages.rdd.map(lambda r: (r.to, (r.position, r.entry, bytes(r.members))))
            .partitionBy(partitions, int).mapPartitions(_gathered(width)))


def _moved(members: RDD, books: np.ndarray) -> RDD:
    """``members`` after those with another nearest entry have moved to it."""
    entries, width = books.shape[1:]

    def leave(source: int, own: Iterator[Members]) -> Iterator[tuple]:
        for (position, entry), block in next(own).items():
            nearest = _nearest(block, books[position])[0]
            changed = nearest != entry
            yield from _sent(block[changed], position, nearest[changed], source, entries)

    def stay(own: Members) -> Members:
        return {(p, e): block[_nearest(block, books[p])[0] == e] for (p, e), block in own.items()}

    came = members.mapPartitionsWithIndex(leave).partitionBy(members.getNumPartitions(), int).mapPartitions(_gathered(width))
    return members.map(stay).zip(came).map(_merged)


def _updated(members: RDD, books: np.ndarray) -> np.ndarray:
    """Codebooks of the members' means, rounded down; entries without members
    stay as they are."""
    count, entries, width = books.shape

    def add(own: Members) -> np.ndarray:
        sums = np.zeros((count, entries, width + 1), np.int64)
        for key, block in own.items():
            sums[key] = [*block.sum(axis=0, dtype=np.int64), len(block)]
        return sums

    sums = members.map(add).treeReduce(np.add)
    sizes = sums[..., -1:]
    return np.where(sizes > 0, sums[..., :-1] // np.maximum(sizes, 1), books)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part x entry x component, integers) of the column
    ``embedding`` of ``vectors`` (vec_id, embedding), learned from all rows.

    They start as the vectors with the smallest ids; with fewer vectors there
    are fewer entries.  Vectors that are null, or hold null, infinite or other
    non-numbers, are left out, and so are those of another length than the
    vector with the smallest id.  That length must be a multiple of ``parts``.  Without any
    vector the codebooks have no entries."""
    good = usable(vectors.select("vec_id", "embedding"))
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    length = len(first[0].embedding) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [r.embedding for r in first if len(r.embedding) == length]
    books = _integers(np.array(first, np.float64)).reshape(len(first), parts, length // parts).transpose(1, 0, 2).astype(np.int64)
    if not length:
        return books
    spark, good = vectors.sparkSession, good.filter(F.size("embedding") == length)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    # A partition's members take some 64 MB at most.
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), good.count() * length // (1 << 24) + 1)
    members = None
    for _ in range(rounds):
        previous, members = members, _dealt(good, books, partitions) if members is None else _moved(members, books)
        members.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        known, books = books, _updated(members, books)
        if previous:
            previous.unpersist()
        if (known == books).all():
            break
    members.unpersist()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The usable rows of ``vectors`` as ``row``, with ``code`` (the number of
    each part's nearest entry, two hex digits each) and ``error`` (squared
    distances to them, added up)."""
    length = books.shape[0] * books.shape[2]

    @F.pandas_udf("code string, error long")
    def encoded(embedding: pd.Series) -> pd.DataFrame:
        if not len(embedding):
            return pd.DataFrame({"code": [], "error": []}).astype({"code": str, "error": "int64"})
        rows = _integers(np.stack(embedding)).reshape(len(embedding), books.shape[0], -1)
        found = [_nearest(rows[:, p], book) for p, book in enumerate(books)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [code.tobytes().hex() for code in codes], "error": sum(error for _, error in found)})

    good = usable(vectors).filter(F.size("embedding") == length) if books.size else vectors.limit(0)
    return good.select(F.struct("*").alias("row"), encoded("embedding").alias("found")).select("row", "found.*")
