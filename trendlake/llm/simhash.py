"""Near-duplicate detection by SimHash fingerprints in vantage-point trees.

A fingerprint bit is 1 where over half of a text's word shingles have it set
in their hash, so texts with nearly the same shingles get fingerprints that
differ in few bits.  All pairs of fingerprints within the given distance are
found exactly:

* The 64 bits are cut into groups.  With more groups than ``distance``, two
  near fingerprints agree fully in all but ``distance`` of them, so there is a
  vantage-point tree for each choice of the other groups' bits.  With fewer
  groups, each has a tree, and near fingerprints differ in at most ``distance
  // groups`` bits of one.  (Over all 64 bits at once nearly all fingerprints
  lie about 32 bits apart, and hardly any branch could be pruned.)
* A node parts those near its vantage point from those beyond a radius.  By
  the triangle inequality, a pair on both sides has its far member within the
  search distance of the border, so only such fingerprints go to both sides.
  The leaves are the shards in which pairs are compared.  Where near
  fingerprints agree in all of a tree's bits, a leaf is parted further by them.
* Within a shard, fingerprints are ordered by their distance from one of them.
  By the same inequality each meets only those at nearly the same distance.
* Where more fingerprints than a shard should hold agree in all of a tree's
  bits, they are cut into blocks, and every two blocks meet in a task of their own.

Larger corpora get more groups, so that few fingerprints agree by chance: each
goes to 5 shards up to 8 million fingerprints, to 15 up to 2 billion.

A shard reports for each fingerprint one link to its group there, not all
pairs, and the groups are joined over all shards."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendlake.llm.components import connected_components
from trendlake.session import settled


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash over all shingles of ``words`` lower-cased words (A-Z), repeats
    included.  Shorter texts are one shingle; no words give 0."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[k:] for k in range(words)])) if len(found) > words else [b" ".join(found)]
    total, ones = 0, np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        total += len(part)
        ones += np.unpackbits(part.byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and fingerprint (long: the 64 bits as a signed number)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_masks(groups: int, distance: int) -> list[np.uint64]:
    """The bits that each tree looks at: all choices of ``groups - distance``
    of the groups, at least one at a time."""
    cuts = [64 * k // groups for k in range(groups + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [np.uint64(sum(chosen)) for chosen in itertools.combinations(parts, max(1, groups - distance))]


def enough_groups(total: int, distance: int, capacity: int, most_trees: int = 100) -> int:
    """The fewest groups with which chance lets no more than ``capacity`` of
    ``total`` fingerprints agree in a tree's bits; no more than ``most_trees``
    trees, unless even the first choice has more."""
    groups = distance + 1
    while (total >> min(int(m).bit_count() for m in bit_masks(groups, distance)) > capacity
           and math.comb(groups + 1, distance) <= most_trees):
        groups += 1
    return groups


class ShardTree:
    """A vantage-point tree over the bits of ``mask``, built from a sample
    that stands for ``total`` fingerprints.  Fingerprints within ``reach`` of
    each other in these bits share one of its shards of about ``capacity``."""

    def __init__(self, sample: np.ndarray, total: int, mask: np.uint64, reach: int, capacity: int):
        self.mask, self.reach, self.capacity, self.shards = mask, reach, capacity, 0
        self.agreed = np.uint64(0) if reach else mask  # bits in which near fingerprints agree
        self.scale = total / max(len(sample), 1)
        self.least = max(16, len(sample) // 256)
        self.root = self._grow(sample)

    def _away(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def _grow(self, points: np.ndarray) -> tuple:
        """(vantage, radius, near, far) or a leaf: (first shard, shards,
        {agreed bits that too many share: blocks})."""
        if len(points) * self.scale > self.capacity and len(points) > self.least:
            best = None
            for vantage in points[:: len(points) // 8][:8]:
                away = self._away(points, vantage)
                for radius in {int(np.quantile(away, part)) for part in (0.3, 0.4, 0.5)}:
                    near, far = away <= radius + self.reach, away > radius
                    larger = max(np.count_nonzero(near), np.count_nonzero(far))
                    if best is None or larger < best[0]:
                        best = (larger, vantage, radius, near, far)
            if best[0] <= 0.9 * len(points):
                return (best[1], best[2], self._grow(points[best[3]]), self._grow(points[best[4]]))
        bits, counts = np.unique(points & self.agreed, return_counts=True)
        crowded = (counts * self.scale > self.capacity) & (counts > 8)
        blocks = dict(zip(bits[crowded], np.ceil(counts[crowded] * self.scale / self.capacity).astype(int).tolist()))
        shards = max(1, round(counts[~crowded].sum() * self.scale / self.capacity)) if self.agreed else 1
        first, self.shards = self.shards, self.shards + shards + len(blocks)
        return (first, shards, blocks)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Points with the shard that each goes to, and the two of the shard's
        blocks that meet there."""
        open_nodes = [(self.root, points)]
        while open_nodes:
            node, own = open_nodes.pop()
            if not len(own):
                continue
            if len(node) == 4:
                away = self._away(own, node[0])
                open_nodes += [(node[2], own[away <= node[1] + self.reach]), (node[3], own[away > node[1]])]
                continue
            first, shards, crowded = node
            for k, (bits, blocks) in enumerate(crowded.items()):
                inside = own & self.agreed == bits
                crowd, own = own[inside], own[~inside]
                block = _spread(crowd, blocks)
                for other in range(blocks):
                    yield crowd, np.full(len(crowd), first + shards + k), np.minimum(block, other), np.maximum(block, other)
            alone = np.zeros(len(own), np.int64)
            yield own, first + _spread(own & self.agreed, shards), alone, alone


def _spread(values: np.ndarray, parts: int) -> np.ndarray:
    """A part for each value, the same for equal ones."""
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts


def near_links(points: np.ndarray, distance: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect all of ``points`` (distinct) within
    ``distance`` of each other, directly or over others; one a point at most."""
    away = np.bitwise_count(points ^ points[:1]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    points, away = points[order], away[order]
    root = np.arange(len(points))
    for at in range(0, len(points), block):
        part = points[at:at + block]
        end = np.searchsorted(away, away[at + len(part) - 1] + distance, "right")
        a, b = np.nonzero(np.bitwise_count(part[:, None] ^ points[None, at:end]) <= distance)
        a, b = a + at, b + at
        while True:
            apart = root[a] != root[b]
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(points))
    return points[linked], points[root[linked]]


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4, groups: int | None = None,
                          capacity: int = 2048, sample: int = 65_536) -> DataFrame:
    """doc_id, fingerprint (long) and component_id: the smallest id among all
    documents that links of at most ``distance`` bits reach.

    The trees are fitted to about ``sample`` fingerprints; the search is exact
    with any number of bit ``groups`` (by default the corpus size sets it).
    Texts without words have fingerprint 0.  Null ids count as the largest: a
    component of such rows alone has a null id."""
    prints = settled(fingerprints(docs, words))
    distinct = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    total = distinct.count()
    chosen = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(max(total, 1))) < sample).limit(2 * sample)
    points = chosen.select("fingerprint").toPandas().fingerprint.to_numpy(np.int64).view(np.uint64)
    groups = groups or enough_groups(total, distance, capacity)
    grown = [ShardTree(np.sort(points), total, mask, distance // groups, capacity) for mask in bit_masks(groups, distance)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for k, tree in enumerate(grown):
                parts = [(near.view(np.int64), *place) for near, *place in tree.route(own)]
                if parts:
                    columns = [np.concatenate(c) for c in zip(*parts)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (columns[0], np.full(len(columns[0]), k), *columns[1:])],
                                                     ["fingerprint", "tree", "shard", "low", "high"])

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = near_links(np.sort(shard.fingerprint.to_numpy(np.int64).view(np.uint64)), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    found = settled(distinct.select("fingerprint")
                    .mapInArrow(route, "fingerprint long, tree long, shard long, low long, high long")
                    .groupBy("tree", "shard", "low", "high").applyInPandas(links, "a long, b long"))
    roots = connected_components(found)
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
