"""The tree of all beginnings that conversations share, to see how much text a
cache of common beginnings would save.

Conversations become sequences of turn digests, sorted and cut into shards.  A
shard writes its tree as balanced parentheses: ``(`` where a node begins and
``)`` behind its last descendant.  Blocks that know their lowest and highest
excess of open parentheses find where a subtree closes.  Counting ``()`` pairs
gives its leaves, and running sums over the nodes its members and savings.

Only nodes on a shard's first or last path (its spines) can continue in other
shards.  Their counts, two paths a shard, are added up and passed on to their
ancestors, and complete what the shards know of their own nodes' parents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, functions as F

from trendlake.session import settled

#: Bytes of a turn's digest.
_DIGEST = 16
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SPINE = ("shard int, key binary, parent binary, depth long, chars long, n_convs long, least long, "
          "n_children long, n_leaves long, saved long, ends string")


class Parentheses:
    """Balanced parentheses with blocks of blocks that know the lowest and the
    highest excess in them."""

    def __init__(self, signs: np.ndarray):
        self.opens = np.flatnonzero(signs > 0)
        self.excess = np.cumsum(signs, dtype=np.int64)
        self.levels = [(self.excess, self.excess)]
        while len(self.levels[-1][0]) > 1:
            low, high = (np.pad(side, (0, len(side) % 2), mode="edge").reshape(-1, 2) for side in self.levels[-1])
            self.levels.append((low.min(axis=1), high.max(axis=1)))
        pairs = (signs[:-1] > 0) & (signs[1:] < 0)
        self.pairs = np.concatenate([[0], np.cumsum(pairs), [int(pairs.sum())]])

    def _within(self, level: int, block: np.ndarray, excess: np.ndarray) -> np.ndarray:
        low, high = self.levels[level]
        at = np.minimum(block, len(low) - 1)
        return (block < len(low)) & (low[at] <= excess) & (excess <= high[at])

    def closing(self) -> np.ndarray:
        """Where each ``(`` is closed: the next place with less excess.  All
        are searched at once, up through larger blocks and down again."""
        wanted = self.excess[self.opens] - 1
        block, found = self.opens + 1, np.full(len(self.opens), -1)
        for level in range(len(self.levels)):
            for _ in range(2):  # a block and, if it is the first of two, its neighbour
                here = (found < 0) & self._within(level, block, wanted)
                found[here] = level
                block = np.where((found < 0) & (block % 2 == 1), block + 1, block)
            block = np.where(found < 0, block // 2, block)
        for level in range(len(self.levels) - 1, 0, -1):
            down = found >= level
            block = np.where(down, 2 * block, block)
            block += down & ~self._within(level - 1, block, wanted)
        return block


class Shard:
    """The tree of sorted conversations: nodes in the order of a walk from the
    root, and for each what lies below it."""

    def __init__(self, ids: np.ndarray, paths: list[bytes], chars: np.ndarray):
        ended, opened, parents, stack, before = [], [], [np.zeros(1, np.int64)], [0], b""
        nodes = 1
        for path in paths:
            common = _common(before, path)
            more = len(path) // _DIGEST - common
            ended.append(len(stack) - 1 - common)
            opened.append(more)
            if more:
                del stack[common + 1:]
                new = range(nodes, nodes + more)
                parents.append(np.array([stack[-1], *new[:-1]]))
                stack.extend(new)
                nodes += more
            before = path
        counts = np.array([0, 1, *(n for pair in zip(ended, opened) for n in pair), len(stack)])
        tree = Parentheses(np.repeat(np.resize([-1, 1], len(counts)), counts))
        closing = tree.closing()
        stop = np.searchsorted(tree.opens, closing)  # behind a node's last descendant

        self.ids, self.parent = ids, np.concatenate(parents)
        self.depth = tree.excess[tree.opens] - 1
        # Conversations are sorted, so those of a subtree are in a row.
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(np.cumsum(opened), minlength=nodes))])
        self.first, self.last = self.ends[:-1], self.ends[stop]
        self.n_convs = self.last - self.first
        self.least = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([self.first, self.last], axis=1).ravel())[::2]
        texts = np.cumsum([len(path) // _DIGEST for path in paths])
        own = np.repeat(texts, opened) + self.depth[1:] - np.repeat(np.diff(texts, prepend=0), opened) - 1
        self.chars = np.concatenate([[0], chars[own]])
        saved = np.concatenate([[0], np.cumsum((self.n_convs - 1) * self.chars)])
        self.saved = saved[stop] - saved[:-1]
        self.n_leaves = tree.pairs[closing] - tree.pairs[tree.opens]
        self.n_children = np.bincount(self.parent[1:], minlength=nodes)
        self.spines = [(paths[0], range(len(paths[0]) // _DIGEST + 1)), (paths[-1], stack)]

    def spine_keys(self) -> dict[int, tuple[bytes, bytes | None]]:
        """For each node on the first and the last path its key, the same in
        every shard, and its parent's."""
        keys = {}
        for path, nodes in self.spines:
            digest, parent = hashlib.sha256(), None
            for depth, node in enumerate(nodes):
                digest.update(path[(depth - 1) * _DIGEST:depth * _DIGEST] if depth else b"")
                keys[node] = (digest.digest(), parent)
                parent = digest.digest()
        return keys

    def ending(self, node: int) -> str:
        """The ids of the conversations that end at a node."""
        return ",".join(map(str, self.ids[self.ends[node]:self.ends[node + 1]].tolist()))


def _common(a: bytes, b: bytes) -> int:
    """How many digests two paths share from the start."""
    shared, most = 0, min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // _DIGEST
    while a[shared:shared + _DIGEST] == b[shared:shared + _DIGEST]:
        shared += _DIGEST
    return shared // _DIGEST


def _shard(batches: Iterator[pa.RecordBatch]) -> Shard | None:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return None
    table = pa.Table.from_batches(batches)
    chars = np.concatenate([b.column("chars").flatten().to_numpy() for b in batches])
    return Shard(table["conv_id"].to_numpy(), table["path"].to_pylist(), chars)


def _spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard knows of the nodes on its spines: their members, and the
    children, leaves and savings below them that are on no spine."""
    shard = _shard(batches)
    if shard is None:
        return
    keys = shard.spine_keys()
    own = np.array(sorted(keys))
    spine = np.isin(np.arange(len(shard.depth)), own)
    inner = np.flatnonzero(~spine & spine[shard.parent])
    below = np.zeros((3, len(spine)), np.int64)
    for row, values in zip(below, (np.ones(len(inner), np.int64), shard.n_leaves[inner], shard.saved[inner])):
        np.add.at(row, shard.parent[inner], values)
    number = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_arrays([
        pa.array([number] * len(own), pa.int32()), pa.array([keys[n][0] for n in own], pa.binary()),
        pa.array([keys[n][1] for n in own], pa.binary()),
        *[pa.array(v[own], pa.int64()) for v in (shard.depth, shard.chars, shard.n_convs, shard.least, *below)],
        pa.array([shard.ending(n) for n in own], pa.string())],
        ["shard", "key", "parent", "depth", "chars", "n_convs", "least", "n_children", "n_leaves", "saved", "ends"])


def _completed(parts: list[Row]) -> dict[bytes, dict]:
    """The spines' nodes with the sums of all shards, passed on to ancestors."""
    nodes: dict[bytes, dict] = {}
    for part in parts:
        known = nodes.setdefault(part.key, {**part.asDict(), **dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved"), 0)})
        known["least"] = min(known["least"], part.least)
        for name in ("n_convs", "n_children", "n_leaves", "saved"):
            known[name] += part[name]
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["saved"] += (node["n_convs"] - 1) * node["chars"]
        node["n_leaves"] += node["n_children"] == 0
        if above := nodes.get(node["parent"]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved"] += node["saved"]
    return nodes


def _hashed(rows: Iterator[Row]) -> Iterator[tuple[bytearray, str]]:
    """The digest of each key's lists of ids, which come in order."""
    key, digest = None, hashlib.sha256()
    for row in rows:
        if row.key != key:
            if key is not None:
                yield key, digest.hexdigest()
            key, digest = row.key, hashlib.sha256()
        else:
            digest.update(b",")
        digest.update(row.ends.encode())
    if key is not None:
        yield key, digest.hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turn digests in a row (``path``) and the length of
    each turn's text (``chars``)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
                    F.length(text).alias("chars"))
    rows = turns.select("conv_id", turn.alias("one"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    ordered = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.digest", "")).alias("path"),
                          F.col("turns.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the
    empty one included: conv_id (the smallest of its members, which are the
    conversations that start so), depth (turns), parent_conv_id (the parent's
    conv_id), n_convs (members), n_children, n_leaves (nodes without children
    in its subtree), saved_tokens (characters of text that need not be repeated
    in its subtree) and ends_sha256 (of the comma-joined ids of members that end
    here, in ascending order).

    ``turns`` has conv_id, turn, role and text; turns are ordered, null first,
    and equal ones by their digests.  Null roles and texts are empty.  Rows
    without conv_id are left out.  ``conversations`` (conv_id) can name further
    ones that have no turns.  No conversations, no rows.  A shard holds about
    ``shard_turns`` turns at most.  A conversation's digests (16 bytes a turn) are
    held together, its texts are not."""
    spark = turns.sparkSession
    paths = settled(_paths(turns, conversations))
    count = (paths.agg(F.sum(F.size("chars"))).first()[0] or 0) // shard_turns + 1
    count = max(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Equal conversations are told apart by id, so that any number can be split.
    shards = settled(paths.repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    spines = settled(shards.mapInArrow(_spines, _SPINE))
    nodes = _completed(spines.drop("ends").collect())  # two paths a shard
    least = spark.sparkContext.broadcast({key: node["least"] for key, node in nodes.items()})

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _shard(batches)
        if shard is None:
            return
        keys, above = shard.spine_keys(), shard.least.copy()
        for node, (key, _) in keys.items():
            above[node] = least.value[key]
        inner = np.setdiff1d(np.arange(len(above)), list(keys))
        columns = (shard.least, shard.depth, above[shard.parent], shard.n_convs, shard.n_children, shard.n_leaves, shard.saved)
        for start in range(0, len(inner), 50_000):
            some = inner[start:start + 50_000]
            ends = [hashlib.sha256(shard.ending(n).encode()).hexdigest() for n in some]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[some], pa.int64()) for c in columns), pa.array(ends, pa.string())],
                [field.split()[0] for field in _NODE.split(", ")])

    hashed = (spines.filter("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
              .rdd.mapPartitions(_hashed))
    ends = spark.createDataFrame(hashed, "key binary, ends_sha256 string")
    rows = [(key, n["least"], n["depth"], nodes[n["parent"]]["least"] if n["parent"] else None, n["n_convs"],
             n["n_children"], n["n_leaves"], n["saved"]) for key, n in nodes.items()]
    shared = spark.createDataFrame(rows, "key binary, " + _NODE.rpartition(",")[0]).join(ends, "key", "left").drop("key")
    return shards.mapInArrow(own, _NODE).unionByName(shared.fillna(hashlib.sha256().hexdigest(), "ends_sha256"))
