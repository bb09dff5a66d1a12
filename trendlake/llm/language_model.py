"""A bigram language model with deleted interpolation.

The probability of a word mixes its relative frequency after the word before,
its relative frequency anywhere, and an equal share for every word.  How much
each counts depends on how often the word before was seen: there are weights
for every power of two of that count.  Expectation-maximisation learns them on
documents whose own words are deleted from the counts.

The counts grow with the corpus and are never held in one place.  Documents
are packed into blocks of bounded size where they are read.  Each block sends the
keys of its distinct words and word pairs, sorted and compressed, to the tasks
that own them; those add up all blocks' counts and answer each block with the
totals in the order of its own keys, so that answers need no keys.  A block then
notes the totals of all its words.  They are all that the weights are learned
from, and all that the scores need."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from trendlake.session import settled

#: Bits of a pair's key.  Words have 63.
PAIR_BITS = 48
#: The key of the end of a document, which is also what is before its first word.
END = np.uint64(0x2545F4914F6CDD1D)
_COUNTS = "owner int, block long, kind int, keys binary, counts binary"
_TOTALS = "block long, owner int, kind int, counts binary, distinct long, tokens long"
_NOTES = "doc_ids array<long>, sizes array<long>, words binary, pairs binary, cells array<long>, times array<long>"

# A word's key is the sum of its bytes' random numbers, each times a power of an
# odd number for its place.  Differences of running sums give it for all words of
# a text at once, and the inverse power moves each word's first place to 0.
_SPAN = 1 << 15
_FACTOR = 0x9E3779B97F4A7C13
_POWERS, _INVERSES = (np.cumprod(np.r_[np.uint64(1), np.full(_SPAN, f, np.uint64)])
                      for f in (np.uint64(_FACTOR), np.uint64(pow(_FACTOR, -1, 1 << 64))))
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def _packed(values: np.ndarray) -> bytes:
    """Integers with many leading zero bytes, compressed byte by byte."""
    import zstandard

    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _long_key(word: np.ndarray) -> int:
    """The key of a word of any length."""
    pieces = (word[at:at + _SPAN] for at in range(0, len(word), _SPAN))
    return sum(int((_BYTES[p] * _POWERS[:len(p)]).sum()) * pow(_FACTOR, k * _SPAN, 1 << 64) for k, p in enumerate(pieces)) % (1 << 64)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """63-bit keys of the words between ``starts`` and ``ends`` in a text's
    bytes; A-Z count as a-z."""
    keys, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + _SPAN, "right"))
        if last == first:
            last += 1
            keys[first] = _long_key(data[base:ends[first]])
        else:
            part = data[base:ends[last - 1]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[:len(part)])])
            keys[first:last] = (sums[ends[first:last] - base] - sums[starts[first:last] - base]) * _INVERSES[starts[first:last] - base]
        first = last
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(29))) >> np.uint64(1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all documents' words and ends, and each one's number."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    borders = offsets - offsets[0]
    white = np.ones(len(data) + 2, bool)
    white[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    first = white[:-1].copy()  # of each byte and the end: nothing of a word is before it
    first[borders] = True
    starts = np.flatnonzero(first[:-1] & ~white[1:-1])
    ends = np.flatnonzero((first[1:] | white[2:]) & ~white[1:-1]) + 1
    words = np.searchsorted(starts, borders[1:])  # before the end of each document
    return np.insert(word_keys(data, starts, ends), words, END >> np.uint64(1)), np.diff(words, prepend=0) + 1


class Block:
    """The words of some documents, as places in the sorted distinct keys of
    words (``words``) and pairs (``pairs``)."""

    def __init__(self, packed: bytes):
        docs = pa.ipc.open_stream(packed).read_all()
        texts = docs["text"].combine_chunks()
        self.doc_ids = docs["doc_id"]
        tokens, self.sizes = _tokens(texts)
        self.ends = np.cumsum(self.sizes)
        self.learned = np.repeat(docs["learned"].to_numpy(), self.sizes)
        before = np.concatenate([tokens[-1:], tokens[:-1]])  # the last token of all is an end
        mixed = (before * np.uint64(0x9E3779B97F4A7C15) ^ tokens) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mixed >> np.uint64(64 - PAIR_BITS), return_inverse=True)

    def shares(self, kind: int, owners: int) -> Iterator[tuple[int, slice]]:
        """Each owner with its part of the sorted keys."""
        keys, bits = (self.words, 63) if kind == 1 else (self.pairs, PAIR_BITS)
        cuts = np.searchsorted(keys, np.arange(owners, dtype=np.uint64) * np.uint64((1 << bits) // owners))
        for owner, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)])):
            if b > a:
                yield owner, slice(int(a), int(b))

    def before(self, values: np.ndarray) -> np.ndarray:
        """For each token the value of the one before it; for a document's
        first word that of the document's end."""
        shifted = np.concatenate([values[:1], values[:-1]])
        shifted[self.ends - self.sizes] = values[self.ends - 1]
        return shifted

    def left(self, totals: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each token its total without its own document's."""
        of = np.repeat(np.arange(len(self.sizes)), self.sizes) * len(totals) + places
        same = pd.factorize(of)[0]
        return totals[places] - np.bincount(same)[same]


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """The documents (doc_id, text, learned) of each partition, packed into
    blocks of about ``block_chars`` of text, or of one longer document."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                              ["block", "docs"])

        for batch in batches:
            lengths = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(lengths):
                done = lengths[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(lengths, done + block_chars - size, "right")))
                held.append(batch.slice(start, stop - start))
                size, start = size + lengths[stop - 1] - done, stop
                if size >= block_chars or start < len(lengths):
                    yield packed()
                    number, held, size = number + 1, [], 0
        if held:
            yield packed()

    return docs.mapInArrow(pack, "block long, docs binary")


def _count(blocks: DataFrame, owners: int) -> DataFrame:
    """For each block and owner the totals of the block's keys over all
    blocks' training documents, and rows (block -1) with the owners' number of
    distinct words and of tokens."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, docs in _rows(batches):
            block, rows = Block(docs), []
            for kind, keys, places in ((1, block.words, block.word), (2, block.pairs, block.pair)):
                counts = np.bincount(places[block.learned], minlength=len(keys)).astype(np.uint32)
                for owner, part in block.shares(kind, owners):
                    rows.append((owner, number, kind, _packed(np.diff(keys[part], prepend=np.uint64(0))), _packed(counts[part])))
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["owner", "block", "kind", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpacked(c, np.uint32) for c in table["counts"].to_pylist()])
        totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
        answers = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
        owner, kind, n = table["owner"][0].as_py(), table["kind"][0].as_py(), len(keys)
        seen = (int((totals > 0).sum()), int(totals.sum())) if kind == 1 else (0, 0)
        return pa.table({
            "block": pa.array([*table["block"].to_pylist(), -1], pa.int64()), "owner": pa.array([owner] * (n + 1), pa.int32()),
            "kind": pa.array([kind] * (n + 1), pa.int32()), "counts": pa.array([*map(_packed, answers), b""], pa.binary()),
            "distinct": pa.array([0] * n + [seen[0]], pa.int64()), "tokens": pa.array([0] * n + [seen[1]], pa.int64())})

    return blocks.mapInArrow(send, _COUNTS).groupBy("kind", "owner").applyInArrow(add, _TOTALS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows one at a time, as a block can be large."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(column[k].as_py() for column in batch.columns)


def _buckets(context: np.ndarray) -> np.ndarray:
    return np.frexp(context.astype(np.float64))[1]


def _steps(share: np.ndarray) -> np.ndarray:
    """Shares in steps of an eighth of a power of two, from 0 (no share) on."""
    with np.errstate(divide="ignore"):
        return np.maximum(np.round(8 * np.log2(share)) + 1000, 0).astype(np.int64)


def _note(blocks: DataFrame, answers: DataFrame, tokens: int) -> DataFrame:
    """For each block the totals of all its words and pairs, and ``times`` how
    often each of its ``cells`` occurs: a training word's bucket and its two
    frequencies without its own document, which is all that learning needs."""

    def note(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs["docs"][0].as_py())
        rows = sorted(zip(*(answers[c].to_pylist() for c in ("kind", "owner", "counts"))))
        words, pairs = (np.concatenate([_unpacked(c, np.int64) for k, _, c in rows if k == kind]) for kind in (1, 2))
        word, pair = block.left(words, block.word), block.left(pairs, block.pair)
        word, pair, context, others = (column[block.learned] for column in (
            word, pair, block.before(word), tokens - np.repeat(block.sizes, block.sizes)))
        cells, times = np.unique((_buckets(context).astype(np.int64) << 40) + (_steps(pair / np.maximum(context, 1)) << 20)
                                 + _steps(word / np.maximum(others, 1)), return_counts=True)
        columns = [block.doc_ids.to_pylist(), block.sizes, _packed(words[block.word]), _packed(pairs[block.pair]), cells, times]
        kinds = [pa.list_(pa.int64())] * 2 + [pa.binary()] * 2 + [pa.list_(pa.int64())] * 2
        return pa.table([pa.array([c], k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in _NOTES.split(", ")])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(note, _NOTES)


def _learn_weights(notes: DataFrame, distinct: int, rounds: int = 50) -> np.ndarray:
    """Weights (bucket x component) that make the words of all training
    documents likeliest.  There are so few different cells that they are gathered."""
    seen = (notes.select(F.explode(F.arrays_zip("cells", "times")).alias("of")).groupBy("of.cells")
            .agg(F.sum("of.times").alias("times")).toPandas())
    weights = np.full((65, 3), 1 / 3)
    if not len(seen):
        return weights
    cells, times = seen.cells.to_numpy(), seen.times.to_numpy()
    bucket = cells >> 40
    shares = [(cells >> 20) & 0xFFFFF, cells & 0xFFFFF]
    chances = np.stack([*(np.where(s > 0, 2.0 ** ((s - 1000) / 8), 0) for s in shares), np.full(len(cells), 1 / (distinct + 1))], axis=1)
    for _ in range(rounds):
        parts = weights[bucket] * chances
        parts *= (times / parts.sum(axis=1))[:, None]
        sums = np.zeros_like(weights)
        np.add.at(sums, bucket, parts)
        # A few words' worth of the mean keeps rare buckets from extremes.
        sums += 5 * sums.sum(axis=0) / sums.sum()
        sums[0, 0] = 0  # no pair begins with a word that was never seen
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, block_chars: int = 16_000_000) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, learned) where
    ``learned`` is true, and score all: doc_id, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (log10 by smoothed frequencies of
    words alone) and score (log10 probability by the model).

    Words are what white space separates, in lower case (A-Z), and each
    document has an end token.  Null and empty texts are the end alone.  Rows
    with equal or null ids are scored one by one."""
    blocks = settled(_blocks(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                                         F.coalesce("learned", F.lit(False)).alias("learned")), block_chars))
    # As the corpus grows so do the owners, and each keeps a few blocks' keys.
    size = blocks.agg(F.sum(F.octet_length("docs"))).first()[0] or 0
    totals = settled(_count(blocks, 1 << max(6, (size // (block_chars // 2)).bit_length())))
    tokens, distinct = (int(x or 0) for x in totals.filter("block = -1").agg(F.sum("tokens"), F.sum("distinct")).first())
    notes = settled(_note(blocks, totals.filter("block >= 0").select("block", "owner", "kind", "counts"), tokens))
    weights = _learn_weights(notes, distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sizes, words, pairs in _rows(batches):
            word, pair, ends = _unpacked(words, np.int64), _unpacked(pairs, np.int64), np.cumsum(sizes)
            starts = ends - sizes
            context = np.concatenate([word[-1:], word[:-1]])  # before a first word is an end
            base = np.log10((word + 0.1) / (tokens + 0.1 * (distinct + 1)))
            mix = weights[_buckets(context)]
            chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (distinct + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)), pa.array(np.full(len(starts), tokens, np.int64)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return notes.select("doc_ids", "sizes", "words", "pairs").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
