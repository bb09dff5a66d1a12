"""Packs token sequences of several context sizes out of documents.

Documents are cut where they outgrow the longest window; what is left of them
is routed to the smallest context size (tier) that holds it.  Each document of
a tier opens a window of that size, and the gap behind it is filled with whole
documents of shorter tiers, largest first, and at last with a cut one.  Short
documents that no longer window needs are packed in windows of their own
tier.  So every sequence is full, but for the last one or two of a task.
Sequences of one size are dealt to step groups that hold equally many tokens.

Packing needs no shuffle: each task packs the documents of its own partition.
Sequence numbers contain the partition's number, so the input's partitions
must be repeatable, as those of a stored table are.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trendlake.llm.tokens import tokenizer_bytes, worker_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long, ids binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("context", pa.int32()), ("step_group", pa.int64()), ("ids", pa.binary())])


class Packer:
    """Packs (document, start, length) spans into full windows.

    ``tiers`` are the context sizes, ascending powers of two.  A step group
    takes ``group_tokens`` tokens of one context size."""

    def __init__(self, tiers: tuple[int, ...], group_tokens: int, first_id: int = 0):
        self.tiers, self.group_tokens, self.next_id = tiers, group_tokens, first_id
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), ascending
        self.groups: dict[int, tuple[int, int]] = {}  # context size: its open group and that group's tokens
        self.next_group = first_id
        self.pieces: list[tuple[int, int, int, int, int, int, int]] = []

    def _emit(self, context: int, spans: list[tuple[int, int, int]]) -> None:
        group, tokens = self.groups.get(context, (-1, self.group_tokens))
        if tokens >= self.group_tokens:
            group, tokens, self.next_group = self.next_group, 0, self.next_group + 1
        self.groups[context] = (group, tokens + context)
        offset = 0
        for length, document, start in spans:
            self.pieces.append((document, start, length, self.next_id, offset, context, group))
            offset += length
        self.next_id += 1

    def add(self, document: int, length: int) -> None:
        """Cut the full windows off a document and let its rest wait."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self._emit(longest, [(longest, document, start)])
            start += longest
        if start < length:
            self.waiting.append((length - start, document, start))

    def _fill(self, size: int) -> list[tuple[int, int, int]]:
        """A window of ``size``: the longest waiting span, then the longest
        that fit, then a part of the shortest.  Enough tokens must wait."""
        spans, gap = [], size
        while gap:
            at = bisect_right(self.waiting, (gap, float("inf"), 0))
            if at:
                spans.append(self.waiting.pop(at - 1))
                gap -= spans[-1][0]
            else:
                length, document, start = self.waiting.pop(0)
                spans.append((gap, document, start))
                insort(self.waiting, (length - gap, document, start + gap))
                gap = 0
        return spans

    def _waits(self, tokens: int) -> bool:
        """Whether at least so many tokens wait."""
        for length, _, _ in reversed(self.waiting):
            tokens -= length
            if tokens <= 0:
                return True
        return False

    def pack(self, last: bool = False) -> None:
        """Pack what waits.  Without ``last``, rests that fill no window wait on."""
        self.waiting.sort()
        for shorter, tier in reversed(list(zip((0, *self.tiers), self.tiers))):
            while self.waiting and self.waiting[-1][0] > shorter and self._waits(tier):
                self._emit(tier, self._fill(tier))
        if last:
            for tier in reversed(self.tiers):
                while self._waits(tier):
                    self._emit(tier, self._fill(tier))
            if self.waiting:
                self._emit(self.tiers[-1], self.waiting)
                self.waiting = []


def pack_documents(docs: DataFrame, tokenizer: bytes | None = None, end_id: int = 0,
                   tiers: tuple[int, ...] = (128, 256, 512, 1024), group_tokens: int = 16_384,
                   round_documents: int = 1024) -> DataFrame:
    """One row per piece: which tokens of which document lie where.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``context`` the size its sequence is padded to.  Every document is its
    text's ids and then ``end_id``; null and empty texts are ``end_id`` alone.
    Rows with equal or null ``doc_id`` are packed as separate documents; other
    columns are ignored; an empty table gives no rows."""
    tokenizer = tokenizer or tokenizer_bytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        packer = Packer(tiers, group_tokens, TaskContext.get().partitionId() << 32)
        known: dict[int, tuple[int | None, np.ndarray]] = {}
        serial = 0

        def packed() -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            document, start, length, sequence, offset, context, group = zip(*pieces)
            ids = [known[d][1][s:s + n].tobytes() for d, s, n in zip(document, start, length)]
            columns = [[known[d][0] for d in document], start, length, [len(known[d][1]) for d in document],
                       sequence, offset, context, group, ids]
            waits = {d for _, d, _ in packer.waiting}
            for d in [d for d in known if d not in waits]:
                del known[d]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

        for batch in batches:
            for at in range(0, batch.num_rows, round_documents):
                part = batch.slice(at, round_documents)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    known[serial] = (doc_id, np.append(ids, np.uint32(end_id)).astype("<u4"))
                    packer.add(serial, len(ids) + 1)
                    serial += 1
                packer.pack()
                if packer.pieces:
                    yield packed()
        packer.pack(last=True)
        if packer.pieces:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
