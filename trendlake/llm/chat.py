"""Chat conversations as token ids with a loss mask.

A turn reads ``<|turn|>role<|says|>text<|end|>``.  The three marks are ids of
their own behind the tokenizer's vocabulary and are put in as ids; role and
text are encoded separately, so nothing in them can turn into a mark.  So that
the formatted text can be told apart as well, ``<|`` within a role or a text
gets a backslash in its middle, and one more where it has some already.

The result has a row per turn, which bounds a row's size however long a
conversation is; its turns follow each other by ``turn``."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.llm.tokens import tokenizer_bytes, worker_encoder

MARKS = ("<|turn|>", "<|says|>", "<|end|>")
TURNS = "conv_id long, turn long, ids binary, loss_mask binary"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: DataFrame, tokenizer: bytes | None = None, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Each turn's ids (little-endian unsigned 32-bit integers) and mask (a
    byte per id, 1 where the loss counts: the texts of ``learned`` roles).
    Null roles and texts are empty; null and repeated turns are kept."""
    tokenizer = tokenizer or tokenizer_bytes()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        turn, says, end = (np.array([encoder.size + k], np.uint32) for k in range(3))
        for batch in batches:
            roles = [r or "" for r in batch.column(2).to_pylist()]
            names = encoder.encode([escape(r) for r in roles])
            texts = encoder.encode([escape(t or "") for t in batch.column(3).to_pylist()])
            if not roles:
                continue
            ids = np.concatenate([x for name, text in zip(names, texts) for x in (turn, name, says, text, end)])
            lengths = np.array([(len(name) + 2, len(text), 1) for name, text in zip(names, texts)])
            bounds = np.cumsum(lengths).reshape(lengths.shape)
            # +1 where a learned text starts, -1 where it ends: the prefix sum is the mask.
            steps = np.zeros(len(ids) + 1, np.int8)
            counts = np.isin(roles, learned)
            np.add.at(steps, bounds[counts, 0], 1)
            np.add.at(steps, bounds[counts, 1], -1)
            mask = np.cumsum(steps[:-1], dtype=np.int8)
            cuts = np.concatenate([[0], bounds[:, 2]])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.int64()),
                pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([mask[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["conv_id", "turn", "ids", "loss_mask"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(assemble, TURNS)


def conversation_digests(formatted: DataFrame, tokenizer: bytes | None = None) -> DataFrame:
    """What the ids and masks of :func:`format_turns` say, per conversation:
    turns, digest of roles and texts, characters and digest of the text under
    the mask, and characters of the formatted text with its marks.

    Turns stream past in order, so a conversation of any length needs no more
    memory than a batch."""
    tokenizer = tokenizer or tokenizer_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        current: list | None = None  # id, turns, digest, loss characters, loss digest, characters

        def closed() -> pa.RecordBatch:
            values = [x.hexdigest() if hasattr(x, "hexdigest") else x for x in current]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              [c.split()[0] for c in DIGESTS.split(", ")])

        for batch in batches:
            own = [np.frombuffer(x, "<u4") for x in batch.column(1).to_pylist()]
            masks = [np.frombuffer(x, np.uint8).astype(bool) for x in batch.column(2).to_pylist()]
            says = [int(np.flatnonzero(ids == encoder.size + 1)[0]) for ids in own]
            roles = encoder.decode([ids[1:at] for ids, at in zip(own, says)])
            texts = encoder.decode([ids[at + 1:-1] for ids, at in zip(own, says)])
            learned = encoder.decode([ids[mask] for ids, mask in zip(own, masks)])
            for conv_id, role, text, loss in zip(batch.column(0).to_pylist(), roles, texts, learned):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        yield closed()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                plain = unescape(loss)
                current[1] += 1
                current[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                current[3] += len(plain)
                current[4].update(plain.encode())
                current[5] += len(role) + len(text) + sum(map(len, MARKS))
        if current is not None:
            yield closed()

    return (formatted.select("conv_id", "ids", "loss_mask", "turn").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "ids").drop("turn").mapInArrow(digest, DIGESTS))
