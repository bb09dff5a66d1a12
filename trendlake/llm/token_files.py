"""Token files: every document's ids, compressed on their own with one shared
dictionary, so that a short document can be read without its neighbours.

A folder holds ``dictionary`` (may be empty), ``files`` (a table that lists
the token files that belong to the folder) and the token files.  One is

    magic, 8 bytes | hash of the dictionary, 8 bytes | bytes per id, 8 bytes
    the documents' compressed ids, one after the other
    index: for each document its id, whether it has one, end in the file, number of ids
    start of the index, number of documents, magic, 8 bytes each

with little-endian integers.  Documents lie in ascending order of doc_id
within a file and from file to file.  A file gets its place by the table
alone, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trendlake.llm.common import bounded_sample
from trendlake.llm.tokens import tokenizer_bytes, worker_encoder
from trendlake.sources.tables import filesystem_of, qualified

MAGIC = b"TOKENS01"
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "<u8"), ("end", "<u8"), ("ids", "<u8")])
DOCUMENTS = "doc_id long, start long, ids binary"
_FILES = "part int, file string, documents long, tokens long"


def train_dictionary(docs: DataFrame, tokenizer: bytes, documents: int = 1000, size: int = 32_768,
                     longest: int = 16_384) -> bytes:
    """A dictionary for short documents, fitted on those of about ``documents``
    that have at most ``longest`` characters.  Empty where there is too little
    text."""
    rows = bounded_sample(docs, F.col("doc_id"), documents).filter(F.length("text").between(1, longest))
    texts = [r.text for r in rows.select("text").toLocalIterator()]
    encoder = worker_encoder(tokenizer)
    width = _width(tokenizer)
    samples = [ids.astype(width).tobytes() for ids in encoder.encode(texts)]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples
        return b""


def _width(tokenizer: bytes) -> str:
    """The smallest type that holds every id and the end id."""
    return "<u2" if worker_encoder(tokenizer).size <= 1 << 16 else "<u4"


def _digest(dictionary: bytes) -> bytes:
    import xxhash

    return xxhash.xxh64(dictionary).intdigest().to_bytes(8, "little")


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes | None = None, end_id: int = 2) -> None:
    """Write every text of ``docs`` (doc_id, text) to a new ``folder`` that all
    executors reach.  Null and empty texts hold ``end_id`` alone.  Null ids
    come first; rows with equal ids are all kept, ordered by text."""
    tokenizer, folder = tokenizer or tokenizer_bytes(), qualified(docs.sparkSession, folder)
    dictionary, width = train_dictionary(docs, tokenizer), _width(tokenizer)
    store, root = filesystem_of(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/dictionary") as f:
        f.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = worker_encoder(tokenizer, capacity=1_000_000)
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)
                                          if dictionary else None)
        store, root = filesystem_of(folder)
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens"
        index: list[tuple[int, int, int, int]] = []
        with store.open_output_stream(f"{root}/{name}") as f:
            f.write(MAGIC + _digest(dictionary) + np.dtype(width).itemsize.to_bytes(8, "little"))
            end = 24
            while first is not None:
                for at in range(0, first.num_rows, 512):
                    rows = first.slice(at, 512)
                    for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                        data = packer.compress(np.append(ids, np.uint32(end_id)).astype(width).tobytes())
                        f.write(data)
                        end += len(data)
                        index.append((doc_id or 0, doc_id is not None, end, len(ids) + 1))
                first = next(batches, None)
            f.write(np.array(index, INDEX).tobytes())
            f.write(end.to_bytes(8, "little") + len(index).to_bytes(8, "little") + MAGIC)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "file": [name], "documents": [len(index)],
            "tokens": [sum(x[3] for x in index)]})

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, _FILES).write.parquet(f"{folder}/files"))


class TokenFile:
    """One token file, opened at its index; documents are read by position."""

    def __init__(self, folder: str, name: str):
        store, root = filesystem_of(folder)
        self._file = store.open_input_file(f"{root}/{name}")
        size = self._file.size()
        tail = self._file.read_at(24, size - 24)
        head = self._file.read_at(24, 0)
        if head[:8] != MAGIC or tail[16:] != MAGIC:
            raise ValueError(f"{name} is no complete token file")
        with store.open_input_stream(f"{root}/dictionary") as f:
            dictionary = f.read()
        if _digest(dictionary) != head[8:16]:
            raise ValueError(f"{name} was written with another dictionary")
        self._width = f"<u{int.from_bytes(head[16:], 'little')}"
        self._reader = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        start = int.from_bytes(tail[:8], "little")
        self.index = np.frombuffer(self._file.read_at(size - 24 - start, start), INDEX)
        self._starts = np.concatenate([[24], self.index["end"][:-1]]).astype(np.int64)

    def ids(self, at: int, to: int | None = None) -> list[np.ndarray]:
        """The ids of documents ``at`` to ``to``, read at once."""
        to = at + 1 if to is None else to
        starts, ends = self._starts[at:to], self.index["end"][at:to].astype(np.int64)
        data = memoryview(self._file.read_at(int(ends[-1] - starts[0]), int(starts[0])))
        return [np.frombuffer(self._reader.decompress(data[a - starts[0]:b - starts[0]]), self._width).astype("<u4")
                for a, b in zip(starts, ends)]


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files with the number of ids in all files before each."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(_FILES).parquet(f"{folder}/files").withColumn(
        "start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its ids (little-endian unsigned 32-bit integers)
    and the number of ids of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(folder, name)
                starts = start + np.cumsum(file.index["ids"]).astype(np.int64) - file.index["ids"].astype(np.int64)
                for at in range(0, len(starts), 1000):
                    rows = file.index[at:at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(rows["doc_id"], mask=rows["has_id"] == 0), pa.array(starts[at:at + 1000]),
                        pa.array([x.tobytes() for x in file.ids(at, at + len(rows))], pa.binary())],
                        ["doc_id", "start", "ids"])

    folder = qualified(spark, folder)
    files = _listed(spark, folder).select("file", "start")
    return files.repartition(max(files.count(), 1)).mapInArrow(read, DOCUMENTS)


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, found by the files' indexes."""
    folder = qualified(spark, folder)
    for row in spark.read.schema(_FILES).parquet(f"{folder}/files").orderBy("part").toLocalIterator():
        file = TokenFile(folder, row.file)
        found = np.flatnonzero((file.index["doc_id"] == doc_id) & (file.index["has_id"] == 1))
        if len(found):
            return file.ids(int(found[0]))[0]
    return None
