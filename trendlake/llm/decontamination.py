"""Finds documents that repeat benchmark items, word by word or rephrased.

Items are cut into passages, weighted by TF-IDF with document frequencies of
the whole corpus, and turned into latent vectors by a randomised singular
value decomposition whose matrix products run as Spark jobs.  The space is
fitted to the benchmark's passages: it keeps what tells items apart, where one
fitted to the corpus would keep what most texts have in common.  A space holds
up to four times as many passages as it has dimensions; larger benchmarks get more
spaces.

Every document is then read once, in overlapping windows.  Windows whose
cosine with a passage is large enough are candidates; most windows are ruled
out before, as benchmark words carry too little of their weight.  The projection takes
away most of a window that is only partly a copy, and nearly all of one that is
none; so the cosine divides by the geometric mean of the window's lengths before
and after it, which tells both apart.  A candidate counts if the longest common subsequence of words covers most of the item, or
half of it and the item's answer stands there as well.

Items of under twelve words say too little for that.  They are found where their
words stand in exactly their order, looked up by their rarest word.

Benchmarks of any size are searched in blocks of bounded text, so what is
broadcast is bounded.  A block takes one pass over the documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

LEAKS = "doc_id long, item_id long, cosine double, covered double, answered boolean, word long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()),
                    ("covered", pa.float64()), ("answered", pa.bool_()), ("word", pa.int64())])
_WORD = re.compile(r"\w+")
WINDOW, STRIDE, PASSAGE = 32, 16, 64
#: Items of fewer words are found by their exact words, and of fewer than SHORTEST not at all.
SHORT, SHORTEST = 12, 5
#: Passages in a latent space for each of its dimensions.
DENSITY = 4


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_subsequence(places: dict[str, int], length: int, words: list[str]) -> int:
    """Length of the longest common subsequence of an item of ``length`` words
    and ``words``.  ``places`` has a bit for each place of a word in the item."""
    row = (1 << length) - 1
    for word in words:
        met = row & places.get(word, 0)
        row = (row + met) | (row - met)
    return length - (row & ((1 << length) - 1)).bit_count()


@dataclass
class Item:
    item_id: int
    length: int
    places: dict[str, int]
    answer: str

    @classmethod
    def of(cls, item_id: int, text: str, answer: str | None) -> Item:
        words, places = words_of(text), Counter()
        for k, word in enumerate(words):
            places[word] |= 1 << k
        if not answer:  # an item without one answers in its last sentence
            sentences = [words_of(s) for s in re.split(r"[.!?]\s", text)]
            answer = " ".join(next((s for s in reversed(sentences) if len(s) > 2), words))
        return cls(item_id, len(words), dict(places), f" {' '.join(words_of(answer))} ")

    def compare(self, words: list[str]) -> tuple[float, bool]:
        """How much of the item ``words`` cover in order, and whether they
        hold its answer."""
        return (common_subsequence(self.places, self.length, words) / self.length,
                self.answer in f" {' '.join(words)} ")


def document_frequencies(docs: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """How many documents each word of ``vocabulary`` is in."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value.keys(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(known & set(words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array([shared.value[w] for w in counts], pa.int64()),
                                          "documents": pa.array(list(counts.values()), pa.int64())})

    found = docs.select("text").mapInArrow(count, "word long, documents long").groupBy("word").agg(
        F.sum("documents").alias("documents")).toPandas()
    frequencies = np.zeros(len(vocabulary))
    frequencies[found.word] = found.documents
    return frequencies


def latent_basis(spark: SparkSession, passages: list[tuple[list[int], list[float]]], words: int, rank: int,
                 rounds: int = 3) -> np.ndarray:
    """The ``rank`` first right singular vectors (words x rank) of the matrix
    whose rows are ``passages`` (word numbers and weights).

    A random basis is multiplied by the matrix and its transpose, made
    orthogonal, and again, which turns it towards the largest singular values.
    Each product is a sum over the rows, taken in parallel."""
    rank = min(rank, len(passages), words)
    width = min(rank + 10, len(passages), words)
    rows = spark.createDataFrame(passages, "words array<int>, weights array<double>").repartition(
        len(passages) // 500 + 1).cache()
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((words, width)))[0]
    for last in [False] * (rounds - 1) + [True]:
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for own, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    own, weights = np.array(own), np.array(weights)
                    np.add.at(total, own, np.outer(weights, weights @ shared.value[own]))
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        parts = rows.mapInArrow(multiply, "total binary").toLocalIterator()
        image = reduce(np.add, (np.frombuffer(p.total).reshape(basis.shape) for p in parts))
        if last:
            _, turn = np.linalg.eigh(basis.T @ image)
            basis = basis @ turn[:, ::-1][:, :rank]
        else:
            basis = np.linalg.qr(image)[0]
    rows.unpersist()
    return basis.astype(np.float32)


@dataclass
class LatentIndex:
    """The passages of a block of items in latent spaces, and what turns a
    document's windows into vectors of those spaces.

    A space is a tuple: for each word its row in the basis (-1 if none of the
    space's passages has it), the basis, the passages' vectors, and the item
    each passage belongs to.  ``short`` has the short items by the number of their
    rarest word: its place in the item, all its words, and the item."""

    items: list[tuple[int, str, str | None]]
    vocabulary: dict[str, int]
    weights: np.ndarray  # per word; the last one stands for all words no item has
    spaces: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    short: dict[int, list[tuple[int, list[int], int]]]

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number, -1 for one that no item has."""
        return np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))

    def repeated(self, ids: np.ndarray) -> dict[int, int]:
        """The short items that stand in a text, and where each begins."""
        found: dict[int, int] = {}
        for at in np.flatnonzero(np.isin(ids, list(self.short))).tolist() if self.short else []:
            for place, own, owner in self.short[int(ids[at])]:
                if at >= place and ids[at - place:at - place + len(own)].tolist() == own:
                    found.setdefault(owner, at - place)
        return found

    def candidates(self, ids: np.ndarray, cosine: float) -> dict[int, list[tuple[float, int]]]:
        """For each item the windows (cosine, first word) that are similar."""
        weights = self.weights[ids]
        starts = np.arange(0, max(len(ids) - WINDOW + STRIDE, 1), STRIDE)
        ends = np.minimum(starts + WINDOW, len(ids))
        every = np.concatenate([[0], np.cumsum(weights ** 2)])
        norms = every[ends] - every[starts]
        found: dict[int, list[tuple[float, int]]] = {}
        for rows, basis, passages, owners in self.spaces:
            own = rows[ids]
            factors = np.where(own >= 0, weights, 0)
            known = np.concatenate([[0], np.cumsum(factors ** 2)])
            likely = np.flatnonzero(known[ends] - known[starts] >= cosine ** 2 * norms)
            for at in range(0, len(likely), 256):
                part = likely[at:at + 256]
                places = starts[part][:, None] + np.arange(WINDOW)
                inside = places < ends[part][:, None]
                places = np.minimum(places, len(ids) - 1)
                vectors = np.einsum("ij,ijk->ik", np.where(inside, factors[places], 0).astype(np.float32), basis[own[places]])
                lengths = np.sqrt(norms[part]) * np.linalg.norm(vectors, axis=1)
                similar = vectors @ passages.T / np.sqrt(np.maximum(lengths, 1e-9))[:, None]
                for k, passage in zip(*np.nonzero(similar >= cosine)):
                    found.setdefault(int(owners[passage]), []).append((float(similar[k, passage]), int(starts[part[k]])))
        return found


def build_index(docs: DataFrame, items: list[tuple[int, str, str | None]], rank: int) -> LatentIndex:
    texts = [words_of(text) for _, text, _ in items]
    vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for words in texts for w in words))}
    total = max(docs.count(), 1)
    frequencies = document_frequencies(docs, vocabulary)
    weights = np.append(np.log((total + 1) / (frequencies + 1)) + 0.1, np.log(total + 1) + 0.1)
    rows, owners, short = [], [], {}
    for k, words in enumerate(texts):
        if len(words) < SHORT:
            own = [vocabulary[w] for w in words]
            place = int(np.argmax(weights[own]))
            if len(words) >= SHORTEST:
                short.setdefault(own[place], []).append((place, own, k))
            continue
        for at in range(0, max(len(words) - PASSAGE // 2, 1), PASSAGE // 2):
            counts = Counter(vocabulary[w] for w in words[at:at + PASSAGE])
            row = np.array([n * weights[w] for w, n in counts.items()])
            rows.append((list(counts), (row / np.linalg.norm(row)).tolist()))
            owners.append(k)
    size = rank * DENSITY
    spaces = [_latent_space(docs.sparkSession, rows[at:at + size], np.array(owners[at:at + size]), len(vocabulary), rank)
              for at in range(0, len(rows), size)]
    return LatentIndex(items, vocabulary, weights, spaces, short)


def _latent_space(spark: SparkSession, passages: list[tuple[list[int], list[float]]], owners: np.ndarray, words: int,
                  rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A space of LatentIndex, fitted to ``passages`` (word numbers and weights)."""
    known = np.unique(np.concatenate([own for own, _ in passages]))
    rows = np.full(words + 1, -1, np.int32)
    rows[known] = np.arange(len(known))
    passages = [(rows[own].tolist(), weights) for own, weights in passages]
    basis = latent_basis(spark, passages, len(known), rank)
    vectors = np.array([np.array(weights) @ basis[own] for own, weights in passages], np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return rows, basis, vectors, owners


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.3, covered: float = 0.7, rank: int = 256,
               block: int = 5000) -> DataFrame:
    """Every document and benchmark item it repeats: doc_id, item_id, cosine of
    the window that shows it, the share of the item's words covered in order,
    whether the answer is there, and the window's first word.  ``rank`` is the
    number of dimensions of a latent space.

    ``benchmark`` has item_id, text and perhaps answer.  It is searched in blocks of
    ``block`` items and 400 times as many characters at most.  Items of fewer than five
    words, which any text may hold, and documents without words match nothing; rows that repeat an id are searched one by
    one; an empty benchmark or corpus gives no rows."""
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).filter(F.col("text").rlike(r"(?U)\w"))
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-count // block), -(-chars // (400 * block)))
    found = spark.createDataFrame([], LEAKS)
    for k in range(blocks):
        own = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
               .orderBy("item_id", "text").toLocalIterator()]
        if own:
            found = found.union(_search(docs, build_index(docs, own, rank), cosine, covered))
    return found


def _search(docs: DataFrame, index: LatentIndex, cosine: float, covered: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vars(index))  # plain values: tasks bring the class

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LatentIndex(**shared.value)
        items = [Item.of(*item) for item in index.items]
        for batch in batches:
            leaks = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                ids = index.numbers(words)
                leaks += [(doc_id, items[owner].item_id, 1.0, 1.0, True, at) for owner, at in index.repeated(ids).items()]
                for owner, windows in (index.candidates(ids, cosine) if words else {}).items():
                    item = items[owner]
                    for score, start in sorted(windows, reverse=True):
                        span = words[max(0, start - item.length):start + WINDOW + item.length]
                        share, answered = item.compare(span)
                        if share >= covered or share >= 0.5 and answered:
                            leaks.append((doc_id, item.item_id, min(score, 1.0), share, answered, start))
                            break
            columns = list(zip(*leaks)) or [()] * len(_ARROW)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

    return docs.select("doc_id", "text").mapInArrow(search, LEAKS)
