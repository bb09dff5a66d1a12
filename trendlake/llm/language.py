"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter n-gram's vector binds
its letters' vectors, shifted by their place, by multiplication; a text's
vector is the sum over its n-grams, and a language's prototype the sum over
its texts.  A text gets the language whose prototype has the largest cosine
with it.  Letters other than that (digits, marks, white space) count as one
gap, so word starts and ends are part of the n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from trendlake.llm.common import bounded_sample

UNKNOWN = "und"
#: Letters are told apart by their code point modulo this prime.
_LETTERS = 251


class TextVectors:
    """Turns texts into vectors; keeps the n-grams it has bound."""

    def __init__(self, size: int, most: int = 40_000):
        rng = np.random.default_rng(7)
        self.size, self._most = size, most
        self._letters = rng.choice(np.array([-1, 1], np.float32), (_LETTERS + 1, size))
        self._is_letter = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)
        self._forget()

    def _forget(self) -> None:
        self._number = np.full((_LETTERS + 1) ** 3, -1, np.int32)
        self._grams = np.zeros((1024, self.size), np.float32)
        self._known = 0

    def _bind(self, codes: np.ndarray) -> None:
        first, second, third = codes // (_LETTERS + 1) ** 2, codes // (_LETTERS + 1) % (_LETTERS + 1), codes % (_LETTERS + 1)
        while self._known + len(codes) > len(self._grams):
            self._grams = np.concatenate([self._grams, np.zeros_like(self._grams)])
        to = slice(self._known, self._known + len(codes))
        self._grams[to] = self._letters[first]
        self._grams[to] *= np.roll(self._letters, 1, axis=1)[second]
        self._grams[to] *= np.roll(self._letters, 2, axis=1)[third]
        self._number[codes] = np.arange(to.start, to.stop)
        self._known = to.stop

    def counted(self, texts: list[str | None], groups: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The summed vectors of the texts of each group, and how many letters
        each group has."""
        if self._known > self._most:
            self._forget()
        joined = "\n".join(t or "" for t in texts).lower() + "\n"
        symbols = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len((t or "").lower()) + 1 for t in texts])
        letter = self._is_letter[symbols]
        owner = np.repeat(groups, lengths)
        letters = np.bincount(owner[letter], minlength=count)
        keep = letter | np.concatenate([[True], letter[:-1]])  # a run of gaps counts once
        symbols, owner = np.where(letter, symbols % _LETTERS + 1, 0)[keep].astype(np.int32), owner[keep]
        base = _LETTERS + 1
        codes = (symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]
        number = self._number[codes]
        if (number < 0).any():
            self._bind(np.unique(codes[number < 0]))
            number = self._number[codes]
        present = np.flatnonzero(np.bincount(number, minlength=1))
        place = np.zeros(self._known + 1, np.int64)
        place[present] = np.arange(len(present))
        # An n-gram over the border of two texts goes to the one its middle is in.
        counts = np.bincount(owner[1:-1] * max(len(present), 1) + place[number], minlength=count * len(present))
        return counts.reshape(count, -1).astype(np.float32) @ self._grams[present], letters


def learn_prototypes(docs: DataFrame, documents: int = 40_000, size: int = 1024) -> pd.DataFrame:
    """A prototype per language (index), from the text and lang of about
    ``documents`` rows chosen by a hash of their text.  Null languages and
    texts are left out."""
    rows = bounded_sample(docs.filter("lang is not null and text is not null").select("lang", "text"), F.col("text"), documents)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TextVectors(size), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                names, groups = np.unique(part.column(0).to_pylist(), return_inverse=True)
                for name, vector in zip(names, vectors.counted(part.column(1).to_pylist(), groups, len(names))[0]):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [str(name)] * size, "place": np.arange(size), "value": vector})

    sums = rows.mapInArrow(bundle, "lang string, place long, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).toPandas()
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    return table.div(np.sqrt((table ** 2).sum(axis=1)).clip(lower=1e-12), axis=0)


def predicted_language(prototypes: pd.DataFrame, text: str = "text") -> Column:
    """(lang, score) of a text column: the language with the largest cosine,
    and that cosine (0 at least).  ``und`` and 0 where there is no letter."""
    names, table = [*prototypes.index], prototypes.to_numpy(np.float32)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors(table.shape[1]) if names else None
        for texts in batches:
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for at in range(0, len(texts) if names else 0, 64):
                part = texts.iloc[at:at + 64].tolist()
                found, letters = vectors.counted(part, np.arange(len(part)), len(part))
                cosines = found @ table.T / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
                best = cosines.argmax(axis=1)
                known = letters > 0
                langs[at:at + 64][known] = np.array(names, object)[best[known]]
                scores[at:at + 64][known] = cosines[known, best[known]].clip(0, 1)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)
