"""Toxicity scores from boosted trees over dense text features.

A lexicon of words and word beginnings that mark toxic texts is learned from
labelled documents, so it works for any language that the labels cover.  The
features are how densely a text uses it, how near to a second person, and
rates of capitals, punctuation and obfuscated spellings.  Gradient-boosted
trees turn them into a raw score, and isotonic regression into a probability.

The lexicon, the trees and the calibration are fitted on separate parts of
the labelled sample, so none of them is fooled by what another has learned by
heart."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, functions as F

from trendlake.llm.common import bounded_sample
from trendlake.session import settled

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes "
                          "vous votre vos tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand for letters in obfuscated words.
LOOK_ALIKES = str.maketrans("013457@$!", "oieastasi")
#: A lexicon entry is a whole word or the first letters of words.
STEM_LENGTHS = (4, 5, 6)
NEAR = 5

_WORD = re.compile(r"\w+")
_OBFUSCATED = re.compile(r"[^\W\d_]+(?:[0-9@$!*]+[^\W\d_]+)+|\b[^\W\d_](?:[.\-*_][^\W\d_]){2,}\b")
_SIGNS = re.compile(r"[0-9@$!*.\-_]")
FEATURES = ("hits per word", "weight per word", "largest weight", "hits", "different hits", "hits near a second person",
            "second persons per word", "capitals per letter", "words in capitals", "!? per character",
            "punctuation per character", "obfuscated words per word", "obfuscated hits", "words")


def stems(word: str) -> list[str]:
    """The lexicon entries that ``word`` can match: beginnings end in ``-``."""
    return [word, *[word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n]]


def features(text: str | None, lexicon: dict[str, float], heads: frozenset[str]) -> list[float]:
    """The values named in FEATURES.  ``heads`` are the first four letters of
    the lexicon's entries; few words get past them.  Null is empty."""
    text = text or ""
    words = _WORD.findall(text.lower())
    hits = []
    for k, word in enumerate(words):
        if word[:4] in heads:
            weight = max((lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
            if weight:
                hits.append((k, word, weight))
    hidden = 0
    odd = _OBFUSCATED.findall(text.lower())
    for word in odd:
        for plain in (word.translate(LOOK_ALIKES), _SIGNS.sub("", word)):
            plain = _SIGNS.sub("", plain)
            if plain[:4] in heads and any(s in lexicon for s in stems(plain)):
                hidden += 1
                break
    seconds = np.array([k for k, word in enumerate(words) if word in SECOND_PERSON])
    at = np.array([k for k, _, _ in hits])
    near = np.count_nonzero(np.searchsorted(seconds, at - NEAR) < np.searchsorted(seconds, at + NEAR, "right"))
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ascii_upper = np.count_nonzero((code >= 65) & (code <= 90))
    ascii_lower = np.count_nonzero((code >= 97) & (code <= 122))
    shouted = sum(map(str.isupper, text.split()))
    calls = np.count_nonzero((code == 33) | (code == 63))
    marks = np.count_nonzero((code > 32) & (code < 127)) - ascii_upper - ascii_lower - np.count_nonzero((code >= 48) & (code <= 57))
    n, chars = max(len(words), 1), max(len(code), 1)
    return [len(hits) / n, sum(h[2] for h in hits) / n, max((h[2] for h in hits), default=0.0), math.log1p(len(hits)),
            math.log1p(len({h[1] for h in hits})), math.log1p(near), len(seconds) / n,
            ascii_upper / max(ascii_upper + ascii_lower, 1), shouted / n, calls / chars, marks / chars, len(odd) / n,
            math.log1p(hidden), math.log1p(len(words))]


def learn_lexicon(labelled: DataFrame, entries: int = 2000) -> dict[str, float]:
    """The ``entries`` words and word beginnings whose presence speaks most
    for a toxic document, with their log odds.  ``labelled`` has text and
    label.  So many words are looked at that some are met in toxic documents
    alone by chance; what is no less likely than that is left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[int(label)].update({s for w in set(_WORD.findall((text or "").lower())) for s in stems(w)})
        terms = [t for t, n in found[1].items()]
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()), "toxic": pa.array([found[1][t] for t in terms], pa.int64()),
            "clean": pa.array([0] * len(terms), pa.int64())})
        terms = list(found[0])
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()), "toxic": pa.array([0] * len(terms), pa.int64()),
            "clean": pa.array([found[0][t] for t in terms], pa.int64())})

    sizes = {int(r.label): r["count"] for r in labelled.groupBy("label").count().collect()}
    counts = labelled.select("text", "label").mapInArrow(count, "term string, toxic long, clean long")
    odds = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    total = max(sum(sizes.values()), 1)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share * total / max(sizes.get(1, 0), 1)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(
        (1 - share) * total / max(sizes.get(0, 0), 1))).otherwise(0.0)
    chance = math.log(10 * total)  # of some hundred entries a document, few get past this by chance
    best = (counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter("toxic > 0").withColumn("odds", odds).filter((F.col("odds") > math.log(5)) & (evidence > chance))
            .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(entries))
    return {r.term: r.odds for r in best.collect()}


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without labels of both kinds there are no trees, and
    every text gets the share of toxic labels."""

    lexicon: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def values(self, text: str) -> Column:
        lexicon, heads = self.lexicon, frozenset(t.rstrip("-")[:4] for t in self.lexicon)

        @F.pandas_udf("array<double>")
        def measure(texts: pd.Series) -> pd.Series:
            return pd.Series([features(t, lexicon, heads) for t in texts])

        return measure(text)

    def scored(self, docs: DataFrame) -> DataFrame:
        """(row, score): every row of ``docs`` as a struct, and how likely its
        text is toxic."""
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.share))
        found = self.trees.transform(rows.withColumn("features", array_to_vector(self.values("row.text"))))
        found = found.select("row", vector_to_array("probability")[1].alias("raw"))
        return self.calibration.transform(found).select(
            "row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 12_000) -> ToxicityModel:
    """Fit on about ``documents`` labelled rows, chosen by a hash of their id.
    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are left out, and
    an id with several labels counts as often."""
    chosen = bounded_sample(labels.filter("toxic is not null and doc_id is not null"), F.col("doc_id"), documents)
    chosen = chosen.select("doc_id", F.col("toxic").cast("double").alias("label"))
    rows = settled(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(6))))
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    share = counts.get(1.0, 0) / max(sum(counts.values()), 1)
    if len(counts) < 2:
        return ToxicityModel({}, share)
    model = ToxicityModel(learn_lexicon(rows.filter("part < 3").dropDuplicates(["text"])), share)
    measured = settled(rows.filter("part >= 3").select(
        "part", "label", array_to_vector(model.values("text")).alias("features")).coalesce(4))
    train = measured.filter("part < 5")
    if train.select("label").distinct().count() < 2:
        return model
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=7, checkpointInterval=-1).fit(train)
    rest = trees.transform(measured.filter("part = 5")).select("label", vector_to_array("probability")[1].alias("raw"))
    if rest.isEmpty():
        rest = trees.transform(train).select("label", vector_to_array("probability")[1].alias("raw"))
    model.trees = trees
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(rest)
    return model
