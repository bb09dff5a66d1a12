"""Vector codes against plain Lloyd rounds over all vectors."""

import numpy as np
import pytest

from trendlake.llm.vector_codes import encode_vectors, learn_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_lloyd(rows, parts, entries, rounds):
    good = sorted((i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    data = np.floor(np.array([v for _, v in good], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(good), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()

    def distances(p):
        return ((data[:, p, None] - books[p][None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for p in range(parts):
            nearest = distances(p).argmin(axis=1)
            for e in set(nearest.tolist()):
                books[p, e] = data[nearest == e, p].sum(axis=0) // (nearest == e).sum()
    codes = np.stack([distances(p).argmin(axis=1) for p in range(parts)], axis=1)
    errors = sum(distances(p).min(axis=1) for p in range(parts))
    return books, {i: ("".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(good, codes, errors)}


@pytest.mark.parametrize("count", [600, 5])
def test_same_codebooks_codes_and_errors_as_plain_lloyd(spark, count):
    """Made-up vectors: clusters, one vector that a third share, equal first
    ones, and some that are null or hold null, nan and infinity."""
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(7, 8))
    rows = [(i, (centres[i % 7] + rng.normal(scale=0.1, size=8)).astype(np.float32).tolist()) for i in range(count)]
    rows += [(count + i, rows[3][1]) for i in range(count // 2)] + [(-1, rows[2][1])]
    bad = [None, [None] * 8, [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")]]
    rows += [(-10 - i, v) for i, v in enumerate(bad)]
    vectors = spark.createDataFrame([(i, v, 0, "c", "e") for i, v in rows], SCHEMA).repartition(5)
    books, expected = plain_lloyd(rows, 4, 16, 6)
    found = learn_codebooks(vectors, parts=4, entries=16, rounds=6)
    assert (found == books).all()
    rows = encode_vectors(vectors, found).selectExpr("row.vec_id", "code", "error").collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(expected)


def test_no_usable_vectors_and_odd_lengths(spark):
    empty = spark.createDataFrame([(1, None, 0, "c", "e")], SCHEMA)
    assert encode_vectors(empty, learn_codebooks(empty)).count() == 0
    mixed = spark.createDataFrame([(1, [1.0, 2.0], 0, "", ""), (2, [1.0], 0, "", ""), (None, [1.0, 3.0], 0, "", "")], SCHEMA)
    assert encode_vectors(mixed, learn_codebooks(mixed, parts=2)).count() == 2
    with pytest.raises(ValueError):
        learn_codebooks(mixed, parts=3)
