import pytest

from samples import prose

DOCS = "doc_id long, text string, row string, `print` long, shard string, score double, features string, link string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names
    the operators use as well."""
    def make(rows):
        return spark.createDataFrame([(i, t, "r", 1, "s", 0.5, "f", None) for i, t in rows], DOCS).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a very long one, copies, repeated rows,
    repeated ids and null ids."""
    return [(1, "One  two\nthree four five"), (2, "One two three four five"), (3, None), (4, ""), (5, " \t\n"),
            (6, prose(1, 60_000)), (7, "same"), (7, "same"), (7, "same id, other text"), (None, "no id"), (None, None),
            (8, "x"), (9, "<|end|> , . ퟿ \r\n\r\n")] + [(k, prose(k, 50)) for k in range(10, 30)]
