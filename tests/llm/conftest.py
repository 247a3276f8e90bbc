import pytest

ODD_TEXTS = [
    (1, "One line.\nAnother line, with words."), (2, "ONE line.\nAnother LINE, with words."), (3, None), (4, ""), (None, "no id"), (5, "no id"),
    (6, "x" * 50_000), (7, "É é"), (7, "É é"), (8, "word " * 9_000), (9, "É É"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeated rows, long texts and columns named like internal ones."""
    rows = [(i, t, "a", 1, "b") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string, name int, hash string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
