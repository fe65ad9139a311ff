import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string"

# Made-up rows: nulls in every column, empty and very long texts, repeated rows and ids.
ROWS = [
    (1, "The cat sat. On the MAT", "en", "a", 23, "x", "y"),
    (2, "the CAT sat. on the mat", "en", "a", 23, None, "y"),
    (7, "the cat sat. on the mat", "en", "b", 23, "x", None),
    (7, "the cat sat. on the mat", "en", "b", 23, "x", None),
    (3, "Été à Paris", "fr", "b", 11, "x", "y"),
    (4, "été à Paris", "fr", None, 11, "x", "y"),
    (5, None, None, None, None, None, None),
    (6, "", "en", "c", 0, "x", "y"),
    (None, "no id here, but words", "en", "c", 21, "x", "y"),
    (8, "word " * 30_000, "en", "a", 150_000, "x", "y"),
    (9, "  two  spaces\n\n and lines \t tabs ", "en", "a", 33, "x", "y"),
    (10, "same length as eleven", "en", "a", 21, "x", "y"),
    (11, "same length as twelve", "en", "a", 21, "x", "y"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
