import pytest

#: Made-up rows for the tests: null, empty and blank texts, ties, repeated rows and odd letters.
TEXTS = [
    (5, "One two three four five six seven."), (3, "one  two three\nfour five six seven."), (9, None), (2, ""),
    (7, " \n\t "), (4, "One two three four five six seven."), (11, "Straße 中文 naïve \U0001f600 don't 123"), (8, "word"),
    (6, "a" * 700), (1, "long text " * 900), (12, "x y z " * 40 + "the end"), (13, "start " + "x y z " * 40),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents with columns whose names the operators use themselves."""
    rows = [(i, text, "en", f"source {i % 3}", len(text or ""), i) for i, text in TEXTS]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(rows, f"{names}, shard long")
