import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts; ids count from 0."""

    def build(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        names = "".join(f", {k} string" for k in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{names}")

    return build


#: Made-up texts with odd shapes: null, empty, blank, repeated, other scripts, odd white space.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one two three", "one two three", "a b c d e f g h i j " * 40,
             "naïve café au lait 東京 \U0001f600 x", "same line\nsame line\n\nsame line ", "x" * 50_000,
             "tab\tcr\r\nvt\x0bff\x0c end\x1cfs", "a\x00b null byte"]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
