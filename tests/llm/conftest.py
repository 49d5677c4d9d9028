import pytest


@pytest.fixture
def odd_docs(spark):
    """Made-up documents: nulls, empty and repeated texts, repeated rows, and extra
    columns whose names the operators use themselves."""
    long = " ".join(f"word{k % 977}x{k}" for k in range(30_000))
    rows = [
        (1, "Some plain words that make a short text for the test of it", "a"), (2, None, None), (None, "Text without an id but with words", "b"),
        (3, "", "a"), (4, " \n\t ", "b"), (5, long, "a"), (5, long, "a"), (6, long.upper(), "c"), (7, "one", None), (None, None, None),
        (8, "same text in two rows and in two cases ÄÖ", "a"), (9, "SAME text in two rows and in two cases ÄÖ", "a"),
    ]
    return spark.createDataFrame([(*r, 0.5, "mine", 7) for r in rows], "doc_id long, text string, source string, score double, kept string, row int")
