import random

import pytest

COLUMNS = "doc_id long, text string, row string, tokens int, doc int, language string"


def sentence(seed: int, words: int = 60) -> str:
    """Made-up prose of its own for each seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture
def documents(spark):
    """Make a table of (doc_id, text) pairs whose other columns clash with names the operators use."""
    return lambda rows: spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in rows], COLUMNS)


#: Null, empty, blank, tiny, very long and repeated rows.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "a"), (5, sentence(5, 30_000)), (6, sentence(6)), (6, sentence(6)),
       (None, sentence(7)), (8, "日本語 é   x  y\n\n")]
