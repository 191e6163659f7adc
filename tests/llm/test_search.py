"""Both searches against versions that score every pair."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from claimsmith.llm import lexical_search, vector_search
from tests.llm.conftest import ODD, sentence

VECTORS = "vec_id long, embedding array<float>, score int, rank string"


def weighted(vector):
    """Whole weights of a vector, or None if it takes no part."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(64 * x) for x in vector]


@pytest.mark.parametrize("components", [100, 4_000_000])
def test_vector_search_equals_all_pairs(spark, monkeypatch, components):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", components)
    pick = random.Random(5)
    make = lambda: [pick.choice([0.0, 0.0, 0.25, -0.5, pick.uniform(-1, 1)]) for _ in range(8)]
    same = make()
    rows = [(i, same if i % 3 == 0 else make()) for i in range(90)]
    rows += [(100, None), (110, [1.0, None]), (120, [float("nan")] * 8), (130, [float("inf")] * 8), (140, []), (150, [2.0]),
             (160, [3e5] * 8), (20, make()), (None, make()), (21, same)]
    found = vector_search.top_matches(spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS),
                                      F.col("vec_id") % 10 == 0, k=7).collect()
    usable = [(number, w) for number, v in rows if (w := weighted(spark_floats(v))) is not None]
    expected = []
    for i, (asked, query) in enumerate(usable):
        if asked is not None and asked % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, w)), number is None, number or 0)
                            for j, (number, w) in enumerate(usable) if j != i)
            expected += [(asked, rank, None if last else number, -score)
                         for rank, (score, last, number) in enumerate(scores[:7], 1)]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def spark_floats(vector):
    """What 32-bit storage leaves of the numbers."""
    import numpy as np

    return vector and [x if x is None else float(np.float32(x)) for x in vector]


def test_vector_search_of_few_rows(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    search = lambda df: [tuple(r) for r in vector_search.top_matches(df, F.col("vec_id") == 0).collect()]
    assert search(two) == [(0, 1, 1, 2048)]
    assert search(two.limit(0)) == [] and search(two.where("vec_id = 1")) == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    held = [(doc_id, plain_terms(text)) for doc_id, text in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    holding = {}
    for _, own in held:
        for term in set(own):
            holding[term] = holding.get(term, 0) + 1
    for item_id, text in items:
        scores = []
        for doc_id, own in held:
            score = 0
            for term in set(plain_terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                m = 100 - 90 + (90 * len(own) * n_docs) // total
                score += weight * ((1000000000 * own.count(term)) // (1000 * own.count(term) + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        yield from ((item_id, rank, None if last else doc_id, -score)
                    for rank, (score, last, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("items_at_once, scores_at_once", [(10_000, 4_000_000), (3, 1)])
def test_lexical_search_equals_plain_scores(spark, documents, monkeypatch, items_at_once, scores_at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", items_at_once)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", scores_at_once)
    pick = random.Random(2)
    words = ["the", "The", "of", "and", "É", "é", "naïve", "x1", "7", *"abcdefgh"]
    docs = ODD + [(i, " ".join(pick.choices(words, k=pick.randint(1, 30))) + pick.choice(["", "-", "_b"])) for i in range(10, 90)]
    items = [(i, " ".join(pick.sample(words, 8))) for i in range(7)] + [(7, None), (8, ""), (3, "the of"), (9, sentence(6)), (10, "nowhere")]
    found = lexical_search.best_documents(documents(docs), spark.createDataFrame(items, "item_id int, text string"), k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, items, 5), key=key)


def test_lexical_search_of_nothing(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert lexical_search.best_documents(documents([]), items).count() == 0
    assert lexical_search.best_documents(documents(ODD), items.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    items = [{b"a", b"b", b"c", b"d"}, {b"a", b"b", b"c", b"e"}, {b"a", b"b", b"f"}]
    sums = lexical_search.share_sums(items)
    additions = len(sums.nodes) + sum(max(0, len(left) - 1) for left in sums.left)
    assert additions == 2  # a + b for all three, and c once more for two; term by term it takes 5
