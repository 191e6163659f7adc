"""Benchmark passages and near duplicates, against brute force."""

import random

from claimsmith.llm import decontamination, near_duplicates
from tests.llm.conftest import ODD, sentence


def _replaced(text: str, *places: int) -> str:
    words = text.split()
    for i in places:
        words[i] = "other"
    return " ".join(words)


def test_leaks_are_found_despite_substitutions(spark, documents):
    passage, short = sentence(100, 40), sentence(101, 15)
    benchmark = spark.createDataFrame([(1, passage), (2, short), (3, None), (4, ""), (5, "too short")], "item_id long, text string")
    docs = documents([*ODD, (20, f"{sentence(8)} {passage.upper()} {sentence(9)}"),
                      (21, f"{sentence(10)} {_replaced(passage, 4, 17, 30)}"), (22, short), (22, short),
                      (23, " ".join(passage.split()[15:])), (24, " ".join(passage.split()[:9]) + " " + sentence(11))])
    found = decontamination.find_leaks(docs, benchmark).select("doc.doc_id", "item_id").distinct().collect()
    assert {tuple(r) for r in found} == {(20, 1), (21, 1), (22, 2), (23, 1)}
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(ODD) + 1
    assert decontamination.drop_leaks(documents([]), benchmark).count() == 0
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_classes_equal_brute_force(spark, documents):
    pick, rows = random.Random(5), list(ODD)
    for group in range(8):
        text = sentence(200 + group, 150)
        for copy in range(60 if group == 0 else 4):  # one group is larger than a small bucket
            rows.append((1000 + len(rows), _replaced(text, *(pick.randrange(150) for _ in range(copy % 4)))))
    found = near_duplicates.near_duplicate_classes(documents(rows)).select("doc.doc_id", "doc.text", "row", "class_row").collect()
    assert len(found) == len(rows)
    sets = {r.row: set(near_duplicates.shingles(r.text).tolist()) for r in found}
    root = {r: r for r in sets}

    def top(r):
        while root[r] != r:
            r = root[r]
        return r

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert {r.row: r.class_row for r in found} == {r: top(r) for r in sets}


def _compare_with_brute_force(spark, documents, texts):
    """Share of the similar pairs that were counted, and the number of classes."""
    found = near_duplicates.near_duplicate_classes(documents(list(enumerate(texts)))).select("doc.doc_id", "class_row", "links").collect()
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    links = [0] * len(texts)
    for a, s in enumerate(sets):
        for b in range(a):
            common = len(s & sets[b])
            if common >= 0.8 * (len(s) + len(sets[b]) - common):
                links[a] += 1
                links[b] += 1
    assert all(r.links <= links[r.doc_id] for r in found)
    return sum(r.links for r in found) / sum(links), len({r.class_row for r in found})


def test_edited_copies_of_a_late_original_are_one_class(spark, documents):
    pick, text = random.Random(6), sentence(300, 200)
    copies = [_replaced(text, *(50 * k + pick.randrange(5, 45) for k in range(4))) for _ in range(300)]
    recall, classes = _compare_with_brute_force(spark, documents, [*copies, text])
    assert recall == 1 and classes == 1


def test_links_of_a_large_group_are_all_counted(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)  # several blocks to a bucket
    pick, text = random.Random(7), sentence(301, 150)
    group = [_replaced(text, pick.randrange(150)) + f" {i}" for i in range(200)]
    assert _compare_with_brute_force(spark, documents, group) == (1, 1)


def test_pairs_are_found_among_texts_that_share_a_passage(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)  # buckets are split several times
    passage, texts = sentence(302, 60), []
    for i in range(500):
        text = f"{passage} {sentence(1000 + i, 90)}"
        texts += [text, _replaced(text, 70, 90, 120)]
    recall, classes = _compare_with_brute_force(spark, documents, texts)
    assert recall > 0.995 and classes <= 502


def test_one_document_of_each_class_stays(spark, documents):
    docs = documents(ODD)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 1
    assert near_duplicates.drop_near_duplicates(documents([])).count() == 0
