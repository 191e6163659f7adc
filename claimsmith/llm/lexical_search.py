"""Ranked lexical search for many items at once.

Items share terms, so what two of them have in common is added up once for
both. The terms of each item are written in order of their frequency among
the items; wherever several items hold the same neighbours, these become a
node of their own, again and again, until nothing is shared. The nodes form a
graph: a node's score for a document is the sum of its two parts, and an
item's score is the sum of the few nodes that are left of it.

Documents are read once. What is kept of them is how often they hold terms of
the items; weights follow from all documents, and scores from both.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import stored
from claimsmith.llm.ranking import highest, ranked

#: Items that share one pass over the documents, and their bytes of text, at most.
ITEMS_AT_ONCE = 10_000
BYTES_AT_ONCE = 16_000_000
#: Scores that a task holds at a time: one for each node and document.
SCORES_AT_ONCE = 4_000_000

#: Lower-case letters, digits and everything beyond ASCII stay; the rest separates terms.
_FOLD = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, with repeats."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class SharedSums:
    """How the items' scores are added up.

    ``nodes[i]`` names the two parts of node ``leaves + i``; ``left[item]`` the
    nodes whose sum is the item's score. Terms of a single item are no nodes:
    ``owner`` has their item. ``leaf`` has the node of each other term.
    """

    known: dict[bytes, int]
    leaf: np.ndarray
    owner: np.ndarray
    leaves: int
    nodes: list[tuple[int, int]] = field(default_factory=list)
    left: list[list[int]] = field(default_factory=list)


def share_sums(items: list[set[bytes]]) -> SharedSums:
    """Find the sets of terms that several items share."""
    uses = Counter(term for item in items for term in item)
    ordered = [term for term, _ in sorted(uses.items(), key=lambda x: (-x[1], x[0]))]
    known = {term: i for i, term in enumerate(ordered)}
    leaves = sum(n > 1 for n in uses.values())  # the first ones
    leaf = np.where(np.arange(len(known)) < leaves, np.arange(len(known)), -1)
    owner = np.full(len(known), -1)
    for i, item in enumerate(items):
        for term in item:
            if uses[term] == 1:
                owner[known[term]] = i
    sums = SharedSums(known, leaf, owner, leaves)
    rest = [sorted(known[t] for t in item if uses[t] > 1) for item in items]
    while True:
        pairs = Counter(pair for item in rest for pair in zip(item, item[1:]))
        number = {}
        for i, item in enumerate(rest):
            merged, k = [], 0
            while k < len(item):
                pair = tuple(item[k:k + 2])
                # Of two overlapping pairs the one that more items share is kept.
                if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(item[k + 1:k + 3])]:
                    if pair not in number:
                        number[pair] = leaves + len(sums.nodes)
                        sums.nodes.append(pair)
                    merged.append(number[pair])
                    k += 2
                else:
                    merged.append(item[k])
                    k += 1
            rest[i] = merged
        if not number:
            sums.left = rest
            return sums


def item_scores(sums: SharedSums, document: np.ndarray, term: np.ndarray, value: np.ndarray, documents: int) -> np.ndarray:
    """Scores (items x documents) from the value of each term in each document."""
    partial = np.zeros((sums.leaves + len(sums.nodes), documents), np.int64)
    shared = sums.leaf[term] >= 0
    partial[sums.leaf[term[shared]], document[shared]] = value[shared]
    for i, (a, b) in enumerate(sums.nodes, sums.leaves):
        np.add(partial[a], partial[b], out=partial[i])
    scores = np.zeros((len(sums.left), documents), np.int64)
    for own, nodes in zip(scores, sums.left):
        for node in nodes:
            own += partial[node]
    np.add.at(scores, (sums.owner[term[~shared]], document[~shared]), value[~shared])
    return scores


def _portions(items: DataFrame) -> Iterator[list[tuple]]:
    """The items, as many at a time as one pass over the documents takes."""
    waiting, size = [], 0
    for row in items.toLocalIterator():
        waiting.append((row.item, row.text))
        size += len(row.text or b"")
        if len(waiting) >= ITEMS_AT_ONCE or size >= BYTES_AT_ONCE:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _held_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and which of the ``known`` ones it
    holds how often; stored."""
    spread = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        from claimsmith.llm import lexical_search

        known = spread.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, ends, held, times = [], [0], [], []
                for text in part.column(1).to_pylist():
                    words = lexical_search.terms(text)
                    found = Counter(filter(known.__contains__, words))
                    sizes.append(len(words))
                    held.extend(map(known.__getitem__, found))
                    times.extend(found.values())
                    ends.append(len(held))
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), lists(held), lists(times)],
                                                 ["doc", "size", "held", "times"])

    kind = docs.schema["doc"].dataType.simpleString()
    return stored(docs.mapInArrow(count, f"doc {kind}, size long, held array<int>, times array<int>"), "held_terms")


def _search(docs: DataFrame, texts: list[bytes | None], k: int) -> DataFrame:
    """(item, doc, score) of documents among which are the ``k`` best of each item."""
    sums = share_sums([set(terms(text)) for text in texts])
    held = _held_terms(docs, sums.known)
    documents, total = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weight = np.zeros(len(sums.known), np.int64)
    for term, holding in held.select(F.explode("held").alias("term")).groupBy("term").count().collect():  # terms of the items
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    spread = docs.sparkSession.sparkContext.broadcast((sums, weight))
    at_once = max(16, SCORES_AT_ONCE // max(1, sums.leaves + len(sums.nodes) + len(texts)))

    def score(batches):
        from claimsmith.llm import lexical_search

        sums, weight = spread.value
        least = np.ones(len(sums.left), np.int64)  # lower scores can't be among the best
        for batch in batches:
            batch = batch.sort_by("doc")
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                held, times = part.column("held"), part.column("times").flatten().to_numpy()
                document = np.repeat(np.arange(part.num_rows), held.value_lengths().to_numpy())
                length = 100 - 90 + (90 * part.column("size").to_numpy() * documents) // max(1, total)
                term = held.flatten().to_numpy()
                value = weight[term] * ((1_000_000_000 * times.astype(np.int64)) // (1000 * times.astype(np.int64) + 8 * length[document]))
                items, places, scores = [], [], []
                for i, own in enumerate(lexical_search.item_scores(sums, document, term, value, part.num_rows)):
                    best = highest(own, k)
                    if len(best) == k:
                        least[i] = max(least[i], own[best].min())
                    best = best[own[best] >= least[i]]
                    items.append(np.full(len(best), i))
                    places.append(best)
                    scores.append(own[best])
                if items:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(items), pa.int32()), part.column("doc").take(pa.array(np.concatenate(places))),
                         pa.array(np.concatenate(scores), pa.int64())], ["item", "doc", "score"])

    return held.mapInArrow(score, f"item int, doc {docs.schema['doc'].dataType.simpleString()}, score long")


def best_documents(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of
    ``items``: ``item_col``, rank (from 1), ``id_col`` and score.

    Scores are whole numbers: rare terms of the item count more, further
    occurrences in a document less, and those in long documents less as well.
    Equal scores are ranked by ascending ``id_col``, rows without one last.
    Null texts have no terms, on either side. Every row counts as an item or a
    document of its own, also if its number repeats; other columns are not
    read. Items are taken a bounded number at a time, with a pass over the
    documents for each such portion.
    """
    spark, rows = docs.sparkSession, docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, rank int, doc {docs.schema[id_col].dataType.simpleString()}, score long")
    for portion in _portions(items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(portion)], f"number int, item {kind}")
        best = ranked(_search(rows, [text for _, text in portion], k), "item", "doc", k).withColumnRenamed("item", "number")
        found = found.unionByName(best.join(F.broadcast(names), "number").select("item", "rank", "doc", "score"))
    return found.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
