"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and their beginnings, hashed. Next to a
weight per term the machine learns a short vector per term, whose products
score pairs of terms: two terms can be harmless alone and toxic together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import discard, stored

WORD = re.compile(r"[^\W_]+")
BUCKETS = 1 << 22
#: Length of the beginnings of words that are terms of their own.
BEGINNINGS = (4, 5, 6)
#: Words whose terms one Python process remembers.
REMEMBERED_WORDS = 300_000


def terms(word: str) -> set[int]:
    """Hashed terms of a lower-case word: itself and its beginnings."""
    parts = {"=" + word} | {word[:n] for n in BEGINNINGS if len(word) >= n}
    return {crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts}


@dataclass
class FactorizationMachine:
    """Score of a set of features: bias + sum of weights + sum over pairs of
    the products of their vectors. ``feature`` maps a hashed term to its row."""

    feature: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    _known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def features(self, text: str | None) -> list[int]:
        """Rows of the features that a text has."""
        found: set[int] = set()
        known = self._known
        for word in set(WORD.findall((text or "").lower())):
            own = known.get(word)
            if own is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                own = known[word] = tuple(self.feature[t] for t in terms(word) if t in self.feature)
            if own:
                found.update(own)
        return sorted(found)

    def score(self, features: list[int]) -> float:
        """Probability of label 1."""
        v = self.vectors[features]
        total = self.bias + self.weights[features].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _select_terms(labelled: DataFrame, most: int, least_z: float, paired: int) -> tuple[list[int], list[int]]:
    """Terms that are clearly more or less frequent in one class, and the most
    frequent terms, which may matter next to another one."""
    def count(batches):
        from claimsmith.llm import toxicity

        for batch in batches:
            seen: dict[int, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                for t in set().union(*map(toxicity.terms, set(toxicity.WORD.findall((text or "").lower())))):
                    seen.setdefault(t, [0, 0])[label] += 1
            yield pd.DataFrame([(t, *n) for t, n in seen.items()], columns=["term", "n0", "n1"])

    n0, n1 = labelled.agg(F.sum(1 - F.col("label")), F.sum("label")).first()
    if not n0 or not n1:
        return [], []
    p0, p1 = (F.col("n0") + 0.5) / (n0 + 1), (F.col("n1") + 0.5) / (n1 + 1)
    both = (F.col("n0") + F.col("n1") + 1) / (n0 + n1 + 2)
    z = F.abs(p1 - p0) / F.sqrt(both * (1 - both) * (1 / n0 + 1 / n1))
    counts = stored(labelled.mapInPandas(count, "term int, n0 long, n1 long")
                    .groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
                    .where(F.col("n0") + F.col("n1") >= 3), "term_counts")
    alone = [r.term for r in counts.where(z >= least_z).orderBy(z.desc(), "term").limit(most).collect()]
    frequent = [r.term for r in counts.orderBy((F.col("n0") + F.col("n1")).desc(), "term").limit(paired).collect()]
    discard(counts)
    return alone, frequent


def _paired_terms(rows: DataFrame, terms: np.ndarray, least_z: float) -> np.ndarray:
    """Those of the features ``terms`` whose pairs tell the label other than the
    two by themselves do. Only counts of pairs reach the driver."""
    size = len(terms)
    column = np.full(terms.max(initial=0) + 1, -1)
    column[terms] = np.arange(size)

    def count(batches):
        # The last column, which every row has, counts rows.
        together = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            for label in (0, 1):
                texts = batch["features"][batch["label"] == label]
                has = np.zeros((len(texts), size + 1), np.float32)
                has[:, -1] = 1
                for row, features in zip(has, texts):
                    own = column[features[features < len(column)]]
                    row[own[own >= 0]] = 1
                together[label] += has.T @ has
        a, b = np.nonzero(np.triu(together.sum(axis=0)))
        yield pd.DataFrame({"a": a, "b": b, "n0": together[0, a, b], "n1": together[1, a, b]})

    found = (rows.mapInPandas(count, "a int, b int, n0 double, n1 double")
             .groupBy("a", "b").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas())
    both = np.zeros((2, size + 1, size + 1))
    for label in (0, 1):
        both[label, found["a"], found["b"]] = both[label, found["b"], found["a"]] = found[f"n{label}"]
    rows_of, single, both = both[:, -1, -1], both[:, -1, :-1], both[:, :-1, :-1]
    first, second = single[:, :, None] - both, single[:, None, :] - both
    neither = rows_of[:, None, None] - both - first - second
    cells = np.stack([both, first, second, neither]) + 0.5
    # Log-odds of the label by pair, less what the single terms add to it.
    odds = np.log(cells[:, 1] / cells[:, 0])
    z = np.abs(odds[0] - odds[1] - odds[2] + odds[3]) / np.sqrt((1 / cells).sum(axis=(0, 1)))
    np.fill_diagonal(z, 0)
    return terms[z.max(axis=0, initial=0) >= least_z]


def fit(labelled: DataFrame, *, text_col: str = "text", label_col: str = "label", max_terms: int = 4096,
        least_z: float = 4.5, paired: int = 512, factors: int = 4, epochs: int = 12, seed: int = 7) -> FactorizationMachine:
    """Learn from rows with a text and a 0/1 label; rows without a label are
    left out. At most ``max_terms`` terms that tell the labels apart become
    features, and of the ``paired`` most frequent terms those that do so only
    together with another one. ``n`` rows with equal features and labels weigh
    1 + log(n). The driver receives
    the features of the labelled rows, never their texts, so pass a bounded
    sample where labels are very many. Without rows of both labels every
    score is the share of label 1 (0.5 without rows)."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    alone, frequent = _select_terms(rows, max_terms, least_z, paired)
    number = {t: i for i, t in enumerate(dict.fromkeys(alone + frequent))}
    reader = FactorizationMachine(number, 0.0, np.zeros(0), np.zeros((0, 0)))

    def read(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": [reader.features(t) for t in batch["text"]]})

    found = stored(rows.mapInPandas(read, "label int, features array<int>"), "labelled_features")
    pairs = _paired_terms(found, np.array([number[t] for t in frequent], int), least_z) if frequent else []
    kept = np.union1d(np.arange(len(alone)), pairs).astype(int)
    selected = np.array(list(number), int)[kept].tolist()
    place = np.full(len(number), -1)
    place[kept] = np.arange(len(kept))

    def keep(batches):
        for batch in batches:
            own = [place[np.asarray(f, int)] for f in batch["features"]]
            yield pd.DataFrame({"label": batch["label"], "features": [f[f >= 0] for f in own]})

    model = FactorizationMachine({t: i for i, t in enumerate(selected)}, 0.0, np.zeros(len(selected)),
                                 np.zeros((len(selected), factors)))
    data = (found.mapInPandas(keep, "label int, features array<int>").groupBy("label", "features")
            .agg(F.count("*").alias("n")).orderBy("label", "features").collect())
    discard(found)
    label, n = np.array([r.label for r in data], float), np.array([r.n for r in data], float)
    if not len(data):
        return model
    mean = (n @ label + 0.5) / (n.sum() + 1)
    model.bias = float(np.log(mean / (1 - mean)))
    if not selected:
        return model
    random = np.random.default_rng(seed)
    model.vectors = random.normal(0, 0.05, model.vectors.shape)
    grown_w, grown_v, grown_b = np.full(len(selected), 1e-6), np.full(model.vectors.shape, 1e-6), 1e-6
    weight = 1 + np.log(n)  # a large group of equal rows must not drown the others
    weight = weight / weight.mean()
    for _ in range(epochs):
        for i in random.permutation(len(data)):
            f = data[i].features
            error = (model.score(f) - label[i]) * weight[i]
            v = model.vectors[f]
            step_w, step_v = error + 1e-3 * model.weights[f], error * (v.sum(axis=0) - v) + 1e-2 * v
            grown_b += error ** 2
            model.bias -= 0.2 * error / np.sqrt(grown_b)
            grown_w[f] += step_w ** 2
            model.weights[f] -= 0.2 * step_w / np.sqrt(grown_w[f])
            grown_v[f] += step_v ** 2
            model.vectors[f] -= 0.05 * step_v / np.sqrt(grown_v[f])
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, *, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts have no
    terms and get the score of that. All columns are kept, an own column of
    that name is replaced. Texts are read whole."""
    spread = docs.sparkSession.sparkContext.broadcast(model)  # at most ``max_terms`` features

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        machine = spread.value
        return pd.Series([machine.score(machine.features(t)) for t in texts], dtype=float)

    return docs.withColumn("toxicity", score(F.col(text_col)))
