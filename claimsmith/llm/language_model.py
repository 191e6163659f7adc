"""Masked language-model scores.

A small network sees two words on each side of a position and predicts the
word between. Summed over all positions, the logarithms of these conditional
probabilities score a document (its pseudo-log-likelihood). Words are the
most frequent ones plus hashed classes for all others. Inside a hashed class a
word is as likely as its share of the class's words in the corpus; rare words
of a class share what the more common ones leave.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import isqrt, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import stored

#: Words before and after a position that the network sees.
SIDE = 2
#: Words in hashed classes whose own counts are kept, for each frequent word.
COUNTED = 16
#: Positions that are shuffled and trained on together.
POSITIONS_AT_ONCE = 100_000


@dataclass
class Vocabulary:
    """Classes 0 .. len(frequent)-1 are words, then come ``hashed`` classes;
    the last class marks positions outside the text."""

    frequent: dict[str, int]
    hashed: int
    counts: dict[str, int]  # how often the corpus holds the more common of the hashed words
    totals: list[float]  # words of the corpus in each hashed class
    rare: list[float]  # how often it holds each other word of a hashed class, on average

    @property
    def outside(self) -> int:
        return len(self.frequent) + self.hashed

    @cached_property
    def _table(self) -> tuple[Places, np.ndarray, np.ndarray]:
        """Places of all words, with the class and the log-probability at each place."""
        owns = [*(class_of(word, self.hashed) for word in self.counts), *range(self.hashed)]
        chances = [log(n / max(self.totals[own], n)) for n, own in zip([*self.counts.values(), *self.rare], owns)]
        return (Places([*self.frequent, *self.counts], self.hashed),
                np.array([*self.frequent.values(), *(len(self.frequent) + own for own in owns)], np.int32),
                np.array([0.0] * len(self.frequent) + chances))

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word of a text, and the word's log-probability given its class."""
        places, classes, within = self._table
        words = (text or "").lower().split()
        found = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
        return classes[found], within[found]


class Places(dict):
    """Numbers the given words; all other words share one number for each hashed class."""

    def __init__(self, words: list[str], hashed: int):
        super().__init__((word, i) for i, word in enumerate(words))
        self.named, self.hashed = len(words), hashed

    def __missing__(self, word: str) -> int:
        return self.named + class_of(word, self.hashed)


def class_of(word: str, hashed: int) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % hashed


def learn_vocabulary(docs: DataFrame, *, text_col: str = "text", frequent: int = 256, hashed: int = 128) -> Vocabulary:
    """Count the words of all documents. The most frequent ones are predicted
    as words: ``frequent``, or the square root of the number of different words
    if that is more; the driver receives these and ``COUNTED`` times as many
    others. Null and empty texts hold no words."""
    def count(batches):
        from collections import Counter

        for batch in batches:
            seen = Counter()
            for text in batch.column(0).to_pylist():
                seen.update((text or "").lower().split())
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()),
                                              "n": pa.array(seen.values(), pa.int64())})

    counts = stored(docs.select(text_col).mapInArrow(count, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    frequent = max(frequent, isqrt(counts.count()))
    top = counts.orderBy(F.desc("n"), "word").limit((1 + COUNTED) * frequent).collect()
    common = {r.word: r.n for r in top[frequent:]}
    totals, rare = [0.0] * hashed, [1.0] * hashed
    for word, n in common.items():
        totals[class_of(word, hashed)] += n
    kept = docs.sparkSession.createDataFrame([(r.word,) for r in top], "word string")
    others = (counts.join(F.broadcast(kept), "word", "left_anti")
              .groupBy((F.crc32(F.col("word").cast("binary")) % hashed).cast("int").alias("class"))
              .agg(F.sum("n").alias("n"), F.avg("n").alias("mean")).collect())
    for r in others:
        totals[r["class"]] += r.n
        rare[r["class"]] = r["mean"]
    return Vocabulary({r.word: i for i, r in enumerate(top[:frequent])}, hashed, common, totals, rare)


def windows(classes: np.ndarray, outside: int) -> np.ndarray:
    """A row per position: its class, then those of its neighbours."""
    padded = np.concatenate((np.full(SIDE, outside, np.int32), classes, np.full(SIDE, outside, np.int32)))
    n = len(classes)
    return np.stack([classes] + [padded[i:i + n] for i in range(2 * SIDE + 1) if i != SIDE], axis=1)


def code(outside: int) -> str:
    """Bytes of a stored class."""
    return "<u2" if outside < 1 << 16 else "<u4"


def encode(texts, vocabulary: Vocabulary):
    """Classes of all words of the texts in pieces of bytes; marks keep the texts apart."""
    waiting, n = [], 0
    for text in texts:
        classes = vocabulary.read(text)[0]
        waiting += [classes, np.full(SIDE, vocabulary.outside, np.int32)]
        n += len(classes)
        if n >= POSITIONS_AT_ONCE:
            yield np.concatenate(waiting).astype(code(vocabulary.outside)).tobytes()
            waiting, n = [], 0
    if n:
        yield np.concatenate(waiting).astype(code(vocabulary.outside)).tobytes()


def decode(piece: bytes, outside: int) -> np.ndarray:
    """Windows of every position of a piece, shuffled."""
    rows = windows(np.frombuffer(piece, code(outside)).astype(np.int32), outside)
    rows = rows[rows[:, 0] != outside]
    return rows[np.random.default_rng(len(rows)).permutation(len(rows))]


class WindowNetwork:
    """Embeddings of the neighbours, one tanh layer, and a softmax in two steps:
    first over groups of classes, then over the classes of the word's group."""

    def __init__(self, classes: int, width: int = 12, hidden: int = 24, seed: int = 5):
        random = np.random.default_rng(seed)
        scaled = lambda *shape: (random.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)
        self.size = isqrt(max(classes, 1) - 1) + 1
        groups = -(-classes // self.size)
        unused = np.arange(groups * self.size).reshape(groups, self.size) >= classes
        self.parts = [random.normal(0, 0.3, (classes + 1, width)).astype(np.float32),
                      scaled(2 * SIDE * width, hidden), np.zeros(hidden, np.float32),
                      scaled(hidden, groups), np.zeros(groups, np.float32),
                      scaled(groups, hidden, self.size), np.where(unused, -1e9, 0).astype(np.float32)]
        self.grown = [np.full(p.shape, 1e-7, np.float32) for p in self.parts]
        self.trained = 0

    def _forward(self, around: np.ndarray):
        embedded = self.parts[0].take(around, axis=0).reshape(len(around), -1)
        hidden = embedded @ self.parts[1]
        hidden += self.parts[2]
        return embedded, np.tanh(hidden, out=hidden)

    def _groups(self, classes: np.ndarray):
        """(group, first row, end) for each group in the sorted ``classes``."""
        ends = np.searchsorted(classes, np.arange(1, len(self.parts[4]) + 1) * self.size)
        return [(g, a, b) for g, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist())) if a < b]

    def _scores(self, hidden: np.ndarray, groups: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all groups and of the classes in each row's own group: a
        column for each row of ``hidden``, in which the highest score is 0."""
        outer = self.parts[3].T @ hidden.T
        outer += self.parts[4][:, None]
        inner = np.empty((self.size, len(hidden)), np.float32)
        for g, a, b in groups:
            np.add(self.parts[5][g].T @ hidden[a:b].T, self.parts[6][g][:, None], out=inner[:, a:b])
        outer -= outer.max(axis=0)
        inner -= inner.max(axis=0)
        return outer, inner

    def log_chances(self, rows: np.ndarray) -> np.ndarray:
        """Log-probability of the first column given the others."""
        order = _order(rows[:, 0])
        rows = rows[order]
        groups = self._groups(rows[:, 0])
        group, member = np.divmod(rows[:, 0], self.size)
        _, hidden = self._forward(rows[:, 1:])
        outer, inner = self._scores(hidden, groups)
        found = _log_softmax(outer, group, [(0, 0, len(rows))])
        found += _log_softmax(inner, member, groups)
        out = np.empty_like(found)
        out[order] = found
        return out

    def train(self, rows: np.ndarray, rate: float = 0.05) -> None:
        """One pass of AdaGrad over ``rows`` in the given order; later calls go
        on from there. Steps take more rows as training goes on."""
        width = self.parts[0].shape[1]
        i = 0
        while i < len(rows):
            n = min(max(self.trained // 64, 256), 8192, len(rows) - i)
            part = rows[i:i + n]
            i, self.trained = i + n, self.trained + n
            part = part[_order(part[:, 0])]
            around = part[:, 1:].astype(np.intp)
            groups = self._groups(part[:, 0])
            group, member = np.divmod(part[:, 0], self.size)
            embedded, hidden = self._forward(around)
            outer, inner = self._scores(hidden, groups)
            error, wrong = _softmax_error(outer, group, [(0, 0, n)]), _softmax_error(inner, member, groups)
            back = (self.parts[3] @ error).T
            inside, bias = np.zeros_like(self.parts[5]), np.zeros_like(self.parts[6])
            for g, a, b in groups:
                back[a:b] += (self.parts[5][g] @ wrong[:, a:b]).T
                inside[g], bias[g] = (wrong[:, a:b] @ hidden[a:b]).T, wrong[:, a:b].sum(axis=1)
            back *= 1 - np.asfortranarray(hidden) ** 2  # in the memory order of ``back``
            slopes = (back @ self.parts[1].T).reshape(-1, width)
            to_words = np.stack([np.bincount(around.ravel(), slope, len(self.parts[0])) for slope in slopes.T],
                                axis=1).astype(np.float32)
            steps = [to_words, embedded.T @ back, back.sum(axis=0), (error @ hidden).T, error.sum(axis=1), inside, bias]
            for p, g, s in zip(self.parts, self.grown, steps):
                g += s ** 2
                p -= rate * s / np.sqrt(g)


def _order(classes: np.ndarray) -> np.ndarray:
    """Order of rows by class. Short integers are sorted in linear time."""
    return np.argsort(classes.astype(np.min_scalar_type(classes.max(initial=0))), kind="stable")


def _exponentials(scores: np.ndarray, groups: list[tuple[int, int, int]]) -> np.ndarray:
    """Turn scores into their exponentials, in place; the sum of each column."""
    np.exp(scores, out=scores)
    sums = np.empty(scores.shape[1], np.float32)
    for _, a, b in groups:  # NumPy rounds the sum of a lone column in its own way
        sums[a:b] = scores[:, a:b].sum(axis=0)
    return sums


def _log_softmax(scores: np.ndarray, own: np.ndarray, groups: list[tuple[int, int, int]]) -> np.ndarray:
    """Log-probability of the class ``own`` of each column."""
    chosen = scores[own, np.arange(len(own))]
    return chosen - np.log(_exponentials(scores, groups))


def _softmax_error(scores: np.ndarray, own: np.ndarray, groups: list[tuple[int, int, int]]) -> np.ndarray:
    """Slope of the mean loss over all columns by their scores, which it replaces."""
    sums = _exponentials(scores, groups)
    scores /= sums
    scores[own, np.arange(len(own))] -= 1
    scores /= len(own)
    return scores


def train_network(docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text",
                  rounds: int = 2) -> WindowNetwork:
    """Train on every position of every document.

    In each round all tasks start from the same network, train on their own
    positions, and the results are averaged, weighted by positions; only the
    averages reach the driver.
    """
    network = WindowNetwork(vocabulary.outside)
    spread = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare(batches):
        from claimsmith.llm import language_model

        for batch in batches:
            for piece in language_model.encode(batch.column(0).to_pylist(), spread.value):
                yield pa.RecordBatch.from_pydict({"words": [piece]})

    positions = stored(docs.select(text_col).mapInArrow(prepare, "words binary"), "language_model_words")
    shapes = [p.shape for p in network.parts]
    for _ in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(network.parts)

        def train(batches, start=start):
            from claimsmith.llm import language_model

            own = language_model.WindowNetwork(spread.value.outside)
            own.parts = [p.copy() for p in start.value]
            n = 0
            for batch in batches:
                for piece in batch["words"]:
                    rows = language_model.decode(piece, spread.value.outside)
                    own.train(rows)
                    n += len(rows)
            if n:
                flat = np.concatenate([p.ravel() for p in own.parts]).astype(float)
                yield pd.DataFrame({"part": np.arange(len(flat)), "total": flat * n, "n": n})

        sums = (positions.mapInPandas(train, "part int, total double, n long")
                .groupBy("part").agg((F.sum("total") / F.sum("n")).alias("mean")).toPandas())
        if not len(sums):
            break
        flat = sums.sort_values("part")["mean"].to_numpy(np.float32)
        ends = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        network.parts = [p.reshape(s) for p, s in zip(np.split(flat, ends), shapes)]
    return network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, *, text_col: str = "text") -> DataFrame:
    """Add ``lm_words``, ``lm_score`` (the pseudo-log-likelihood of the whole
    text) and ``lm_mean`` (per word; null without words) to every row. Null
    and empty texts score 0. All columns are kept; own columns of these names
    are replaced."""
    spread = docs.sparkSession.sparkContext.broadcast((vocabulary, network))

    @F.pandas_udf("struct<words: long, score: double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        from claimsmith.llm import language_model

        words, model = spread.value
        out, waiting, ready = [], [], 0

        def finish():
            rows = np.concatenate([w for _, w, _ in waiting]) if waiting else np.zeros((0, 2 * SIDE + 1), np.int32)
            chances = np.concatenate([model.log_chances(rows[i:i + 2048]) for i in range(0, len(rows), 2048)]
                                     or [np.zeros(0)]).astype(float)
            if len(rows):
                chances += np.concatenate([c for _, _, c in waiting])
            sums = np.concatenate(([0.0], np.cumsum(chances)))
            end = 0
            for n, _, _ in waiting:
                out.append((n, sums[end + n] - sums[end]))
                end += n
            waiting.clear()

        for text in texts:
            classes, within = words.read(text)
            waiting.append((len(classes), language_model.windows(classes, words.outside), within))
            ready += len(classes)
            if ready > 20_000:
                finish()
                ready = 0
        finish()
        return pd.DataFrame(out, columns=["words", "score"])

    scored = docs.withColumn("__lm", score(F.col(text_col)))
    return scored.withColumns({
        "lm_words": F.col("__lm.words"), "lm_score": F.col("__lm.score"),
        "lm_mean": F.when(F.col("__lm.words") > 0, F.col("__lm.score") / F.col("__lm.words"))}).drop("__lm")
