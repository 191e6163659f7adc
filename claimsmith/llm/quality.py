"""Document quality by weak supervision.

Simple rules vote good, bad or abstain on every document. How far each rule
can be trusted is estimated from how the rules agree (expectation-
maximisation over the counts of vote patterns), so no labels are needed. A
strong prior keeps a defect that no other rule sees from being outvoted: a
single bad vote usually rejects a document.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: The first guess is that a document is bad if any rule says so; how often that
#: is right, and how many times as much as the documents it weighs.
TRUST, PRIOR_WEIGHT = 0.98, 3
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_upper", "n_letters", "n_sentence_ends")


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``METRICS``. Words are runs of anything but ASCII
    white space. ``n_repeat_words`` counts the words inside three-word windows
    that the text holds more than once; ``n_dup_lines`` the lines with a word
    that equal an earlier line."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # splits bytes at exactly the six ASCII white-space characters
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        windows = (ids[:-2] * len(number) + ids[1:-1]) * len(number) + ids[2:] if len(number) < 2_000_000 else None
        if windows is None:
            seen = Counter(zip(words, words[1:], words[2:]))
            again = np.array([seen[w] > 1 for w in zip(words, words[1:], words[2:])])
        else:
            order = np.argsort(windows, kind="stable")
            same = windows[order][1:] == windows[order][:-1]
            again = np.zeros(len(windows), bool)
            again[order[1:]] = same
            again[order[:-1]] |= same
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(again)] |= again
        repeated = int(covered.sum())
    ascii_upper = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    ascii_lower = len(data) - len(data.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    ends = len(data) - len(data.translate(None, b".?!"))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), ascii_upper, ascii_upper + ascii_lower, ends)


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """1 (good), -1 (bad) or 0 (abstain) by rule, from the columns ``METRICS``.

    Rules that look for one kind of defect abstain where it is absent, since
    that says nothing about the others.
    """
    share = lambda top, bottom: F.col(top) / F.greatest(F.col(bottom), F.lit(1))
    word_length, sentence_ends = share("word_chars", "n_words"), share("n_sentence_ends", "n_words")
    return {
        "length": _vote(F.col("n_words") < 10, F.col("n_words") >= 50),
        "word_length": _vote(~word_length.between(2, 16), word_length.between(3, 10)),
        "sentences": _vote(sentence_ends > 0.6, sentence_ends.between(0.01, 0.3)),
        "symbols": _vote(share("n_symbols", "n_words") > 0.1),
        "repeated_lines": _vote(share("n_dup_lines", "n_lines") > 0.3),
        "repeated_words": _vote(share("n_repeat_words", "n_words") > 0.4),
        "capitals": _vote(share("n_upper", "n_letters") > 0.5),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each vote pattern.

    Expectation-maximisation of how often each rule casts each vote on good
    and on bad documents; abstaining says nothing. The first guess stays in as a
    prior: rare kinds of poor text share no defect with the common ones, and the
    agreement of the rules alone would take them for good.
    """
    is_vote = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)  # pattern, rule, vote
    first = np.where((patterns == -1).any(axis=1), 1 - TRUST, TRUST)
    posterior = first
    for _ in range(rounds):
        good = (posterior + PRIOR_WEIGHT * first) / (1 + PRIOR_WEIGHT)
        share = np.clip(counts @ good / counts.sum(), 0.01, 0.99)
        chances = [np.einsum("p,prv->rv", counts * p, is_vote) + 0.1 for p in (good, 1 - good)]
        ratio = np.log(chances[0] / chances[0].sum(axis=1, keepdims=True)) - np.log(
            chances[1] / chances[1].sum(axis=1, keepdims=True))
        ratio[:, 1] = 0
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", is_vote, ratio)
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        done = np.abs(new - posterior).max() < 1e-6
        posterior = new
        if done:
            break
    return posterior


def score_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep_from: float = 0.5) -> DataFrame:
    """A row per document: doc_id, the counts of ``METRICS``, ``quality`` (the
    probability that it is good) and ``kept`` (at least ``keep_from``).

    Null and empty texts have no words and are judged by the same rules.
    Repeated rows stay; other columns are not read. An empty table gives an
    empty result.
    """
    def run(batches):
        from claimsmith.llm import quality

        for batch in batches:
            counts = pd.DataFrame([quality.measure(t) for t in batch["text"]], columns=list(METRICS), dtype="int64")
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), counts], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in METRICS))
    votes = rule_votes()
    measured = stored(measured, "quality_counts").withColumn("votes", F.array(*votes.values()))
    found = measured.groupBy("votes").count().collect()  # at most 3 ** rules patterns
    if not found:
        return measured.select("doc_id", *METRICS, F.lit(0.0).alias("quality"), F.lit(False).alias("kept"))
    chance = estimate(np.array([r.votes for r in found]), np.array([r["count"] for r in found], float))
    judged = docs.sparkSession.createDataFrame(
        [(r.votes, float(p)) for r, p in zip(found, chance)], "votes array<int>, quality double")
    return measured.join(F.broadcast(judged), "votes").select(
        "doc_id", *METRICS, "quality", (F.col("quality") >= keep_from).alias("kept"))
