"""Languages of a document as a mixture.

Every language is a distribution over hashed letter trigrams. A document's
trigrams come from a mixture of languages whose shares are estimated by
expectation-maximisation; a language is part of the document only if it
raises the likelihood by more than a penalty that grows with the length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Neighbouring trigrams share letters, so this many count as one observation.
OVERLAP = 3.0
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, the point itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, counts) of the trigrams of ``text``. Anything but letters
    counts as a gap; a trigram has a letter in its middle, and one that stands
    alone counts only in a text that has nothing else."""
    points = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    points = np.concatenate(([0], points, [0])).astype(np.uint32)
    a, b, c = points[:-2], points[1:-1], points[2:]
    keep = (b != 0) & ((a != 0) | (c != 0))
    if not keep.any():
        keep = b != 0
    hashed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B) ^ c * np.uint32(0xC2B2AE35))[keep] >> np.uint32(16)
    counts = np.bincount(hashed, minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageProfiles:
    """``chances[bucket, i]``: probability of a trigram in language ``names[i]``."""

    names: list[str]
    chances: np.ndarray


def learn_profiles(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles from every row of ``docs`` that has a text and a language.

    Trigrams are counted by the tasks; only the sums, one per language and
    bucket, reach the driver.
    """
    def count(batches):
        from claimsmith.llm import languages

        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                buckets, counts = languages.trigram_counts(text)
                total.setdefault(lang, np.zeros(languages.BUCKETS, np.int64))[buckets] += counts
        for lang, counts in total.items():
            buckets = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": buckets, "n": counts[buckets]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = (known.mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sums["lang"].unique())
    counts = np.zeros((BUCKETS, len(names)))
    counts[sums["bucket"].to_numpy(int), [names.index(x) for x in sums["lang"]]] = sums["n"]
    smoothed = counts + 0.01
    return LanguageProfiles(names, (smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _mix(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages in ``chances`` and the log-likelihood they reach."""
    n, languages = chances.shape
    shares = np.full(languages, 1 / languages)
    weights = counts / counts.sum()
    for _ in range(12 if languages > 1 else 0):
        joint = chances * shares
        new = (weights / joint.sum(axis=1)) @ joint
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(chances @ shares))


def infer(text: str | None, profiles: LanguageProfiles) -> tuple[list[tuple[str, float]], float]:
    """Languages of ``text`` with their shares, largest first, and the
    probability (0 to 1) that the first is the best single choice."""
    buckets, counts = trigram_counts(text or "")
    if not len(buckets) or not profiles.names:
        return [], 0.0
    chances, total = profiles.chances[buckets].astype(np.float64), counts.sum() / OVERLAP
    single = counts @ np.log(chances) / OVERLAP
    order = np.argsort(-_mix(chances, counts)[0], kind="stable")
    first = int(np.argmax(single))
    order = [first, *(i for i in order if i != first)]
    best, chosen, shares = single[first], [first], np.ones(1)
    for k in range(2, len(order) + 1):
        found, likelihood = _mix(chances[:, order[:k]], counts)
        value = likelihood / OVERLAP - (k - 1) * (1 + np.log(1 + total))
        if value <= best:
            break
        best, chosen, shares = value, order[:k], found
    ranked = sorted(zip(shares.tolist(), chosen), key=lambda x: (-x[0], x[1]))
    relative = np.exp(single - single.max())
    return [(profiles.names[i], share) for share, i in ranked], float(relative[ranked[0][1]] / relative.sum())


def detect_languages(docs: DataFrame, profiles: LanguageProfiles, *, text_col: str = "text") -> DataFrame:
    """Add ``language`` (name, or ``und``), ``language_score`` (0 to 1) and
    ``languages`` (each one's name and share) to every row.

    The score is the share of the main language, times its probability among
    all languages where only one is present. A text that is null or has no
    letter gets ``und``, 0 and no languages. All columns are kept; an own
    column of one of these names is replaced. The text is read whole.
    """
    spread = docs.sparkSession.sparkContext.broadcast(profiles)  # a few MB, whatever the corpus

    @F.pandas_udf("struct<language: string, score: double, languages: array<struct<language: string, share: double>>>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        from claimsmith.llm import languages

        rows = []
        for text in texts:
            found, sure = languages.infer(text, spread.value)
            score = found[0][1] * (sure if len(found) == 1 else 1) if found else 0.0
            rows.append((found[0][0] if found else languages.UNKNOWN, min(1.0, score),
                         [{"language": x, "share": s} for x, s in found]))
        return pd.DataFrame(rows, columns=["language", "score", "languages"])

    found = docs.withColumn("__found", detect(F.col(text_col)))
    return found.withColumns({"language": F.col("__found.language"), "language_score": F.col("__found.score"),
                              "languages": F.col("__found.languages")}).drop("__found")
