"""Benchmark passages in documents, found by spaced-seed hashing.

A seed is the hash of some words of a short window; a fixed mask says which
positions are left out, so a seed still matches when those words have been
replaced. Seeds of the documents are joined with those of the benchmark; each
hit says how the two texts lie on each other, and there they are compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import broadcast_if_small, stored

NOT_WORD = r"[^\p{L}\p{N}]+"
#: Positions that count, for each mask; the others are ignored.
MASKS = ((0, 1, 3, 6, 8, 10), (0, 2, 3, 4, 7, 10))
SPAN = 11


def words(text: Column) -> Column:
    """Lower-case words; null and empty texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _seeds(df: DataFrame, key: str) -> DataFrame:
    """(key, position, seed) of every window of column ``words``."""
    hashed = df.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("w")).where(F.size("w") >= SPAN)
    windows = F.size("w") - (SPAN - 1)

    def masked(number: int) -> Column:
        return F.transform(F.sequence(F.lit(0), windows - 1), lambda i: F.xxhash64(
            F.lit(number), *(F.get("w", i + offset) for offset in MASKS[number])))

    seeds = hashed.select(key, windows.alias("windows"),
                          F.posexplode(F.concat(*map(masked, range(len(MASKS))))).alias("number", "seed"))
    return seeds.select(key, (F.col("number") % F.col("windows")).alias("position"), "seed")


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = 20, share: float = 0.8) -> DataFrame:
    """A row per document and benchmark passage found in it: doc (the row as a
    struct, without its text), item_id, position (word of the document where the passage would
    begin; negative if its beginning is missing) and matched (equal words).

    A passage is found where at least ``share`` of ``window`` consecutive words
    (or of the whole item, if shorter) are equal. Case and punctuation don't
    count. Items of fewer than eleven words are too short to tell a leak from a
    coincidence and are never found; nor is anything in null or empty texts.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("item_words"))
                   .where(F.size("item_words") >= SPAN), "benchmark_items")
    numbered = items.withColumn("item", F.xxhash64("item_words"))
    wanted = stored(_seeds(numbered.select("item", F.col("item_words").alias("words")), "item").distinct(), "benchmark_seeds")
    key = F.xxhash64(F.col(text_col))
    found = _seeds(docs.select(key.alias("text_hash"), words(F.col(text_col)).alias("words")), "text_hash")
    hits = (found.join(broadcast_if_small(wanted.withColumnRenamed("position", "item_position")), "seed")
            .select("text_hash", "item", (F.col("position") - F.col("item_position")).alias("position")).distinct())
    hits = stored(hits, "seed_hits")

    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("doc"), key.alias("text_hash"),
                        F.col(text_col).alias("text"))
    length = F.size("item_words")
    # The words of the document where the passage would lie; nulls stand for
    # what would lie before its beginning.
    before = F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col("position"), F.lit(0)))
    opposite = F.slice(F.concat(before, words(F.col("text"))), F.greatest(F.col("position"), F.lit(0)) + 1, length)
    same = F.zip_with(opposite, "item_words", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    aligned = stored(texts.join(broadcast_if_small(hits), "text_hash")
                     .join(broadcast_if_small(numbered, 100_000), "item")
                     .select("doc", "item_id", "position", same.alias("same")), "aligned_passages")

    total = lambda flags: F.aggregate(flags, F.lit(0), lambda s, x: s + x)
    part = F.least(F.size("same"), F.lit(window))
    close = F.exists(F.sequence(F.lit(1), F.size("same") - part + 1),
                     lambda start: total(F.slice("same", start, part)) >= share * part)
    return aligned.where(close).select("doc", "item_id", "position", total(F.col("same")).alias("matched"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """Remove the documents that hold a benchmark passage; columns as in ``docs``."""
    key = F.md5(F.col(text_col).cast("binary"))
    leaks = find_leaks(docs.select(key.alias("key"), F.col(text_col).alias("text")), benchmark, **options)
    texts = stored(leaks.select(F.col("doc.key").alias("__leak")).distinct(), "leaking_texts")
    return docs.join(broadcast_if_small(texts), key == F.col("__leak"), "left_anti")
