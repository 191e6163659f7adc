"""Near-duplicate documents: an approximate set similarity join by chosen paths.

A document is the set of its five-word shingles. Sets are split recursively
on sampled shared tokens (coordinates of a minwise signature): documents that
agree on a sampled token share a bucket. A large bucket is split again on
several further tokens, unless its documents are so alike that this would not
make it much smaller. All documents of a final bucket are compared with each
other, first by signature, then on the full shingle sets. The number of runs
and of tokens per split is such that a pair at the threshold meets with the
wanted probability, however deep its buckets are split.

Equal texts are joined once. Large buckets are compared in blocks that tasks
share; of each block only the numbers of links and the links that hold its
documents together are kept, so the result grows with the documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.llm.common import broadcast_if_small, discard, stored

WORD = re.compile(r"\w+")
WORDS_PER_SHINGLE = 5
#: Coordinates of the minwise signature from which tokens are sampled.
COORDINATES = 64
#: Texts whose shingles a task holds at a time.
ROWS_AT_ONCE = 200
#: Larger buckets are split further, and compared in blocks of about this many texts a side.
BLOCK = 1000
#: Shingles that count as one text where blocks are made, so long texts make blocks of fewer.
SHINGLES_PER_TEXT = 1000
#: Sampled tokens on which a large bucket is split.
BRANCHES = 2
#: Deepest split for which the number of runs is computed; each one halves a bucket at least.
DEPTH = 30
#: Signatures of pairs at the threshold agree on this share less in a few of a million cases.
MARGIN = 0.25


def shingles(text: str | None) -> np.ndarray:
    """Different hashed shingles of a text; a shorter text is one shingle, a
    text without a word has none."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint32)
    number: dict[str, int] = {}
    for w in words:
        if w not in number:
            number[w] = hash_word(w)
    hashed = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    if len(hashed) < WORDS_PER_SHINGLE:
        hashed = np.concatenate((hashed, np.zeros(WORDS_PER_SHINGLE - len(hashed), np.uint64)))
    n = len(hashed) - WORDS_PER_SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(WORDS_PER_SHINGLE):
        mixed = (mixed ^ hashed[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def hash_word(word: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


def signature(tokens: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of ``COORDINATES`` functions."""
    salts = (np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(tokens), 1024):
        mixed = (tokens[i:i + 1024, None] ^ salts) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        np.minimum(least, mixed.min(axis=0), out=least)
    return least


def _with_sets(docs: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """Columns doc (those to ``keep``), row, text_key, signature and tokens of ``docs``, stored."""
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.monotonically_increasing_id().alias("row"),
        F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_key"), F.col(text_col).alias("text"))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("signature", numbers), T.StructField("tokens", numbers)])

    def lists(arrays):
        ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int32))

    def add_sets(batches):
        from claimsmith.llm import near_duplicates

        for whole in batches:
            for i in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(i, ROWS_AT_ONCE)
                found = [near_duplicates.shingles(t) for t in batch.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], lists([near_duplicates.signature(t) for t in found]), lists(found)], schema.names)

    return stored(rows.mapInArrow(add_sets, schema), "shingle_sets")


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of that similarity has met with probability
    ``recall``, even if all its buckets are split ``DEPTH`` times."""
    meets = 1.0
    for _ in range(DEPTH):
        meets = 1 - (1 - similarity * meets) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * meets))


def final_buckets(texts: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, list[DataFrame]]:
    """(path, row, size) of the buckets in which ``texts`` (row, signature) are
    compared, and the stored frames that they are read from."""
    paths = texts.select("row", F.posexplode(F.slice("signature", 1, runs_for(recall, similarity)))).select(
        "row", F.xxhash64("pos", "col").alias("path"), F.array(F.col("pos") + 1).alias("used"),
        F.lit(texts.count()).alias("above"))
    found, made = None, []
    while True:
        sizes = paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        met = stored(paths.join(sizes, "path"), "buckets")
        made.append(met)
        # Splitting makes copies of every row, which pays only if buckets shrink.
        final = (F.col("size") <= BLOCK) | (2 * F.col("size") > F.col("above"))
        own = met.where(final).select("path", "row", "size")
        found = own if found is None else found.unionByName(own)
        large = met.where(~final)
        if large.isEmpty():
            return found, made
        # Each bucket draws its own coordinates among those not used on its path.
        unused = F.array_except(F.sequence(F.lit(1), F.lit(COORDINATES)), "used")
        drawn = F.slice(F.array_sort(F.transform(unused, lambda i: F.struct(F.xxhash64("path", i), i.alias("turn")))), 1, BRANCHES)
        turns = large.select("path", "used").distinct().select("path", F.explode(drawn["turn"]).alias("turn"))
        paths = large.join(broadcast_if_small(turns), "path").join(texts.select("row", "signature"), "row").select(
            "row", F.xxhash64("path", "turn", F.element_at("signature", F.col("turn"))).alias("path"),
            F.concat("used", F.array("turn")).alias("used"), F.col("size").alias("above"))


def _in_blocks(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows of ``buckets`` with their ``texts``, once for each block (path, low,
    high) of two parts of a bucket, sorted by block and part."""
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (buckets.withColumn("part", F.pmod(F.xxhash64("row", "path"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other"))
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.join(broadcast_if_small(placed), "row").repartition(tasks, "path", "low", "high")
            .sortWithinPartitions("path", "low", "high", "part"))


def blocks(batches):
    """Tables of one block each from batches that are sorted by block."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("path", "low", "high")])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if waiting and (keys[:, 0] != last).any():
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
        for start, end in zip(starts, starts[1:]):
            waiting.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
        last = keys[:, -1]
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _lists(block: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's values begin and end."""
    lists = block.column(name).combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ends = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), ends - ends[0]


def alike(block: pa.Table, least: float):
    """(place, later places) of the texts of a block whose signatures agree on that share."""
    columns = np.ascontiguousarray(_lists(block, "signature")[0].reshape(-1, COORDINATES).T)
    low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
    own = int((block.column("part").to_numpy() == low).sum())
    for x in range(own):
        first = x + 1 if low == high else own
        same = (columns[:, first:] == columns[:, x, None]).sum(axis=0, dtype=np.uint8)
        near = np.flatnonzero(same >= least * COORDINATES)
        if len(near):
            yield x, near + first


def links_of_block(block: pa.Table, similarity: float) -> tuple[np.ndarray, list[list[int]]]:
    """Number of links of each text of a block, and for each some of the rows
    it is linked to: as many as hold the linked texts together.

    A pair that meets in several buckets counts in the one of the least path.
    """
    n, rows, path = block.num_rows, block.column("row").to_numpy(), block.column("path")[0].as_py()
    tokens, ends = _lists(block, "tokens")
    known, tokens = np.unique(tokens, return_inverse=True)
    sizes = np.diff(ends)
    paths, path_ends = _lists(block, "paths")
    owner, earlier = np.repeat(np.arange(n), np.diff(path_ends)), paths < path
    met, number = np.unique(paths[earlier], return_inverse=True)
    members = np.zeros((len(met), n), bool)
    members[number, owner[earlier]] = True
    counts, joined, group = np.zeros(n, np.int64), [[] for _ in range(n)], np.arange(n)
    marked = np.zeros(len(known), bool)
    for x, near in alike(block, similarity - MARGIN):
        near = near[~members[members[:, x]][:, near].any(axis=0)]
        if not len(near):
            continue
        own = tokens[ends[x]:ends[x + 1]]
        marked[own] = True
        hits = marked[np.concatenate([tokens[ends[y]:ends[y + 1]] for y in near])]
        marked[own] = False
        common = np.add.reduceat(hits, np.cumsum([0, *sizes[near][:-1]]), dtype=np.int64)
        near = near[common >= similarity * (sizes[x] + sizes[near] - common)]
        counts[x] += len(near)
        counts[near] += 1
        for other, y in zip(*np.unique(group[near], return_index=True)):
            if other != group[x]:
                joined[x].append(int(rows[near[y]]))
                group[group == other] = group[x]
    return counts, joined


def linked_texts(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(row, links, joined) for texts with links: their number in a block, and
    rows they are linked to, enough to form the classes."""
    def find_alike(batches):
        from claimsmith.llm import near_duplicates

        for block in near_duplicates.blocks(batches):
            some = np.zeros(block.num_rows, bool)
            for x, near in near_duplicates.alike(block, similarity - near_duplicates.MARGIN):
                some[x] = some[near] = True
            if some.any():
                yield from block.select(["path", "row", "n_tokens"]).filter(pa.array(some)).to_batches()

    def find_links(batches):
        from claimsmith.llm import near_duplicates

        for block in near_duplicates.blocks(batches):
            counts, joined = near_duplicates.links_of_block(block, similarity)
            some = counts > 0
            if some.any():
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(block.column("row").to_numpy()[some]), "links": pa.array(counts[some]),
                    "joined": pa.array([j for j, s in zip(joined, some) if s], pa.list_(pa.int64()))})

    signatures = texts.select("row", "signature", F.size("tokens").alias("n_tokens"))
    buckets, made = final_buckets(signatures, similarity, recall)
    near = stored(_in_blocks(buckets, signatures)
                  .mapInArrow(find_alike, "path long, row long, n_tokens int").distinct(), "alike_texts")
    discard(*made)
    sizes = near.groupBy("path").agg(
        F.greatest(F.count("*"), F.ceil(F.sum("n_tokens") / SHINGLES_PER_TEXT)).alias("size"))
    placed = near.select("path", "row").join(broadcast_if_small(sizes), "path")
    paths = near.groupBy("row").agg(F.collect_list("path").alias("paths"))
    involved = stored(texts.select("row", "signature", "tokens").join(broadcast_if_small(paths), "row"), "alike_sets")
    links = stored(_in_blocks(placed, involved).mapInArrow(find_links, "row long, links long, joined array<long>"), "links")
    discard(near, involved)
    return links


def components(links: DataFrame) -> DataFrame:
    """(row, root) for every row of the pairs (a, b): the smallest row that can
    be reached. Every round lets each row take the smallest root among its
    neighbours and then that root's own root, so long chains shrink fast."""
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    roots = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "row"), "roots")
    while True:
        near = (edges.join(roots.select(F.col("row").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
                .withColumnRenamed("a", "row"))
        closer = roots.join(near, "row").select("row", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("row").alias("root"), F.col("root").alias("up"))
        new = stored(closer.join(above, "root").select("row", "old", F.least("root", "up").alias("root")), "roots")
        discard(roots)
        roots = new
        if new.where("old != root").isEmpty():
            discard(edges)
            return new.select("row", "root")


def near_duplicate_classes(docs: DataFrame, *, text_col: str = "text", similarity: float = 0.8,
                           recall: float = 0.999, keep: Sequence[str] | None = None) -> DataFrame:
    """A row per row of ``docs``: doc (a struct of the columns to ``keep``, all by default), row (a number),
    class_row (the smallest row of its class) and links (the number of
    different texts that it was found and verified to be similar to).

    Equal texts share a class, as do texts linked by a chain of similar ones.
    Null and empty texts, and texts without a word, are in nobody's class.
    """
    rows = _with_sets(docs, text_col, keep or docs.columns)
    has_words = F.size("tokens") > 0
    copies = stored(rows.where(has_words).groupBy("text_key").agg(F.min("row").alias("first"), F.count("*").alias("n")),
                    "equal_texts")
    repeats = rows.where(has_words).select("row", "text_key").join(copies.where("n > 1"), "text_key").where("row != first")
    repeats = stored(repeats.select("row", "first"), "repeated_rows")
    discard(copies)
    texts = rows.where(has_words).select("row", "signature", "tokens").join(
        broadcast_if_small(repeats.select("row")), "row", "left_anti")
    found = linked_texts(texts, similarity, recall)
    links = found.select(F.col("row").alias("a"), F.explode("joined").alias("b"))
    degree = found.groupBy(F.col("row").alias("first")).agg(F.sum("links").alias("links"))
    classes = stored(components(links).withColumnRenamed("row", "first").join(degree, "first"), "classes")
    # Rows that differ from the default: repeats and members of a class.
    changed = (repeats.join(classes, "first", "left")
               .select("row", F.coalesce("root", "first").alias("class_row"), F.coalesce("links", F.lit(0)).alias("links"))
               .unionByName(classes.select(F.col("first").alias("row"), F.col("root").alias("class_row"), "links")))
    changed = stored(changed, "changed_rows")
    discard(repeats, classes, found)
    return (rows.select("doc", "row").join(broadcast_if_small(changed), "row", "left")
            .select("doc", "row", F.coalesce("class_row", "row").alias("class_row"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each class of near duplicates; columns as in ``docs``."""
    return near_duplicate_classes(docs, **options).where("row = class_row").select("doc.*")
