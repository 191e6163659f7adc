"""Best-fit packing of tokenized documents into training sequences.

Documents differ only by length here, and there are at most ``capacity``
lengths. The plan is therefore made from the number of pieces of each length,
however large the corpus: sets of up to three pieces that dominate every
alternative are fixed first (Martello and Toth's reduction), the rest is
packed best-fit, longest first. Pieces then look up their place by their rank
among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.llm import tokens
from claimsmith.llm.common import stored

#: Kinds of sequence: the lengths in each, in order, and how many there are.
Plan = list[tuple[list[int], int]]


def _dominant_partners(sizes: list[int], left: dict[int, int], size: int, capacity: int) -> list[int] | None:
    """Partners that, next to one piece of ``size``, are at least as good as any
    other choice; None if no such set of at most two is known."""
    room = capacity - size
    if not sizes or sizes[0] > room:
        return []
    best = sizes[bisect_right(sizes, room) - 1]
    smallest = sizes[0]
    second = smallest if left[smallest] > 1 else sizes[1] if len(sizes) > 1 else capacity + 1
    if best == room or smallest + second > room:
        return [best]
    if 3 * smallest <= room:
        return None  # three partners may fit
    # At most two fit. The pair of the largest partner and the largest that
    # fits beside it wins if no feasible pair has a larger second piece.
    i = bisect_right(sizes, room - best) - 1
    if i < 0:
        return None
    other = sizes[i]
    if other == best and left[best] < 2:
        return None
    if sizes[bisect_right(sizes, room // 2) - 1] <= other:
        return [best, other]
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[Plan, dict[int, int]]:
    """Fix sequences that some optimal packing contains; return them and the
    pieces that are left. Repeats until nothing more can be fixed."""
    left = {s: n for s, n in counts.items() if n > 0}
    plan: Plan = []
    changed = True
    while changed:
        changed = False
        for size in sorted(left, reverse=True):
            while left.get(size):
                left[size] -= 1  # one piece is set aside, the others may be its partners
                sizes = sorted(s for s, n in left.items() if n)
                partners = _dominant_partners(sizes, left, size, capacity)
                left[size] += 1
                if partners is None:
                    break
                kind = [size, *partners]
                times = min(left[s] // kind.count(s) for s in set(kind))
                for s in kind:
                    left[s] -= times
                plan.append((kind, times))
                changed = True
        left = {s: n for s, n in left.items() if n}
    return plan, left


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over counts: alike sequences are filled together."""
    rooms: list[int] = []  # sorted
    bins: dict[int, list[tuple[list[int], int]]] = {}

    def put(kind: list[int], times: int) -> None:
        room = capacity - sum(kind)
        if room not in bins:
            rooms.insert(bisect_left(rooms, room), room)
            bins[room] = []
        bins[room].append((kind, times))

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            i = bisect_left(rooms, size)
            if i < len(rooms):
                room = rooms[i]
                kind, times = bins[room].pop()
                if not bins[room]:
                    del bins[room], rooms[i]
            else:
                room, kind, times = capacity, [], -(-n // (capacity // size))
            each = room // size
            full = min(times, n // each)
            if full:
                put(kind + [size] * each, full)
                n -= full * each
            if full < times:
                if n:
                    put(kind + [size] * n, 1)
                    full, n = full + 1, 0
                if full < times:
                    put(kind, times - full)
    return [b for group in bins.values() for b in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Kinds of sequence that hold ``counts[length]`` pieces of each length."""
    fixed, left = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(left, capacity)


def _places(plan: Plan) -> dict[str, np.ndarray]:
    """For each length, runs of ranks that follow one rule: rank ``first`` and
    those after it go to sequences from ``sequence`` on, ``each`` per sequence,
    from ``offset`` on."""
    runs, next_rank, sequence = [], {}, 0
    for kind, times in plan:
        offset = 0
        for size in dict.fromkeys(kind):
            each = kind.count(size)
            first = next_rank.get(size, 0)
            runs.append((size, first, sequence, each, offset))
            next_rank[size] = first + each * times
            offset += each * size
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("size", "first", "sequence", "each", "offset"), table.T))


def _cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str,
                     capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece, with its rank among its task's pieces of that length."""
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("task", T.IntegerType()), T.StructField("task_rank", T.LongType())])

    def run(batches):
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            source, texts = [], batch.column(1).to_pylist()
            for i, ids in enumerate(tokens.encoded_batches(texts, tokenizer_path, end_id)):
                for piece, (start, length) in enumerate(_cut(len(ids), capacity)):
                    data = ids[start:start + length].tobytes()
                    source.append(i)
                    rows.append((piece, start, length, crc32(data), data if keep_ids else None, task, seen[length]))
                    seen[length] += 1
            if rows:
                columns = [batch.column(0).take(pa.array(source, pa.int64()))]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                columns += [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as the
    plan finds; only longer documents are cut.

    Returns a row per piece: doc_id, piece, start (in its document), length,
    ids_crc32, ids (little-endian unsigned 32-bit, with ``keep_ids``; else
    null), sequence_id and offset (its place there). A null or empty text is
    one piece that holds ``end_id`` alone. Repeated rows and rows without an id
    are packed like any other; other columns are not read. An empty table
    gives no pieces.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id, keep_ids), "pieces")
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece_counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    bits = 44  # a length and a rank in one sortable number
    keys = (places["size"] << bits) + places["first"]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length, rank):
        import pandas as pd

        run = np.searchsorted(keys, (length.to_numpy() << bits) + rank.to_numpy(), side="right") - 1
        step = rank.to_numpy() - places["first"][run]
        each = places["each"][run]
        return pd.DataFrame({"sequence_id": places["sequence"][run] + step // each,
                             "offset": places["offset"][run] + step % each * length.to_numpy()})

    placed = pieces.join(firsts, ["length", "task"]).withColumn(
        "place", place("length", F.col("task_rank") + F.col("first_rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                         "place.sequence_id", "place.offset")
