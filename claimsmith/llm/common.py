"""Helpers shared by the operators of this package."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.session import scratch_path
from claimsmith.sources import files

#: A join side of at most this many narrow rows is sent to every executor;
#: a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps see
    the same rows, whatever happens to the executors that made them."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[result] = path
    return result


def discard(*frames: DataFrame) -> None:
    """Delete what :func:`stored` wrote for these frames, once nothing reads it any more."""
    for df in frames:
        if df in _FOLDERS:
            path, store = files.hadoop_path(df.sparkSession, _FOLDERS.pop(df))
            store.delete(path, True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after a count has shown that ``df`` (narrow rows,
    cheap to recount) is small; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
