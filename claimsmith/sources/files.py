"""File-system helpers that work the same on a local disk, HDFS or an object
store: single calls go through Hadoop's FileSystem API, work on many files is
shared among tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.sources.stores import locate


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as Hadoop knows it, and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the store it lies in; without a scheme that is the
    cluster's default file system, not each machine's own disk."""
    p, store = hadoop_path(spark, path)
    return store.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    p, store = hadoop_path(spark, path)
    return bool(store.exists(p))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if it doesn't exist."""
    p, store = hadoop_path(spark, folder)
    return [s.getPath().getName() for s in store.listStatus(p)] if store.exists(p) else []


def makedirs(spark: SparkSession, path: str) -> None:
    p, store = hadoop_path(spark, path)
    store.mkdirs(p)


def literal(path: str) -> str:
    """``path`` for readers that take patterns: brackets and the like stand for themselves."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def in_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The files directly in ``folder`` whose names match ``glob``: path,
    modified and length. Their contents are not read.

    The folder is listed once. With a pattern in its path, Spark would look up
    every file that matches by itself, in a job of its own.
    """
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(literal(folder))
             .select("path", F.col("_metadata.file_modification_time").alias("modified"), F.col("_metadata.file_size").alias("length")))
    inside = F.concat(F.lit(f"{qualified(spark, folder).rstrip('/')}/"), F.element_at(F.split("path", "/"), -1))
    # Spark deals out few files to a task, as if it had to read each one slowly.
    tasks = max(spark.sparkContext.defaultParallelism, found.rdd.getNumPartitions() // 4)
    return found.where(F.col("path") == inside).coalesce(tasks)


def _there(store: fs.FileSystem, path: str) -> bool:
    return store.get_file_info(path).type != fs.FileType.NotFound


def _unmoved(folder: str):
    """Step that keeps the paths of files that still have the time and size
    noted for them and whose name is not yet taken in ``folder``."""
    def run(noted: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in noted:
            kept = []
            for path, modified, size in zip(pdf["path"], pdf["modified_ms"], pdf["length"]):
                store, at = locate(path)
                found = store.get_file_info(at)
                kept.append(found.type == fs.FileType.File and (found.mtime_ns // 1_000_000, found.size) == (modified, size)
                            and not _there(store, locate(f"{folder}/{path.rpartition('/')[2]}")[1]))
            yield pdf.loc[kept, ["path"]]
    return run


def unmoved(spark: SparkSession, noted: DataFrame, dst_dir: str) -> list[str]:
    """Paths of the files in ``noted`` (path, modified_ms, length) that are
    unchanged since and have no namesake in ``dst_dir``; tasks look them up."""
    return [r.path for r in noted.repartition(spark.sparkContext.defaultParallelism)
            .mapInPandas(_unmoved(qualified(spark, dst_dir).rstrip("/")), "path string").collect()]


def _move(folder: str):
    def run(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in paths:
            for path in pdf["path"]:
                store, old = locate(path)
                new = locate(f"{folder}/{path.rpartition('/')[2]}")[1]
                if _there(store, old) or not _there(store, new):  # else an earlier attempt of this task moved it
                    store.move(old, new)
                # Hadoop keeps a local file's checksums in a file beside it.
                sums = [f"{place}/.{name}.crc" for place, _, name in (old.rpartition("/"), new.rpartition("/"))]
                if isinstance(store, fs.LocalFileSystem) and _there(store, sums[0]):
                    store.move(*sums)
            yield pdf[["path"]]
    return run


def move_all(spark: SparkSession, srcs: list[str], dst_dir: str) -> None:
    """Move files into ``dst_dir`` (created if needed), one rename each, shared among tasks."""
    if not srcs:
        return
    makedirs(spark, dst_dir)
    full = [(p if ":" in p.partition("/")[0] else qualified(spark, p),) for p in srcs]
    (spark.createDataFrame(full, "path string")
     .mapInPandas(_move(qualified(spark, dst_dir).rstrip("/")), "path string").collect())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, store = hadoop_path(spark, path)
    return bool(store.exists(p) and store.getFileStatus(p).isDirectory())
