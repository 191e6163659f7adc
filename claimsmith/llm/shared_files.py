"""Binary files in the shared folder, written and read by tasks.

Every attempt of a task writes a file of its own; the table of files that the
finished attempts return is the only list of valid files, so lost executors
and repeated attempts leave nothing wrong behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimsmith.session import scratch_path
from claimsmith.sources import files


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh folder under the session's shared scratch folder."""
    return files.qualified(df.sparkSession, scratch_path(df.sparkSession, name))


def create(folder: str, suffix: str):
    """Open a new file for this task; returns (its path, a binary stream)."""
    path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    store, inner = _locate(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """Open a file for random access."""
    store, inner = _locate(path)
    return store.open_input_file(inner)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def one_file_per_task(files: DataFrame) -> DataFrame:
    """Spread a table of files so that tasks read few files each."""
    return files.repartition(max(1, min(files.count(), 100_000)))
