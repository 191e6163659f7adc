"""Log files that are watched while others still append to them.

Spark's file streams read a file once and never see what is appended later.
The source here remembers for every log up to which byte it has been read. A
line belongs to the read in which its line feed lies, so an unfinished line
waits, and a long stretch can be read by several tasks that split it anywhere.
A log is known by its name and its first line and keeps both when it is
rotated to ``<name>.1`` and so on.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from claimsmith.functions.logs import log_message_rest
from claimsmith.operators.logs import FAILED_PREFIX
from claimsmith.sources import files
from claimsmith.sources.stores import locate
from claimsmith.streaming import runner

ROTATED = re.compile(r"\.\d{1,3}$")
#: Bytes of the first line that tell a log from its successor.
HEAD = 4096
#: Bytes that one task reads, and that it holds at a time.
STRETCH, CHUNK = 64 << 20, 1 << 20


def log_key(name: str, head: bytes) -> str | None:
    """What stays the same of a log as it grows and is rotated; None before its
    first line is complete."""
    line, feed, _ = head.partition(b"\n")
    if not feed and len(head) < HEAD:
        return None
    return f"{ROTATED.sub('', name)}/{hashlib.md5(line).hexdigest()}"


@dataclass
class Stretch:
    """The lines of a log whose line feed lies at ``start`` or after, before ``end``."""

    key: str
    start: int
    end: int


@dataclass
class Share(InputPartition):
    """What one task reads: a long stretch, or short ones of several logs."""

    stretches: list[Stretch]


class _LogReader(DataSourceStreamReader):
    def __init__(self, folder: str, pattern: str):
        self._folder, self._pattern = folder, pattern
        self._sizes: dict[str, int] = {}
        self._known: dict[tuple, str | None] = {}

    def _logs(self, wanted: str | None = None) -> Iterator[tuple[str, str, int]]:
        """(key, path, size) of the logs in the folder; with ``wanted`` only that log."""
        from pyarrow import fs

        store, folder = locate(self._folder)
        base = wanted and wanted.rpartition("/")[0]
        within = os.path.dirname(f"{folder}/{base}") if base else folder
        for found in store.get_file_info(fs.FileSelector(within, allow_not_found=True, recursive=not base)):
            name = found.path[len(folder):].lstrip("/")
            own = ROTATED.sub("", name)
            if not found.is_file or not re.fullmatch(self._pattern, own) or base and own != base:
                continue
            seen = (found.path, found.size, found.mtime_ns)
            if seen not in self._known:
                with store.open_input_file(found.path) as stream:
                    self._known[seen] = log_key(name, stream.read(HEAD))
            if self._known[seen]:
                yield self._known[seen], found.path, found.size

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        found = list(self._logs())
        paths = {path for _, path, _ in found}
        self._known = {seen: key for seen, key in self._known.items() if seen[0] in paths}
        for key, _, size in found:
            self._sizes[key] = max(size, self._sizes.get(key, 0))
        return dict(sorted(self._sizes.items()))

    def partitions(self, start: dict, end: dict) -> list[Share]:
        shares, room = [], 0
        for key, size in end.items():
            for at in range(start.get(key, 0), size, STRETCH):
                stretch = Stretch(key, at, min(at + STRETCH, size))
                if stretch.end - at > room:
                    shares.append(Share([]))
                    room = STRETCH
                shares[-1].stretches.append(stretch)
                room -= stretch.end - at
        return shares

    def read(self, partition: Share) -> Iterator[tuple]:
        for stretch in partition.stretches:
            yield from self._lines(stretch)

    def _lines(self, stretch: Stretch) -> Iterator[tuple]:
        path = next((path for key, path, _ in self._logs(stretch.key) if key == stretch.key), None)
        if path is None:
            raise FileNotFoundError(f"the log {stretch.key} was removed before it was read")
        name = stretch.key.rpartition("/")[0]
        with locate(self._folder)[0].open_input_file(path) as stream:
            begun = _unfinished_line(stream, stretch.start)
            number, at = 0, stretch.start
            while at < stretch.end:
                chunk = stream.read_at(min(CHUNK, stretch.end - at), at)
                if not chunk:
                    raise EOFError(f"{path} is shorter than before")
                at += len(chunk)
                *lines, rest = chunk.split(b"\n")
                for line in lines:
                    begun.append(line)
                    number += 1
                    yield stretch.key, name, stretch.start, number, b"".join(begun).decode("utf-8", "replace")
                    begun = []
                begun.append(rest)


def _unfinished_line(stream, end: int) -> list[bytes]:
    """Pieces of the line that ``end`` lies in, up to there."""
    pieces: list[bytes] = []
    while end:
        size = min(CHUNK, end)
        before, feed, piece = stream.read_at(size, end - size).rpartition(b"\n")
        pieces.append(piece)
        if feed:
            break
        end -= size
    return pieces[::-1]


class GrowingLogs(DataSource):
    """Stream source ``growing_logs``: option ``path`` names the folder,
    ``names`` a regular expression for the logs' paths in it, before rotation (default: all)."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return "log string, log_file string, from_byte long, line long, value string"

    def streamReader(self, schema) -> _LogReader:
        return _LogReader(self.options["path"], self.options.get("names", ".*"))


def growing_logs(spark: SparkSession, folder: str, names: str = ".*") -> DataFrame:
    """Stream of the lines appended to the logs in ``folder`` and below it.

    ``line`` counts from 1 in each stretch of a log that is read at once, which
    starts at ``from_byte``. A log and its successor of the same name must not
    begin with the same line, as is sure where lines begin with the time.
    """
    spark.dataSource.register(GrowingLogs)
    return (spark.readStream.format("growing_logs").option("path", files.qualified(spark, folder))
            .option("names", names).load())


def watch_failed_files(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep the files that ingest runs report as failed, once for each line.

    Every batch is written under its own number, so a repeated one replaces
    itself. Read the result with :func:`failed_files`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.groupBy("log", "from_byte").agg(F.count("*").alias("lines"))
             .write.mode("overwrite").parquet(f"{out}/stretches/batch_id={batch_id}"))
            (batch.where(log_message_rest("value").startswith(FAILED_PREFIX))
             .write.mode("overwrite").parquet(f"{out}/failed/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return runner.per_batch(lines, checkpoint, write, available_now)


def failed_files(spark: SparkSession, out: str) -> DataFrame:
    """Failed files so far: log_file (its name before rotation), line_no (from
    1, empty lines counted), failed_file and reason (null if none is given)."""
    before = Window.partitionBy("log").orderBy("from_byte").rowsBetween(Window.unboundedPreceding, -1)
    stretches = spark.read.parquet(f"{out}/stretches").select(  # a row for each stretch that was read
        "log", "from_byte", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"))
    text = F.substring(log_message_rest("value"), len(FAILED_PREFIX) + 1, 1 << 30)
    colon = F.instr(text, ": ")
    return (spark.read.parquet(f"{out}/failed").join(stretches, ["log", "from_byte"])
            .select("log_file", (F.col("lines_before") + F.col("line")).alias("line_no"),
                    F.substring_index(text, ": ", 1).alias("failed_file"),
                    F.when(colon > 0, F.substring(text, colon + 2, 1 << 30)).alias("reason")))
