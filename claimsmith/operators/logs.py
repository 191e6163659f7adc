"""History of ingest runs rebuilt from the ingest log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.logs import log_message_rest, log_time
from claimsmith.operators.segments import segment_start

#: Messages that mark the run life cycle, and the prefixes of per-file steps.
RUN_STARTED = "=== Ingest run started ==="
RUN_FINISHED = "=== Ingest run finished ==="
FOUND_PREFIX = "Found file "
ARCHIVED_PREFIX = "Archived "
FAILED_PREFIX = "Failed "
EMPTY_PREFIX = "Landing folder empty"


def ingest_runs(log: DataFrame, bucket_width: int = 100_000) -> DataFrame:
    """One row per ingest run: where and when it started, whether it
    finished, and how many files it found, archived and failed.

    A run holds the lines of its log file from its start line up to the
    next start line; lines before the first start belong to no run, and
    lines without the ``' - '`` separator count for nothing.
    """
    msg = log_message_rest("value")
    lines = log.select("log_file", "line_id", "value", msg.alias("msg"))
    runs = segment_start(lines, "log_file", "line_id", F.col("msg") == RUN_STARTED,
                         "start_line_id", bucket_width)
    m = F.col("msg")

    def n_prefix(prefix: str):
        return F.count(F.when(m.startswith(prefix), 1))

    return (runs.filter(F.col("start_line_id").isNotNull())
            .groupBy("log_file", "start_line_id")
            .agg(F.max(F.when(F.col("line_id") == F.col("start_line_id"), log_time("value")))
                 .alias("started_at"),
                 F.coalesce(F.max(m == RUN_FINISHED), F.lit(False)).alias("completed"),
                 n_prefix(FOUND_PREFIX).alias("files_found"),
                 n_prefix(ARCHIVED_PREFIX).alias("files_archived"),
                 n_prefix(FAILED_PREFIX).alias("files_failed"),
                 F.coalesce(F.max(m.startswith(EMPTY_PREFIX)), F.lit(False)).alias("nothing_to_do")))
