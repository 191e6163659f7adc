"""Gap-free numbering of rows within a few large groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row
of a group to one task; with three message shards that is three tasks for
the whole data. Here the rows are range-partitioned and sorted across all
tasks instead, each row gets its global position from its task's row index
plus the counts of earlier tasks (one small row per task), and a group's
numbers start at the global position of its first row (one row per group).
Both helper tables are bounded (by the number of tasks and of groups) and
broadcast.

The sorted, indexed rows are checkpointed to the session's shared
checkpoint folder: the positions must be identical in every branch that
reads them, and a lost executor must not renumber rows on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``__pos``: 0, 1, 2, ... over all rows in ``order``; the sorted rows are checkpointed.

    Without ``partitions`` the range count follows the session's shuffle
    settings and adaptive execution may merge adjacent ranges, which keeps
    the global order.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = (ranged
               .sortWithinPartitions(*order)
               .withColumn("__task", F.spark_partition_id())
               .withColumn("__row", F.monotonically_increasing_id()
                           .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    per_task = ordered.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"))
    task_base = per_task.select(
        "__task",
        (F.sum("__n").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__base"))
    return (ordered.join(F.broadcast(task_base), "__task")
            .withColumn("__pos", F.col("__row") + F.coalesce("__base", F.lit(0)))
            .drop("__task", "__row", "__base"))


def number_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                         out: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each group, in ``order``.

    Meant for a small number of groups (shards, sources). Rows equal in all
    group and order columns are numbered in an arbitrary but gap-free way.
    """
    group = list(group)
    positioned = with_positions(df, [*group, *order], partitions)
    starts = positioned.groupBy(*group).agg(F.min("__pos").alias("__start"))
    numbered = positioned.join(F.broadcast(starts), group, "inner").withColumn(
        out, F.col("__pos") - F.col("__start"))
    return numbered.drop("__pos", "__start")


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "previous") -> DataFrame:
    """Add ``out``: the row before each one of its group in ``order``, as a
    struct (null for a group's first row).

    Rows meet their predecessors by position, so no task holds a whole group,
    however large.
    """
    rows = with_positions(df, [*group, *order])
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(out)[c])
    before = rows.select((F.col("__pos") + 1).alias("__pos"), F.struct(*df.columns).alias(out))
    return rows.join(before, "__pos", "left").withColumn(out, F.when(same, F.col(out))).drop("__pos")
