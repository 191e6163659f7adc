"""Assigning ordered lines to the segment opened by the latest start line.

The obvious window, ``max(start) OVER (PARTITION BY file ORDER BY id)``,
sends a whole file to one task. Here lines are cut into buckets of at most
``bucket_width`` consecutive ids: within a bucket the window is bounded, and
the start carried into a bucket from earlier ones comes from a small table
of one row per bucket, joined back on (file, bucket), which the lines are
already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def segment_start(lines: DataFrame, part: str, order: str, is_start: Column,
                  out: str = "segment_start", bucket_width: int = 100_000) -> DataFrame:
    """Add ``out``: the ``order`` value of the latest start line at or before
    each line in the same ``part`` (null before the first start).

    ``order`` must be an integer column, unique within ``part``.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    marked = lines.withColumn("__bucket", b).withColumn(
        "__start", F.when(is_start, F.col(order)))
    within = Window.partitionBy(part, "__bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    local = marked.withColumn("__local", F.max("__start").over(within))
    last_in_bucket = marked.groupBy(part, "__bucket").agg(F.max("__start").alias("__last"))
    earlier = Window.partitionBy(part).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select(part, "__bucket", F.max("__last").over(earlier).alias("__carry"))
    return (local.join(carried, [part, "__bucket"], "left")
            .withColumn(out, F.coalesce("__local", "__carry"))
            .drop("__bucket", "__start", "__local", "__carry"))
