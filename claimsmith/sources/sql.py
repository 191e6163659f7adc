"""SQL text over named DataFrames, and tables rebuilt from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword frame visible under its name.

    The frames become session-scoped temporary views; the query is planned
    by Catalyst like any DataFrame code.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def rebuild_from_sql(spark: SparkSession, query: str, path: str, **frames: DataFrame) -> DataFrame:
    """Drop and rebuild the Parquet table at ``path`` from ``query``; return it."""
    sql_over_views(spark, query, **frames).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
