"""Parquet datasets partitioned by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Folder value of the empty string, which Spark would read back as null.
EMPTY = "__EMPTY__"


def write_partitioned(df: DataFrame, path: str, by: str = "status") -> None:
    """Overwrite ``path`` with one sub-folder per value of ``by``.

    No shuffle is added: with a low-cardinality column such as a status,
    each task writes at most one file per value, and a value that holds
    most rows is still written by every task in parallel rather than by a
    single one. Spark sorts each task's rows by the partition column
    before writing. A null value lands in the default null folder, an empty
    one in a folder of its own.
    """
    if dict(df.dtypes)[by] == "string":
        df = df.withColumn(by, F.when(F.col(by) == "", EMPTY).otherwise(F.col(by)))
    df.write.mode("overwrite").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str,
                     schema: T.StructType | None = None, by: str = "status") -> DataFrame:
    """Read a partitioned dataset; the partition column comes from folder names.

    With ``schema`` the folder values take the declared type (so a status
    spelled with digits stays text) and columns come back in schema order.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if dict(df.dtypes).get(by) == "string":
        df = df.withColumn(by, F.when(F.col(by) != EMPTY, F.col(by)).when(F.col(by) == EMPTY, ""))
    return df.select(*schema.fieldNames()) if schema is not None else df


def count_partition(spark: SparkSession, path: str, by: str, value: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Count the rows of one partition; only that folder is read.

    The equality filter on the partition column becomes a partition filter,
    so the other folders are pruned before any file is opened.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return (reader.parquet(path)
            .filter(F.col(by) == F.lit(EMPTY if value == "" else value))
            .agg(F.count(F.lit(1)).alias("row_count")))
