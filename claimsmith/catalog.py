"""Input tables and their schemas.

A *catalog folder* holds one Parquet dataset per table, named
``<table>.parquet``. Every job reads its inputs through :func:`table`, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLAIM_RECORDS = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("provider_id", T.LongType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_submitted", T.DateType()),
])

#: Columns a landed hospital CSV may carry, in canonical order.
FEED_COLUMNS = ["claim_id", "patient_id", "patient_name", "diagnosis",
                "claim_amount", "date_submitted", "status", "notes"]

#: File streams skip files this much older than the newest one; Spark's default
#: of a week would silently lose files that arrive late.
MAX_FILE_AGE = "36500d"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a catalog folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a catalog folder as a stream of its files.

    The schema is declared from the table's current files (streams never
    infer per batch). A table stored as a single file is watched through its
    folder with a file-name filter; one stored as a folder is watched as is.
    """
    from claimsmith.sources import files

    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
