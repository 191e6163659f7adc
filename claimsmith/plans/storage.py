"""Storage jobs: a status-partitioned claims dataset and a CSV copy of the
landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimsmith.catalog import CLAIM_RECORDS, table
from claimsmith.session import scratch_path
from claimsmith.sources import csv, parquet

FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("claim_id", T.StringType()), T.StructField("patient_id", T.StringType()),
    T.StructField("patient_name", T.StringType()), T.StructField("diagnosis", T.StringType()),
    T.StructField("claim_amount", T.StringType()), T.StructField("date_submitted", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("notes", T.StringType()),
    T.StructField("provider_id", T.LongType()),
])


def partition_claims_by_status(spark: SparkSession, claims: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the claims split into one folder per status,
    and read the dataset back (status from the folder names)."""
    parquet.write_partitioned(claims, path, "status")
    return parquet.read_partitioned(spark, path, CLAIM_RECORDS)


def run_partition_claims_by_status(spark: SparkSession, data_dir: str,
                                   path: str | None = None) -> DataFrame:
    """The claims table written partitioned by status and read back."""
    return partition_claims_by_status(spark, table(spark, data_dir, "claim_records"),
                                      path or scratch_path(spark, "claims-by-status"))


def count_status_partition(spark: SparkSession, path: str, status: str = "Approved") -> DataFrame:
    """Number of claims in one status folder; the other folders are not read."""
    return parquet.count_partition(spark, path, "status", status, CLAIM_RECORDS)


def sink_csv_round_trip(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV folder with ``lines`` and read it back with the same types."""
    csv.write_csv(lines, path)
    return csv.read_csv_typed(spark, path, lines.schema)


def run_sink_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The landed feed written to CSV and read back unchanged."""
    feed = table(spark, data_dir, "claim_feed").select(*FEED_SCHEMA.fieldNames())
    return sink_csv_round_trip(spark, feed, path or scratch_path(spark, "feed-csv"))


PARTITION_CLAIMS_BY_STATUS_SQL = "SELECT * FROM claim_records"

SCAN_STATUS_PARTITION_SQL = "SELECT count(*) AS row_count FROM claim_records WHERE status = 'Approved'"

SINK_CSV_ROUND_TRIP_SQL = """
SELECT source_file, line_no, claim_id, patient_id, patient_name, diagnosis, claim_amount,
       date_submitted, status, notes, provider_id
FROM claim_feed
"""
