"""Streaming jobs over the catalog tables, run to the end of the available
input. Outputs and checkpoints go to the folders given, by default fresh
folders under the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import stream_table
from claimsmith.session import scratch_path
from claimsmith.streaming import claims as st
from claimsmith.streaming import runner


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    return out or scratch_path(spark, name), checkpoint or scratch_path(spark, f"{name}-checkpoint")


def run_stream_high_value_claims(spark: SparkSession, data_dir: str, out: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Claim lines above 500, one file per micro-batch, appended once each."""
    out, checkpoint = _paths(spark, "high-value", out, checkpoint)
    lines = stream_table(spark, data_dir, "claim_feed", max_files_per_trigger=1)
    runner.run_to_end(runner.append_to_parquet(st.high_value_lines(lines, 500), out, checkpoint))
    return (spark.read.parquet(out)
            .select("source_file", "line_no", "claim_id", "diagnosis", "claim_amount",
                    F.col("ingested_at").isNotNull().alias("ingested_at_set")))


def run_stream_log_action_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Running count of log actions, the whole table kept each trigger."""
    out, checkpoint = _paths(spark, "log-actions", out, checkpoint)
    lines = stream_table(spark, data_dir, "ingest_log")
    runner.run_to_end(runner.complete_to_parquet(st.action_counts(lines), out, checkpoint))
    return spark.read.parquet(out).select("action", "count")


def run_stream_diagnosis_totals(spark: SparkSession, data_dir: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Running count and amount per normalised diagnosis."""
    out, checkpoint = _paths(spark, "diagnosis-totals", out, checkpoint)
    lines = stream_table(spark, data_dir, "claim_feed")
    runner.run_to_end(runner.complete_to_parquet(st.diagnosis_totals(lines), out, checkpoint))
    return st.read_totals(spark, out).select("diagnosis", "claim_count", "total_claim_amount")


def run_stream_messages_to_claims(spark: SparkSession, data_dir: str, out: str | None = None,
                                  quarantine: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Decoded claim events from the message stream; bad payloads quarantined."""
    out, checkpoint = _paths(spark, "claim-events", out, checkpoint)
    quarantine = quarantine or scratch_path(spark, "message-quarantine")
    messages = stream_table(spark, data_dir, "claim_messages")
    runner.run_to_end(st.messages_to_claim_events(spark, messages, out, quarantine, checkpoint))
    return spark.read.parquet(out).select("key", "produced_at", "claim_id", "hospital", "amount",
                                          "diagnosis")


def run_stream_daily_hospital_totals(spark: SparkSession, data_dir: str, out: str | None = None,
                                     checkpoint: str | None = None) -> DataFrame:
    """Running claim count and amount per hospital and day; repeated deliveries count once."""
    out, checkpoint = _paths(spark, "hospital-totals", out, checkpoint)
    messages = stream_table(spark, data_dir, "claim_messages")
    runner.run_to_end(runner.complete_to_parquet(st.daily_hospital_totals(messages), out, checkpoint))
    return spark.read.parquet(out).select("hospital", "day", "claim_count", "total_amount")


_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
_PARSED = (f"CASE WHEN regexp_matches(claim_amount, '{_NUMBER}') "
           f"THEN TRY_CAST(regexp_extract(claim_amount, '{_NUMBER}', 1) AS DOUBLE) END")
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A')"

STREAM_HIGH_VALUE_CLAIMS_SQL = f"""
SELECT source_file, line_no, claim_id, diagnosis, {_PARSED} AS claim_amount,
       true AS ingested_at_set
FROM claim_feed WHERE {_PARSED} > 500
"""

STREAM_LOG_ACTION_COUNTS_SQL = """
SELECT CASE WHEN strpos(value, ' - ') > 0
            THEN string_split(string_split(value, ' - ')[2], ' ')[1] END AS action,
       count(*) AS count
FROM ingest_log GROUP BY 1
"""

STREAM_DIAGNOSIS_TOTALS_SQL = f"""
SELECT upper(CASE WHEN diagnosis IS NULL OR diagnosis IN {_MISSING} THEN 'Unknown' ELSE diagnosis END)
         AS diagnosis,
       count(*) AS claim_count,
       CAST(sum(CAST(coalesce({_PARSED}, 0.0) AS DECIMAL(24, 8))) AS DOUBLE) AS total_claim_amount
FROM claim_feed GROUP BY 1
"""
