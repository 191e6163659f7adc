"""Jobs over landed feed lines, the patients table and the ingest log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import table
from claimsmith.functions.logs import log_action
from claimsmith.functions.money import fee_unrounded
from claimsmith.functions.parsing import coerce_amount
from claimsmith.functions.text import title_case, upper_text
from claimsmith.operators import cleaning


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "claim_feed").filter(F.col("source_file").endswith(".csv"))


def run_normalize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised lines of every ``*.csv`` feed file."""
    lines = _csv_lines(spark, data_dir).select(
        "source_file", "line_no", "claim_id", "patient_id", "patient_name", "diagnosis",
        "claim_amount", "date_submitted", "status")
    return cleaning.normalize_feed(lines)


def run_coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line's amount text as a number (0.0 when unusable)."""
    return table(spark, data_dir, "claim_feed").select(
        "source_file", "line_no", "claim_amount", coerce_amount("claim_amount").alias("amount"))


def run_upper_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line's diagnosis upper-cased."""
    return table(spark, data_dir, "claim_feed").select(
        "source_file", "line_no", "diagnosis", upper_text("diagnosis").alias("diagnosis_upper"))


def run_title_case_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient names capitalised word by word."""
    return table(spark, data_dir, "patients").select(
        "patient_id", "name", title_case("name").alias("name_title"))


def run_extract_log_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action word of every ingest-log line."""
    return table(spark, data_dir, "ingest_log").select("line_id", log_action("value").alias("action"))


def run_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed feed lines."""
    from claimsmith.operators.filters import count_rows

    return count_rows(table(spark, data_dir, "claim_feed"))


def run_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with missing diagnosis and amount filled."""
    return cleaning.fill_missing(table(spark, data_dir, "claim_records"))


def run_udf_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10% fee computed by a user-supplied function."""
    claims = table(spark, data_dir, "claim_records").select("claim_id", "claim_amount")
    return cleaning.apply_udf(claims, "claim_amount", lambda x: x * 0.10, output="fee")


def run_validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every landed ``*.csv`` file, the required columns its header lacks."""
    files = table(spark, data_dir, "landing_files").filter(F.col("file_name").endswith(".csv"))
    missing, valid = cleaning.header_check(F.col("header"))
    return files.select("file_name", missing.alias("missing"), valid.alias("valid"))


def run_cached_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims from storage, then from an in-memory copy.

    The cache is filled by a warming count, counted again, and released.
    """
    claims = table(spark, data_dir, "claim_records")
    disk_count = claims.count()
    cached = claims.cache()
    try:
        cached.count()
        cached_count = cached.count()
    finally:
        cached.unpersist()
    return spark.createDataFrame([(disk_count, cached_count)], "disk_count bigint, cached_count bigint")


def fee_udf_equals_builtin(spark: SparkSession, data_dir: str) -> bool:
    """True when the UDF fee and the built-in fee agree on every claim."""
    a = run_udf_fee(spark, data_dir)
    b = table(spark, data_dir, "claim_records").select(
        "claim_id", fee_unrounded("claim_amount", 0.10).alias("fee_builtin"))
    j = a.join(b, "claim_id")
    return j.filter(~F.equal_null(F.col("fee"), F.col("fee_builtin"))).isEmpty()


_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A')"
_AMOUNT_SQL = (f"coalesce(CASE WHEN regexp_matches(claim_amount, '{_NUMBER}') "
               f"THEN TRY_CAST(regexp_extract(claim_amount, '{_NUMBER}', 1) AS DOUBLE) END, 0.0)")

COERCE_AMOUNT_SQL = f"""
SELECT source_file, line_no, claim_amount, {_AMOUNT_SQL} AS amount FROM claim_feed
"""

UPPER_DIAGNOSIS_SQL = """
SELECT source_file, line_no, diagnosis, upper(diagnosis) AS diagnosis_upper FROM claim_feed
"""

EXTRACT_LOG_ACTION_SQL = """
SELECT line_id,
       CASE WHEN strpos(value, ' - ') > 0
            THEN string_split(string_split(value, ' - ')[2], ' ')[1] END AS action
FROM ingest_log
"""

COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM claim_feed"

FILL_MISSING_SQL = """
SELECT claim_id, patient_id, provider_id, coalesce(diagnosis, 'Unknown') AS diagnosis,
       CASE WHEN claim_amount IS NULL OR isnan(claim_amount) THEN 0.0 ELSE claim_amount END
         AS claim_amount,
       status, date_submitted
FROM claim_records
"""

UDF_FEE_SQL = "SELECT claim_id, claim_amount, claim_amount * 0.10::DOUBLE AS fee FROM claim_records"

VALIDATE_COLUMNS_SQL = """
SELECT file_name,
       list_filter(['patient_name', 'diagnosis', 'claim_amount'],
                   lambda r: NOT list_contains(string_split(coalesce(header, ''), ','), r)) AS missing,
       len(list_filter(['patient_name', 'diagnosis', 'claim_amount'],
                   lambda r: NOT list_contains(string_split(coalesce(header, ''), ','), r))) = 0 AS valid
FROM landing_files WHERE file_name LIKE '%.csv'
"""

CACHED_COUNT_SQL = """
SELECT count(*) AS disk_count, count(*) AS cached_count FROM claim_records
"""

_TITLE_SQL = ("CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform("
              "regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
              "lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END")

TITLE_CASE_NAME_SQL = f"""
SELECT patient_id, name, {_TITLE_SQL.format(c='name')} AS name_title FROM patients
"""

NORMALIZE_CLAIMS_SQL = f"""
SELECT source_file, line_no, claim_id, patient_id, {_TITLE_SQL.format(c='patient_name')} AS patient_name,
       upper(CASE WHEN diagnosis IS NULL OR diagnosis IN {_MISSING} THEN 'Unknown' ELSE diagnosis END)
         AS diagnosis,
       {_AMOUNT_SQL} AS claim_amount, date_submitted, status
FROM claim_feed WHERE source_file LIKE '%.csv'
"""


def run_ingest_runs_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of ingest runs rebuilt from the ingest log."""
    from claimsmith.operators.logs import ingest_runs

    return ingest_runs(table(spark, data_dir, "ingest_log"))


INGEST_RUNS_FROM_LOG_SQL = """
WITH l AS (
  SELECT log_file, line_id, value,
         CASE WHEN strpos(value, ' - ') > 0 THEN substr(value, strpos(value, ' - ') + 3) END AS msg
  FROM ingest_log),
s AS (
  SELECT *, max(CASE WHEN msg = '=== Ingest run started ===' THEN line_id END)
              OVER (PARTITION BY log_file ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS start_line_id
  FROM l)
SELECT log_file, start_line_id,
       max(CASE WHEN line_id = start_line_id THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END)
         AS started_at,
       coalesce(bool_or(msg = '=== Ingest run finished ==='), false) AS completed,
       count(*) FILTER (WHERE starts_with(msg, 'Found file ')) AS files_found,
       count(*) FILTER (WHERE starts_with(msg, 'Archived ')) AS files_archived,
       count(*) FILTER (WHERE starts_with(msg, 'Failed ')) AS files_failed,
       coalesce(bool_or(starts_with(msg, 'Landing folder empty')), false) AS nothing_to_do
FROM s WHERE start_line_id IS NOT NULL
GROUP BY log_file, start_line_id
"""
