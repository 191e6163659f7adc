"""Review jobs over the claims tables, the landed feed and the broker's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.catalog import table
from claimsmith.functions.parsing import is_blank
from claimsmith.operators import feed, review
from claimsmith.sources import tables


def run_reconcile_messages_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that were never sent, are unknown to the claims table, or differ."""
    return review.reconcile_messages(table(spark, data_dir, "claim_messages"), table(spark, data_dir, "claim_records"))


def run_possible_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims within a week of another one for the same patient and diagnosis."""
    return review.possible_double_billing(table(spark, data_dir, "claim_records"))


def run_patient_claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per patient and month, unusually busy months marked."""
    return review.patient_claim_frequency(table(spark, data_dir, "claim_records"))


def run_link_feed_lines_to_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients behind landed lines that carry only a name."""
    return review.link_lines_to_patients(table(spark, data_dir, "claim_feed"), table(spark, data_dir, "patients"))


def run_claims_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims by month of submission and months until they landed."""
    lines = feed.csv_lines_with_arrival(table(spark, data_dir, "claim_feed"), table(spark, data_dir, "landing_files"))
    typed = feed.typed_claims(lines.where(~is_blank("claim_id")))
    return review.reporting_delay(tables.first_per_key(typed, ["claim_id"], feed.FIRST_LINE_ORDER))


POSSIBLE_DOUBLE_BILLING_SQL = """
WITH c AS (
  SELECT claim_id, patient_id, provider_id, CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount,
         date_submitted, lower(trim(diagnosis, ' ')) AS d
  FROM claim_records
  WHERE patient_id IS NOT NULL AND diagnosis IS NOT NULL AND date_submitted IS NOT NULL AND status <> 'Denied'),
p AS (
  SELECT *, lag(claim_id) OVER w AS earlier_claim_id, lag(provider_id) OVER w AS earlier_provider_id,
         lag(claim_amount) OVER w AS earlier_amount, CAST(date_submitted - lag(date_submitted) OVER w AS INTEGER) AS days_between
  FROM c WINDOW w AS (PARTITION BY patient_id, d ORDER BY date_submitted, claim_id))
SELECT claim_id, patient_id, provider_id, claim_amount, date_submitted, earlier_claim_id, earlier_provider_id, earlier_amount, days_between
FROM p WHERE days_between <= 7
"""

PATIENT_CLAIM_FREQUENCY_SQL = """
WITH m AS (
  SELECT patient_id, CAST(date_trunc('month', date_submitted) AS DATE) AS month, count(*) AS claim_count
  FROM claim_records WHERE patient_id IS NOT NULL AND date_submitted IS NOT NULL GROUP BY 1, 2),
t AS (SELECT patient_id, count(*) AS months, sum(claim_count) AS claims FROM m GROUP BY 1)
SELECT patient_id, month, claim_count, CASE WHEN months > 1 THEN CAST(claims - claim_count AS DOUBLE) / (months - 1) END AS usual_count,
       months > 1 AND claim_count * (months - 1) >= 3 * (claims - claim_count) AS far_above
FROM m JOIN t USING (patient_id)
"""

LINK_FEED_LINES_TO_PATIENTS_SQL = r"""
WITH i AS (
  SELECT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS k, count(*) AS n, min(patient_id) AS found
  FROM patients GROUP BY 1 HAVING k <> '')
SELECT source_file, line_no, patient_name, coalesce(n, 0) AS candidate_count, CASE WHEN n = 1 THEN found END AS matched_patient_id
FROM claim_feed LEFT JOIN i ON k = lower(trim(regexp_replace(patient_name, '\s+', ' ', 'g')))
WHERE source_file LIKE '%.csv' AND (patient_id IS NULL OR NOT regexp_full_match(trim(patient_id, ' '), '[0-9]+(\.0)?'))
"""
