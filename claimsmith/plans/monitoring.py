"""Monitoring jobs over the claims tables and the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.catalog import table
from claimsmith.operators import monitoring
from claimsmith.plans.loads import FEED_QUARANTINE_SQL


def run_provider_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied share of claims and money per hospital and month."""
    return monitoring.provider_denial_rates(table(spark, data_dir, "claim_records"),
                                            table(spark, data_dir, "providers"))


def run_hospital_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each hospital's landed lines that can't be loaded, by month and reason."""
    return monitoring.hospital_feed_quality(table(spark, data_dir, "claim_feed"), table(spark, data_dir, "landing_files"))


def run_duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids landed more than once, with copies, files and agreement."""
    return monitoring.duplicate_feed_lines(table(spark, data_dir, "claim_feed"))


def run_late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landing more than 30 days after their earliest claim."""
    return monitoring.late_file_arrivals(table(spark, data_dir, "claim_feed"),
                                         table(spark, data_dir, "landing_files"), 30)


PROVIDER_DENIAL_RATES_SQL = """
WITH m AS (
  SELECT provider_id, CAST(year(date_submitted) AS INTEGER) AS year,
         CAST(month(date_submitted) AS INTEGER) AS month, count(*) AS claim_count,
         count(*) FILTER (WHERE lower(trim(status)) = 'denied') AS denied_count,
         sum(CAST(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS DECIMAL(24, 8))) AS amt,
         sum(CAST(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS DECIMAL(24, 8)))
           FILTER (WHERE lower(trim(status)) = 'denied') AS den
  FROM claim_records WHERE date_submitted IS NOT NULL AND provider_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT m.provider_id, p.hospital_name, m.year, m.month, m.claim_count, m.denied_count,
       round(m.denied_count / m.claim_count, 4) AS denied_share,
       CAST(m.amt AS DOUBLE) AS total_amount, CAST(coalesce(m.den, 0) AS DOUBLE) AS denied_amount
FROM m JOIN providers p ON m.provider_id = p.provider_id
"""

HOSPITAL_FEED_QUALITY_SQL = f"""
WITH bad AS ({FEED_QUARANTINE_SQL.replace("line_no, claim_id", "provider_id")}),
every AS (
  SELECT source_file, provider_id, NULL AS reason, 1 AS line FROM claim_feed WHERE source_file LIKE '%.csv'
  UNION ALL SELECT source_file, provider_id, reason, 0 FROM bad)
SELECT e.provider_id, CAST(date_trunc('month', f.arrived_at) AS DATE) AS month,
       CAST(sum(line) AS BIGINT) AS line_count, count(reason) AS quarantined_count,
       count(reason) / sum(line) AS quarantined_share,
       count(*) FILTER (reason = 'missing_claim_id') AS missing_claim_id,
       count(*) FILTER (reason = 'bad_amount') AS bad_amount, count(*) FILTER (reason = 'bad_date') AS bad_date
FROM every e JOIN landing_files f ON e.source_file = f.file_name
GROUP BY ALL
"""

DUPLICATE_FEED_LINES_SQL = """
WITH k AS (
  SELECT claim_id, source_file,
         hash(coalesce(patient_id, '~n'), coalesce(patient_name, '~n'), coalesce(diagnosis, '~n'),
              coalesce(claim_amount, '~n'), coalesce(date_submitted, '~n'), coalesce(status, '~n')) AS h
  FROM claim_feed
  WHERE source_file LIKE '%.csv' AND claim_id IS NOT NULL
    AND trim(claim_id, ' ' || chr(9) || chr(10) || chr(13)) <> '')
SELECT claim_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT h) = 1 AS identical
FROM k GROUP BY claim_id HAVING count(*) > 1
"""

LATE_FILE_ARRIVALS_SQL = """
WITH e AS (
  SELECT source_file,
         min(CASE WHEN regexp_matches(date_submitted, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN CAST(try_strptime(date_submitted, '%Y-%m-%d') AS DATE)
                  WHEN regexp_matches(date_submitted, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                  THEN CAST(try_strptime(date_submitted, '%m/%d/%Y') AS DATE) END) AS earliest_claim_date
  FROM claim_feed GROUP BY source_file)
SELECT f.file_name, f.provider_id, f.arrived_at, e.earliest_claim_date,
       CAST(date_diff('day', e.earliest_claim_date, CAST(f.arrived_at AS DATE)) AS INTEGER) AS days_late
FROM landing_files f JOIN e ON e.source_file = f.file_name
WHERE date_diff('day', e.earliest_claim_date, CAST(f.arrived_at AS DATE)) > 30
"""
