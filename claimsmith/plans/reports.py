"""Report jobs over the claims, patients and providers tables.

Each ``run_*`` function takes a session and a catalog folder. The ``*_SQL``
constants state the same results in standard SQL over tables named after
the inputs; the test suite evaluates them independently and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import table
from claimsmith.functions.money import fee_rounded, fee_unrounded, nan_to_null
from claimsmith.operators import filters, joins, ordering, reports


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "claim_records")


def run_payout_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: payout and 5% fees per diagnosis, denied claims left out."""
    return reports.payout_and_fees(_claims(spark, data_dir))


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean amount per status for claims above 500."""
    return reports.status_summary(_claims(spark, data_dir), 500)


def run_total_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per diagnosis over all claims."""
    return reports.total_by_diagnosis(_claims(spark, data_dir))


def run_top_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest approved Surgery or MRI claims."""
    return ordering.top_claims(_claims(spark, data_dir), 10)


def run_claims_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims above the overall mean amount."""
    return joins.claims_above_average(_claims(spark, data_dir)).withColumn(
        "claim_amount", nan_to_null("claim_amount"))


def run_patient_lifetime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim of a known patient with the patient's total."""
    return joins.patient_lifetime_total(_claims(spark, data_dir),
                                        table(spark, data_dir, "patients"))


def run_join_claims_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with their patient's name and age."""
    return joins.join_claims_patients(_claims(spark, data_dir),
                                      table(spark, data_dir, "patients"))


def run_sort_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claims, largest amount first."""
    return ordering.sort_by_amount(_claims(spark, data_dir))


def run_filter_amount_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims above 200."""
    return filters.filter_amount_above(_claims(spark, data_dir), 200)


def run_filter_exclude_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that are not denied."""
    return filters.filter_exclude_status(_claims(spark, data_dir), "Denied")


def run_filter_status_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved Surgery or MRI claims."""
    return filters.filter_status_diagnosis(_claims(spark, data_dir))


def run_provider_payout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout and fees per hospital."""
    return reports.provider_payout_report(_claims(spark, data_dir),
                                          table(spark, data_dir, "providers"))


def run_patient_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient claim count, total and date span."""
    return reports.patient_claim_summary(_claims(spark, data_dir),
                                         table(spark, data_dir, "patients"))


def run_high_value_claims_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims above 500 with patient name and age."""
    return joins.high_value_claims_with_patients(_claims(spark, data_dir),
                                                 table(spark, data_dir, "patients"), 500)


def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim id, diagnosis, status and the amount renamed for a report."""
    return filters.project_columns(_claims(spark, data_dir),
                                   ["claim_id", "diagnosis", "status", "claim_amount"],
                                   {"claim_amount": "total_claim_amount"})


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five claims, in no set order."""
    return ordering.preview_rows(_claims(spark, data_dir), 5)


def run_fee_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim with its 5% fee rounded to cents."""
    return _claims(spark, data_dir).select(
        "claim_id", "claim_amount",
        fee_rounded("claim_amount", "0.05").alias("processing_fee"))


def run_fee_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim with amount x 0.10, unrounded."""
    return _claims(spark, data_dir).select(
        "claim_id", "claim_amount", fee_unrounded("claim_amount", 0.10).alias("fee"))


NAN_FREE_CLAIMS = """
    SELECT claim_id, patient_id, provider_id, diagnosis,
           CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount,
           status, date_submitted
    FROM claim_records"""

PAYOUT_AND_FEES_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT diagnosis,
       CAST(sum(CAST(claim_amount AS DECIMAL(24, 8))) AS DOUBLE) AS total_payout,
       CAST(sum(round(CAST(claim_amount AS DECIMAL(24, 8)) * 0.05, 2)) AS DOUBLE)
         AS total_fees_collected
FROM c WHERE status <> 'Denied'
GROUP BY diagnosis
ORDER BY total_payout DESC NULLS LAST, diagnosis
"""

STATUS_SUMMARY_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT status, count(*) AS total_count,
       CAST(round(avg(CAST(claim_amount AS DECIMAL(24, 8))), 2) AS DOUBLE) AS avg_amount
FROM c WHERE claim_amount > 500 GROUP BY status
"""

TOTAL_BY_DIAGNOSIS_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT diagnosis, CAST(sum(CAST(claim_amount AS DECIMAL(24, 8))) AS DOUBLE) AS total_payout
FROM c GROUP BY diagnosis
"""

TOP_CLAIMS_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT claim_id, diagnosis, claim_amount, status FROM c
WHERE status = 'Approved' AND diagnosis IN ('Surgery', 'MRI')
ORDER BY claim_amount DESC NULLS LAST, claim_id LIMIT 10
"""

CLAIMS_ABOVE_AVERAGE_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT claim_id, diagnosis, claim_amount FROM c
WHERE CAST(claim_amount AS DECIMAL(24, 8)) >
      (SELECT avg(CAST(claim_amount AS DECIMAL(24, 8))) FROM c)
"""

PATIENT_LIFETIME_TOTAL_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT p.name, c.claim_id, c.claim_amount,
       CAST(sum(CAST(c.claim_amount AS DECIMAL(24, 8))) OVER (PARTITION BY c.patient_id) AS DOUBLE)
         AS total_patient_lifetime_claims
FROM c JOIN patients p ON c.patient_id = p.patient_id
"""

JOIN_CLAIMS_PATIENTS_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT p.name, p.age, c.claim_id, c.diagnosis, c.claim_amount
FROM c JOIN patients p ON c.patient_id = p.patient_id
"""

SORT_BY_AMOUNT_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT claim_id, diagnosis, claim_amount FROM c
ORDER BY claim_amount DESC NULLS LAST, claim_id
"""

FILTER_AMOUNT_ABOVE_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT claim_id, diagnosis, claim_amount FROM c WHERE claim_amount > 200
"""

FILTER_EXCLUDE_STATUS_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT * FROM c WHERE status <> 'Denied'
"""

FILTER_STATUS_DIAGNOSIS_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT claim_id, diagnosis, claim_amount, status FROM c
WHERE status = 'Approved' AND diagnosis IN ('Surgery', 'MRI')
"""

PROVIDER_PAYOUT_REPORT_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT c.provider_id, any_value(p.hospital_name) AS hospital_name, count(*) AS claim_count,
       CAST(sum(CAST(c.claim_amount AS DECIMAL(24, 8))) AS DOUBLE) AS total_payout,
       CAST(sum(round(CAST(c.claim_amount AS DECIMAL(24, 8)) * 0.05, 2)) AS DOUBLE)
         AS total_fees_collected
FROM c LEFT JOIN providers p ON c.provider_id = p.provider_id
WHERE c.status <> 'Denied'
GROUP BY c.provider_id
ORDER BY total_payout DESC NULLS LAST, c.provider_id
"""

PATIENT_CLAIM_SUMMARY_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT p.patient_id, any_value(p.name) AS name, count(*) AS claim_count,
       CAST(sum(CAST(c.claim_amount AS DECIMAL(24, 8))) AS DOUBLE) AS total_claimed,
       min(c.date_submitted) AS first_submitted, max(c.date_submitted) AS last_submitted
FROM c JOIN patients p ON c.patient_id = p.patient_id
GROUP BY p.patient_id
"""

HIGH_VALUE_CLAIMS_WITH_PATIENTS_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT c.claim_id, p.name, p.age, c.diagnosis, c.claim_amount, c.status
FROM c JOIN patients p ON c.patient_id = p.patient_id
WHERE c.claim_amount > 500
ORDER BY c.claim_amount DESC, c.claim_id
"""

PROJECT_COLUMNS_SQL = """
SELECT claim_id, diagnosis, status, claim_amount AS total_claim_amount FROM claim_records
"""

FEE_ROUNDED_SQL = f"""
WITH c AS ({NAN_FREE_CLAIMS})
SELECT claim_id, claim_amount,
       CAST(round(CAST(claim_amount AS DECIMAL(24, 8)) * 0.05, 2) AS DOUBLE) AS processing_fee
FROM c
"""

FEE_UNROUNDED_SQL = """
SELECT claim_id, claim_amount, claim_amount * 0.10::DOUBLE AS fee FROM claim_records
"""
