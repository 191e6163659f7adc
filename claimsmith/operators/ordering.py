"""Sorted claim listings, top-k and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.money import nan_to_null
from claimsmith.operators.filters import filter_status_diagnosis

def _by_amount():
    return [F.col("claim_amount").desc_nulls_last(), F.col("claim_id").asc_nulls_last()]


def sort_by_amount(claims: DataFrame) -> DataFrame:
    """All claims, highest amount first, nulls last, ties by claim_id.

    A global sort range-partitions the rows, so it scales with the cluster.
    """
    return (claims
            .select("claim_id", "diagnosis", nan_to_null("claim_amount").alias("claim_amount"))
            .orderBy(*_by_amount()))


def top_claims(claims: DataFrame, k: int = 10, status: str = "Approved",
               diagnoses=("Surgery", "MRI")) -> DataFrame:
    """The k largest claims of one status and set of diagnoses.

    ``orderBy`` directly followed by ``limit`` plans as a per-task top-k
    (TakeOrderedAndProject): no full sort, only k rows per task move.
    """
    candidates = filter_status_diagnosis(claims, status, diagnoses).withColumn(
        "claim_amount", nan_to_null("claim_amount"))
    return candidates.orderBy(*_by_amount()).limit(k)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in no set order (a cheap peek, not a report)."""
    return df.limit(n)
