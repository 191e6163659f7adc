"""Claims joined to patients, and claims compared with the overall mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.money import exact_amount, nan_to_null, total
from claimsmith.operators.filters import amount_above


def join_claims_patients(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Inner equi-join on patient_id: name and age of the patient per claim.

    The patients table grows with the data, so it is not hinted for
    broadcast; adaptive execution broadcasts it at run time when it is small
    and splits a skewed patient partition when it is not.
    """
    return (claims.join(patients, "patient_id", "inner")
            .select("name", "age", "claim_id", "diagnosis",
                    nan_to_null("claim_amount").alias("claim_amount")))


def high_value_claims_with_patients(claims: DataFrame, patients: DataFrame,
                                    threshold: float = 500) -> DataFrame:
    """Claims above ``threshold`` with their patient's name and age, largest first."""
    high = claims.filter(amount_above(threshold))
    return (high.join(patients, "patient_id", "inner")
            .select("claim_id", "name", "age", "diagnosis", "claim_amount", "status")
            .orderBy(F.col("claim_amount").desc(), F.col("claim_id").asc()))


def claims_above_average(claims: DataFrame) -> DataFrame:
    """Claims strictly above the exact mean amount of all claims.

    The mean is an uncorrelated scalar subquery: Spark computes it once with
    a partial aggregate and compares every row to it, with no join. Where an
    amount is too large for the exact type, doubles are compared.
    """
    exact, amount = exact_amount("claim_amount"), nan_to_null("claim_amount")
    all_exact = F.count(exact) == F.count(amount)
    mean = claims.select(F.when(all_exact, F.avg(exact))).scalar()
    rough_mean = claims.select(total("claim_amount") / F.count(amount)).scalar()
    return (claims
            .filter(F.coalesce(exact > mean, amount > rough_mean))
            .select("claim_id", "diagnosis", "claim_amount"))


def patient_lifetime_total(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Each claim of a known patient with that patient's whole claimed total.

    The total is not a running sum. Rather than a window partitioned by
    patient, which puts every claim of a very active patient in one task,
    totals are aggregated (map-side combined) and joined to the patients. The
    claims then take part in one join only, whose skewed patients adaptive
    execution can split.
    """
    totals = (claims
              .filter(F.col("patient_id").isNotNull())
              .groupBy("patient_id")
              .agg(total("claim_amount").alias("total_patient_lifetime_claims")))
    known = patients.select("patient_id", "name").join(totals, "patient_id", "inner")
    return (claims.join(known, "patient_id", "inner")
            .select("name", "claim_id", nan_to_null("claim_amount").alias("claim_amount"),
                    "total_patient_lifetime_claims"))
