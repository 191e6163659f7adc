import math

from pyspark.sql import functions as F

from claimsmith.operators import joins, ordering
from tests.conftest import rows


def test_sort_by_amount(claims):
    assert [r[0] for r in rows(ordering.sort_by_amount(claims))] == ["C003", "C002", "C001", "C005", "C004"]


def test_top_claims_only_approved_surgery_or_mri(claims):
    assert rows(ordering.top_claims(claims, 10), "claim_id") == [("C003",)]


def test_join_keeps_one_row_per_claim(claims, patients):
    got = rows(joins.join_claims_patients(claims, patients), "claim_id", "name")
    assert len(got) == 5
    assert sum(1 for _, n in got if n == "Ann Lee") == 2


def test_claims_above_average(claims):
    assert rows(joins.claims_above_average(claims), "claim_id") == [("C003",)]


def test_patient_lifetime_total_is_whole_total(claims, patients):
    got = dict(rows(joins.patient_lifetime_total(claims, patients), "claim_id",
                    "total_patient_lifetime_claims"))
    assert got == {"C001": 400.0, "C002": 400.0, "C003": 5500.0, "C004": 85.0, "C005": 125.0}


def test_fee_rounding_is_half_away_from_zero_in_decimal(spark):
    from claimsmith.functions.money import fee_rounded

    df = spark.createDataFrame([(0.1,), (-0.1,), (2.5,), (None,), (float("nan"),), (1.01,)], "a double")
    got = [r[0] for r in df.select(fee_rounded("a", "0.05")).collect()]
    assert got[:3] == [0.01, -0.01, 0.13]
    assert got[3] is None and got[4] is None
    assert got[5] == 0.05


def test_top_claims_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [(f"C{i:02d}", "MRI", 100.0, "Approved") for i in range(12, 0, -1)],
        "claim_id string, diagnosis string, claim_amount double, status string")
    got = [r[0] for r in ordering.top_claims(df, 10).collect()]
    assert got == [f"C{i:02d}" for i in range(1, 11)]


def test_preview_rows(claims):
    got = ordering.preview_rows(claims, 3).collect()
    assert len(got) == 3 and len({r.claim_id for r in got}) == 3
    assert ordering.preview_rows(claims.filter(F.lit(False)), 5).count() == 0
