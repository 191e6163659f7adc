"""Deterministic synthetic claims, for load tests at chosen sizes.

Random draws come from the MD5 digest of ``seed:column:id`` rather than
``rand(seed)``, whose values depend on how rows are partitioned: the same
``n`` and ``seed`` give the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The seven diagnoses and three statuses of the generated claims.
DIAGNOSES = ["Flu", "Surgery", "X-Ray", "Checkup", "Bloodwork", "MRI", "Therapy"]
STATUSES = ["Approved", "Pending", "Denied"]
#: The three diagnoses of the generated dirty claims.
DIRTY_DIAGNOSES = ["Flu", "Surgery", "X-Ray"]


def uniform(seed: int, column: str, ident: Column) -> Column:
    """A uniform draw in [0, 1) from the first 32 bits of md5("seed:column:id")."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * len(values)) + 1).cast("int"))


def generate_claims(spark: SparkSession, n: int = 1_000_000, seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """Claims with ids 1..n, patients 1000..9998, seven diagnoses, three
    statuses and amounts uniform in 50..10000 at two decimals."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    i = F.col("id")
    return ids.select(
        i.alias("claim_id"),
        (F.lit(1000) + F.floor(uniform(seed, "patient_id", i) * 8999)).cast("long").alias("patient_id"),
        _pick(DIAGNOSES, uniform(seed, "diagnosis", i)).alias("diagnosis"),
        F.round(F.lit(50.0) + uniform(seed, "claim_amount", i) * 9950.0, 2).alias("claim_amount"),
        _pick(STATUSES, uniform(seed, "status", i)).alias("status"))


def generate_dirty_claims(spark: SparkSession, n: int = 100_000, missing: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """Claims with three diagnoses and unrounded amounts in 100..5000, of
    which about a share ``missing`` are null."""
    i = F.col("id")
    amount = F.lit(100.0) + uniform(seed, "claim_amount", i) * 4900.0
    return spark.range(1, n + 1).select(
        i.alias("claim_id"),
        _pick(DIRTY_DIAGNOSES, uniform(seed, "diagnosis", i)).alias("diagnosis"),
        F.when(uniform(seed, "missing", i) >= missing, amount).alias("claim_amount"))
