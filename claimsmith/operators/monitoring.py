"""Operational monitoring of hospitals and their feeds: denial rates,
duplicate claim lines and files that land late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.money import total
from claimsmith.functions.parsing import is_blank, parse_claim_date
from claimsmith.operators.feed import with_quarantine_reason


def provider_denial_rates(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Per hospital and month of submission: claims, denied claims, the
    denied share of claims and of money.

    A status counts as denied in any case and spacing. Claims without a
    date or a known hospital are left out. Claims are aggregated before
    they meet the providers table.
    """
    denied = F.lower(F.trim("status")) == "denied"
    per_month = (claims
                 .filter(F.col("date_submitted").isNotNull() & F.col("provider_id").isNotNull())
                 .groupBy("provider_id", F.year("date_submitted").alias("year"),
                          F.month("date_submitted").alias("month"))
                 .agg(F.count(F.lit(1)).alias("claim_count"),
                      F.count(F.when(denied, 1)).alias("denied_count"),
                      total("claim_amount").alias("total_amount"),
                      total(F.when(denied, F.col("claim_amount"))).alias("denied_amount")))
    return (per_month.join(providers.select("provider_id", "hospital_name"), "provider_id", "inner")
            .select("provider_id", "hospital_name", "year", "month", "claim_count", "denied_count",
                    F.round(F.col("denied_count") / F.col("claim_count"), 4).alias("denied_share"),
                    "total_amount", F.coalesce("denied_amount", F.lit(0.0)).alias("denied_amount")))


def hospital_feed_quality(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per hospital and month of arrival: landed ``*.csv`` lines, and how many
    of them can't be loaded, by the first reason found.

    Lines are counted per file before they meet the register of files.
    Repeated lines count each time; months without a bad line are kept.
    """
    reasons = ["missing_claim_id", "bad_amount", "bad_date"]
    per_file = (with_quarantine_reason(lines.filter(F.col("source_file").endswith(".csv")))
                .groupBy("source_file", "provider_id")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     *(F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in reasons)))
    files = landing_files.select(F.col("file_name").alias("source_file"),
                                 F.trunc("arrived_at", "month").alias("month"))
    bad = F.col(reasons[0]) + F.col(reasons[1]) + F.col(reasons[2])
    return (per_file.join(files, "source_file")
            .groupBy("provider_id", "month")
            .agg(*(F.sum(c).alias(c) for c in ["line_count", *reasons]))
            .select("provider_id", "month", "line_count", bad.alias("quarantined_count"),
                    (bad / F.col("line_count")).alias("quarantined_share"), *reasons))


def duplicate_feed_lines(lines: DataFrame) -> DataFrame:
    """Claim ids sent more than once among landed ``*.csv`` lines.

    Per repeated claim id: how many lines carry it, in how many files, and
    whether all copies agree in every cell. Counting distinct files and
    distinct contents is done in two aggregation steps, so a claim id
    repeated very often is still reduced map-side.
    """
    cells = ["patient_id", "patient_name", "diagnosis", "claim_amount", "date_submitted", "status"]
    content = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in cells])
    keyed = (lines.filter(F.col("source_file").endswith(".csv") & ~is_blank("claim_id"))
             .select("claim_id", "source_file", content.alias("content")))
    per_file = keyed.groupBy("claim_id", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("content").alias("lo"), F.max("content").alias("hi"))
    return (per_file.groupBy("claim_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"),
                 (F.min("lo") == F.max("hi")).alias("identical"))
            .filter(F.col("copies") > 1))


def late_file_arrivals(lines: DataFrame, landing_files: DataFrame, max_days: int = 30) -> DataFrame:
    """Files that landed more than ``max_days`` days after the earliest
    claim date they hold (dates written ``yyyy-MM-dd`` or ``MM/dd/yyyy``)."""
    earliest = (lines.select("source_file", parse_claim_date("date_submitted").alias("d"))
                .groupBy("source_file").agg(F.min("d").alias("earliest_claim_date")))
    files = landing_files.select(F.col("file_name").alias("source_file"), "provider_id", "arrived_at")
    late = F.datediff(F.to_date("arrived_at"), F.col("earliest_claim_date"))
    return (files.join(earliest, "source_file", "inner")
            .select(F.col("source_file").alias("file_name"), "provider_id", "arrived_at",
                    "earliest_claim_date", late.alias("days_late"))
            .filter(F.col("days_late") > max_days))
