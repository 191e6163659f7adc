"""Reviews of claims: what was sent against what was booked, possible double
billing, busy patients, patients behind bare names, and late claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.money import exact_amount, nan_to_null, to_double
from claimsmith.operators.messages import decode_payload
from claimsmith.operators.sequence import with_previous


def _plain(diagnosis: str) -> Column:
    """A diagnosis as it is compared: case and surrounding spaces don't count."""
    return F.lower(F.trim(diagnosis))


def reconcile_messages(messages: DataFrame, claims: DataFrame) -> DataFrame:
    """Every claim of either side with what the latest message says and what is
    booked: outcome ``not_sent``, ``not_in_table``, ``agrees`` or ``differs``.

    A message that was delivered again counts once. Messages are reduced to
    one row per claim before they meet the claims; amount and diagnosis are read
    from the latest message only when it is found, so they aren't sent along with it.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid, fields = decode_payload(F.col("value"))
    latest = (messages.select("key", "value", "produced_at").distinct()
              .where(valid & fields["claim_id"].isNotNull())
              .groupBy(fields["claim_id"].alias("claim_id"))
              .agg(F.count("*").alias("message_count"), F.max(F.struct("produced_at", "value"))["value"].alias("value")))
    sent = (latest.withColumns({name: fields[name] for name in ("amount", "diagnosis")})
            .select("claim_id", "message_count", F.struct("amount", _plain("diagnosis").alias("diagnosis")).alias("sent")))
    booked = claims.select("claim_id", F.struct(nan_to_null("claim_amount").alias("amount"), _plain("diagnosis").alias("diagnosis")).alias("booked"))
    outcome = (F.when(F.col("sent").isNull(), "not_sent").when(F.col("booked").isNull(), "not_in_table")
               .when(F.col("sent").eqNullSafe(F.col("booked")), "agrees").otherwise("differs"))
    return sent.join(booked, "claim_id", "full").select(
        "claim_id", outcome.alias("outcome"), F.coalesce("message_count", F.lit(0)).alias("message_count"),
        F.col("sent.amount").alias("sent_amount"), F.col("booked.amount").alias("booked_amount"))


def possible_double_billing(claims: DataFrame, days: int = 7) -> DataFrame:
    """Claims submitted at most ``days`` days after the one before them for the
    same patient and diagnosis, next to that claim. Denied claims and claims
    without a patient, diagnosis, date or status are left out."""
    rows = (claims.where("patient_id IS NOT NULL AND diagnosis IS NOT NULL AND date_submitted IS NOT NULL AND status <> 'Denied'")
            .select("patient_id", _plain("diagnosis").alias("diagnosis"), "date_submitted", "claim_id", "provider_id",
                    nan_to_null("claim_amount").alias("claim_amount")))
    paired = with_previous(rows, ["patient_id", "diagnosis"], ["date_submitted", "claim_id"], "earlier")
    between = F.datediff("date_submitted", F.col("earlier.date_submitted"))
    return paired.where(between <= days).select(
        "claim_id", "patient_id", "provider_id", "claim_amount", "date_submitted", F.col("earlier.claim_id").alias("earlier_claim_id"),
        F.col("earlier.provider_id").alias("earlier_provider_id"), F.col("earlier.claim_amount").alias("earlier_amount"),
        between.alias("days_between"))


def patient_claim_frequency(claims: DataFrame, times: int = 3) -> DataFrame:
    """Claims per patient and month, marking months with at least ``times`` the
    mean of the patient's other months. Months without claims don't count."""
    monthly = (claims.where("patient_id IS NOT NULL AND date_submitted IS NOT NULL")
               .groupBy("patient_id", F.trunc("date_submitted", "month").alias("month")).agg(F.count("*").alias("claim_count")))
    patient = Window.partitionBy("patient_id")  # a row for each month with claims
    others = F.count("*").over(patient) - 1
    rest = F.sum("claim_count").over(patient) - F.col("claim_count")
    known = monthly.withColumns({"others": others, "rest": rest})
    return known.select("patient_id", "month", "claim_count", F.when(F.col("others") > 0, F.col("rest") / F.col("others")).alias("usual_count"),
                        ((F.col("others") > 0) & (F.col("claim_count") * F.col("others") >= times * F.col("rest"))).alias("far_above"))


def _name_key(name: str) -> Column:
    """A name as it is compared: case and the amount of white space don't count; blank names are null."""
    key = F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))
    return F.when(key != "", key)


def link_lines_to_patients(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Landed lines without a usable patient number, with the number of patients
    of that name and, if there is only one, their number.

    Patients are reduced to one row per name, so a common name makes no copies.
    """
    named = lines.where("source_file LIKE '%.csv'").where(
        F.col("patient_id").isNull() | ~F.trim("patient_id").rlike(r"^[0-9]+(\.0)?\z"))
    index = (patients.select(_name_key("name").alias("name_key"), F.col("patient_id").alias("found")).where("name_key IS NOT NULL")
             .groupBy("name_key").agg(F.count("*").alias("n"), F.min("found").alias("found")))
    return named.withColumn("name_key", _name_key("patient_name")).join(index, "name_key", "left").select(
        "source_file", "line_no", "patient_name", F.coalesce("n", F.lit(0)).alias("candidate_count"),
        F.when(F.col("n") == 1, F.col("found")).alias("matched_patient_id"))


def reporting_delay(claims: DataFrame) -> DataFrame:
    """Claims and amounts per month of submission and months until they landed,
    with running totals over the delay: the triangle from which claims still to
    come are estimated. ``claims`` have an ``arrived_at``; those without a date drop out."""
    month = F.trunc("date_submitted", "month")
    delay = 12 * (F.year("arrived_at") - F.year("date_submitted")) + F.month("arrived_at") - F.month("date_submitted")
    exact, amount = exact_amount("claim_amount"), nan_to_null("claim_amount")
    cells = (claims.where("date_submitted IS NOT NULL").groupBy(month.alias("submitted_month"), delay.alias("delay_months"))
             .agg(F.count("*").alias("claim_count"), F.sum(exact).alias("exact"), F.sum(F.when(exact.isNull(), amount)).alias("large")))
    so_far = Window.partitionBy("submitted_month").orderBy("delay_months").rowsBetween(Window.unboundedPreceding, 0)

    def money(exact: Column, large: Column) -> Column:
        # Amounts beyond the exact type are added as doubles.
        return F.when(large.isNull(), to_double(exact)).otherwise(F.coalesce(to_double(exact), F.lit(0.0)) + large)

    return cells.select("submitted_month", "delay_months", "claim_count", money(F.col("exact"), F.col("large")).alias("total_amount"),
                        F.sum("claim_count").over(so_far).alias("claims_so_far"),
                        money(F.sum("exact").over(so_far), F.sum("large").over(so_far)).alias("amount_so_far"))
