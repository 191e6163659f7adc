"""Streams of landed claim lines, pipeline log lines and claim messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions.logs import log_action
from claimsmith.functions.money import to_double, total
from claimsmith.functions.parsing import coerce_amount, parse_amount
from claimsmith.functions.text import fill_unknown, upper_text
from claimsmith.operators.messages import decode_payload
from claimsmith.streaming import runner


def high_value_lines(lines: DataFrame, threshold: float = 500) -> DataFrame:
    """Lines whose amount text parses to more than ``threshold``, stamped
    with the time of the micro-batch that took them in. Stateless, so
    every line is emitted exactly once in append mode."""
    amount = parse_amount("claim_amount")
    # A plain cast reads every such number and some more: most lines need no pattern.
    return (lines.where(F.col("claim_amount").try_cast("double") > F.lit(threshold))
            .select("source_file", "line_no", "claim_id", "diagnosis",
                         amount.alias("claim_amount"))
            .filter(F.col("claim_amount") > F.lit(threshold))
            .withColumn("ingested_at", F.current_timestamp()))


def action_counts(log_lines: DataFrame) -> DataFrame:
    """Running number of log lines per action word (null for lines without
    a message). State holds one row per distinct action word."""
    return log_lines.groupBy(log_action("value").alias("action")).agg(
        F.count(F.lit(1)).alias("count"))


def diagnosis_totals(lines: DataFrame) -> DataFrame:
    """Running line count and exact amount per normalised diagnosis."""
    return (lines.select(upper_text(fill_unknown("diagnosis", "Unknown")).alias("diagnosis"),
                         coerce_amount("claim_amount").alias("amount"))
            .groupBy("diagnosis")
            .agg(F.count(F.lit(1)).alias("claim_count"),
                 total("amount").alias("total_claim_amount")))


def daily_hospital_totals(messages: DataFrame) -> DataFrame:
    """Running count and exact amount of the valid messages per hospital and day.

    A message that is delivered again counts once, however much later it
    comes: its key, time and a digest of its payload stay in the state, as
    nothing says when the last copy has arrived. On a cluster, keep that state
    on disk (``spark.sql.streaming.stateStore.providerClass`` for RocksDB).
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid, fields = decode_payload(F.col("value"))
    once = (messages.select("key", "produced_at", F.sha2("value", 256).alias("digest"), fields["hospital"].alias("hospital"),
                            fields["amount"].alias("amount"), valid.alias("valid"))
            .where("valid").dropDuplicates(["key", "produced_at", "digest"]))
    return (once.groupBy("hospital", F.to_date("produced_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("claim_count"), total("amount").alias("total_amount")))


def messages_to_claim_events(spark: SparkSession, messages: DataFrame, events_path: str,
                             quarantine_path: str, checkpoint: str,
                             available_now: bool = True):
    """Decode a stream of messages into a claim-events table; payloads that
    are not valid JSON objects go to a quarantine table with raw bytes.

    Each micro-batch is written under its batch id, replacing any earlier
    attempt of the same batch, so a restart neither drops nor repeats a
    message.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid, fields = decode_payload(F.col("value"))
    decoded = messages.select("key", "produced_at", "value",
                              *[c.alias(n) for n, c in fields.items()], valid.alias("valid"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter("valid").drop("valid", "value")
             .write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}"))
            (batch.filter(~F.col("valid")).select("key", "produced_at", "value")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return runner.per_batch(decoded, checkpoint, write, available_now)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The diagnosis totals table, amounts back as doubles."""
    return spark.read.parquet(path).withColumn(
        "total_claim_amount", to_double(F.col("total_claim_amount")))
