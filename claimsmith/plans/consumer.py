"""Consuming a message log in runs, each going on where the one before stopped.

A ledger says how far every shard has been read. A run numbers its own
messages only, stores them, and then writes its ledger rows, which commits it:
a run that stopped before is done anew from the same offsets, a run that was
committed changes nothing when it is started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import table
from claimsmith.functions.money import total
from claimsmith.operators.messages import decode_payload, message_offsets
from claimsmith.session import scratch_path
from claimsmith.sources import files

LEDGER = "run date, partition int, from_offset long, next_offset long, total_amount double"


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What every committed run read: a row for each run and shard."""
    path = f"{folder.rstrip('/')}/ledger"
    if not files.exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path).select("run", "partition", "from_offset", "next_offset", "total_amount")


def consume(spark: SparkSession, messages: DataFrame, folder: str, run: dt.date, shards: int = 3) -> None:
    """Take in the ``messages`` of one run and commit how far each shard was read.

    They are stored in ``folder`` with their shard and offset. Runs are named by
    date and come in that order, one at a time; messages without a key have no
    shard and are left out.
    """
    root = folder.rstrip("/")
    if files.exists(spark, f"{root}/ledger/run={run}/_SUCCESS"):
        return
    known = ledger(spark, folder).where(F.col("run") < F.lit(run)).groupBy("partition").agg(F.max("next_offset").alias("from_offset"))
    started = (spark.range(shards).select(F.col("id").cast("int").alias("partition")).join(known, "partition", "left")
               .select("partition", F.coalesce("from_offset", F.lit(0)).alias("from_offset")))
    new = message_offsets(messages, shards).join(F.broadcast(started), "partition")  # a row for each shard
    stored = f"{root}/messages/run={run}"
    (new.withColumn("offset", F.col("offset") + F.col("from_offset")).drop("from_offset")
     .write.mode("overwrite").parquet(stored))
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    amount = decode_payload(F.col("value"))[1]["amount"]
    read = spark.read.parquet(stored).select("partition", amount.alias("amount")).groupBy("partition").agg(
        F.count("*").alias("n"), total("amount").alias("total_amount"))
    (started.join(F.broadcast(read), "partition", "left")
     .select("partition", "from_offset", (F.col("from_offset") + F.coalesce("n", F.lit(0))).alias("next_offset"), "total_amount")
     .coalesce(1).write.mode("overwrite").parquet(f"{root}/ledger/run={run}"))


def run_resume_message_consumer(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Consume the message log month by month and return the ledger."""
    folder = folder or scratch_path(spark, "consumer")
    messages = table(spark, data_dir, "claim_messages")
    first, last = messages.where("key IS NOT NULL").agg(
        *(F.trunc(f("produced_at"), "month") for f in (F.min, F.max))).first()
    month = first
    while month and month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        own = messages.where((F.col("produced_at") >= F.lit(month).cast("timestamp_ntz"))
                             & (F.col("produced_at") < F.lit(following).cast("timestamp_ntz")))
        consume(spark, own, folder, month)
        month = following
    return ledger(spark, folder).withColumnRenamed("run", "run_month")
