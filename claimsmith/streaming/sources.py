"""Stream sources: folders of claim drops and of finished log files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.catalog import MAX_FILE_AGE

#: Columns of a headerless claim drop, in file order.
DROP_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("claim_amount", T.DoubleType()),
])


def csv_stream(spark: SparkSession, folder: str, schema: T.StructType = DROP_SCHEMA,
               max_files_per_trigger: int | None = 1, header: bool = False) -> DataFrame:
    """Watch ``folder`` for CSV files with a declared schema (never inferred),
    at most ``max_files_per_trigger`` new files per micro-batch."""
    reader = (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).option("header", str(header).lower())
              .option("escape", '"').option("multiLine", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``folder`` for finished text files, one row (``value``) per line.

    A file is read once, when it first appears: write log files elsewhere
    and move them in when complete (rotated), or lines appended later are
    never seen.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def ingestion_time() -> Column:
    """The processing time of the micro-batch a row arrives in."""
    return F.current_timestamp()


def broker_stream(spark: SparkSession, servers: str, topic: str,
                  starting_offsets: str = "earliest") -> DataFrame:
    """Claim messages from a Kafka topic, in the layout the message operators
    use (``key`` string, ``value`` binary, ``produced_at`` timestamp).

    Needs the Spark Kafka connector on the classpath; offsets are tracked in
    the query's checkpoint, so a restart resumes where it stopped.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("key").cast("string").alias("key"), "value",
                      F.col("timestamp").cast("timestamp_ntz").alias("produced_at"))


def write_to_broker(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of encoded messages (``key``, ``value``) to a Kafka
    topic; needs the Spark Kafka connector on the classpath."""
    return (messages.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
