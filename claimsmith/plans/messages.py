"""Message jobs over the claims tables and the broker's message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import table
from claimsmith.operators import messages as msg


def run_encode_claim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims as keyed JSON messages."""
    return msg.encode_claim_messages(table(spark, data_dir, "claim_records"),
                                     table(spark, data_dir, "providers"))


def run_decode_claim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages decoded into typed claim fields."""
    return msg.decode_claim_messages(table(spark, data_dir, "claim_messages"))


def run_route_messages_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages with their shard number."""
    return msg.route_messages(table(spark, data_dir, "claim_messages"), 3)


def run_message_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages with shard and offset."""
    return msg.message_offsets(table(spark, data_dir, "claim_messages"), 3).select(
        "key", "value", "produced_at", "partition", "offset")


def run_next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset per shard."""
    return msg.next_offsets(spark, table(spark, data_dir, "claim_messages"), 3)


def run_message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims encoded as messages and decoded again."""
    encoded = run_encode_claim_messages(spark, data_dir)
    _, fields = msg.decode_payload(F.col("value"))
    return encoded.select(*[c.alias(n) for n, c in fields.items()])


ROUND_TRIP_SQL = """
SELECT c.claim_id, p.hospital_name AS hospital,
       CASE WHEN isnan(c.claim_amount) THEN NULL ELSE c.claim_amount END AS amount, c.diagnosis
FROM claim_records c JOIN providers p ON c.provider_id = p.provider_id
"""

_SHARD = """
  (((((((('0x' || substr(md5(key), 1, 8))::BIGINT % 3) * 4294967296
       + ('0x' || substr(md5(key), 9, 8))::BIGINT) % 3) * 4294967296
       + ('0x' || substr(md5(key), 17, 8))::BIGINT) % 3) * 4294967296
       + ('0x' || substr(md5(key), 25, 8))::BIGINT) % 3)::INTEGER"""

ROUTE_MESSAGES_BY_HOSPITAL_SQL = f"""
SELECT key, value, produced_at, {_SHARD} AS partition FROM claim_messages
"""

MESSAGE_OFFSETS_SQL = f"""
WITH r AS (SELECT key, value, produced_at, {_SHARD} AS partition FROM claim_messages
           WHERE key IS NOT NULL)
SELECT key, value, produced_at, partition,
       row_number() OVER (PARTITION BY partition ORDER BY produced_at, value, key) - 1 AS offset
FROM r
"""

NEXT_OFFSETS_SQL = f"""
WITH r AS (SELECT {_SHARD} AS partition FROM claim_messages WHERE key IS NOT NULL),
     c AS (SELECT partition, count(*) AS n FROM r GROUP BY partition)
SELECT s.p::INTEGER AS partition, coalesce(c.n, 0) AS next_offset
FROM range(3) s(p) LEFT JOIN c ON c.partition = s.p
"""

ENCODE_CLAIM_MESSAGES_SQL = """
SELECT c.claim_id, p.hospital_name AS key,
       encode(to_json({'claim_id': c.claim_id, 'hospital': p.hospital_name,
                       'amount': CASE WHEN isnan(c.claim_amount) THEN NULL ELSE c.claim_amount END,
                       'diagnosis': c.diagnosis})::VARCHAR) AS value
FROM claim_records c JOIN providers p ON c.provider_id = p.provider_id
"""
