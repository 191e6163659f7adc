"""Claim events as broker messages: JSON bytes keyed by hospital, stable
shards, consumer offsets.

Messages are ordinary columns (``key`` string, ``value`` binary), the same
layout a Kafka source or sink uses, so these operators apply unchanged to a
stream read from a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.functions.hashing import md5_mod
from claimsmith.functions.money import nan_to_null
from claimsmith.operators.sequence import number_within_groups

MESSAGE_FIELDS = ["claim_id", "hospital", "amount", "diagnosis"]
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def encode_claim_messages(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """One message per claim that joins a provider: key = hospital name,
    value = UTF-8 JSON of claim_id, hospital, amount and diagnosis, with
    explicit nulls (NaN amounts are written as null)."""
    joined = claims.join(providers.select("provider_id", "hospital_name"), "provider_id", "inner")
    payload = F.struct(
        F.col("claim_id"), F.col("hospital_name").alias("hospital"),
        nan_to_null("claim_amount").alias("amount"), F.col("diagnosis"))
    return joined.select(
        "claim_id", F.col("hospital_name").alias("key"),
        F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def _string_field(v: Column, name: str) -> Column:
    field = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def _number_field(v: Column, name: str) -> Column:
    field = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field).rlike(_NUMBER_TYPES),
                  F.variant_get(v, f"$.{name}", "double"))


def decode_payload(value: Column) -> tuple[Column, dict[str, Column]]:
    """(valid, fields) for a column of JSON bytes.

    Valid means valid UTF-8 that parses as one JSON object. Text fields are
    taken only when they are JSON strings, the amount only when it is a
    JSON number; anything else gives null. Invalid payloads give null fields.
    Objects that repeat a field name are valid (the last one counts) where the
    session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    text = value.cast(T.StringType())
    # The parser stops at the end of the first value. Text after it breaks one
    # of these two frames: only a bracket fits the first, only a comma the other.
    listed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    framed = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')))
    obj = F.variant_get(listed, "$[0]", "variant")
    valid = F.coalesce(F.schema_of_variant(obj).startswith("OBJECT") & F.variant_get(listed, "$[1]", "variant").isNull()
                       & framed.isNotNull(), F.lit(False))
    obj = F.when(valid, obj)
    fields = {
        "claim_id": _string_field(obj, "claim_id"),
        "hospital": _string_field(obj, "hospital"),
        "amount": _number_field(obj, "amount"),
        "diagnosis": _string_field(obj, "diagnosis"),
    }
    return valid, fields


def decode_claim_messages(messages: DataFrame) -> DataFrame:
    """Typed fields of every message, with ``valid`` flagging bad payloads."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid, fields = decode_payload(F.col("value"))
    return messages.select("key", "produced_at", *[c.alias(n) for n, c in fields.items()],
                           valid.alias("valid"))


def route_messages(messages: DataFrame, n: int = 3, key: str = "key") -> DataFrame:
    """Add ``partition``: the key's whole MD5 digest modulo ``n`` (null key, null)."""
    return messages.withColumn("partition", md5_mod(key, n))


def message_offsets(messages: DataFrame, n: int = 3) -> DataFrame:
    """Number each shard's messages from 0 in arrival order (time, then
    bytes, then key for messages alike in both).

    Messages without a key have no shard and are left out.
    """
    routed = route_messages(messages, n).filter(F.col("partition").isNotNull())
    return number_within_groups(routed, ["partition"], ["produced_at", "value", "key"], "offset")


def next_offsets(spark: SparkSession, messages: DataFrame, n: int = 3) -> DataFrame:
    """Next offset a consumer would read per shard: the shard's message count."""
    counts = (route_messages(messages, n).filter(F.col("partition").isNotNull())
              .groupBy("partition").agg(F.count(F.lit(1)).alias("next_offset")))
    shards = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return (shards.join(F.broadcast(counts), "partition", "left")
            .select("partition", F.coalesce("next_offset", F.lit(0)).alias("next_offset")))
