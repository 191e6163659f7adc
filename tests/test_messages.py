import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from claimsmith.operators import messages as msg
from claimsmith.operators.sequence import number_within_groups
from tests.conftest import rows

MSG = "key string, value binary, produced_at timestamp_ntz"


def test_round_trip_keeps_awkward_text(spark):
    # Made-up claims whose text needs escaping in JSON.
    claims = spark.createDataFrame([
        ("C1", 1, 'Flu "A"', 10.5), ("C2", 1, "back\\slash", None), ("C3", 2, None, float("nan")),
        ("C4", 3, "Łódź ß ✓", -1.25), ("C5", 9, "no provider", 1.0)],
        "claim_id string, provider_id bigint, diagnosis string, claim_amount double")
    providers = spark.createDataFrame([(1, "St. Ann's \"Main\""), (2, None), (3, "Zürich")],
                                      "provider_id bigint, hospital_name string")
    encoded = msg.encode_claim_messages(claims, providers)
    payloads = {r.claim_id: json.loads(bytes(r.value).decode()) for r in encoded.collect()}
    assert set(payloads) == {"C1", "C2", "C3", "C4"}
    assert payloads["C3"] == {"claim_id": "C3", "hospital": None, "amount": None, "diagnosis": None}
    _, fields = msg.decode_payload(F.col("value"))
    back = {r[0]: tuple(r[1:]) for r in encoded.select(*[c.alias(n) for n, c in fields.items()]).collect()}
    assert back["C1"] == ("St. Ann's \"Main\"", 10.5, 'Flu "A"')
    assert back["C2"] == ("St. Ann's \"Main\"", None, "back\\slash")
    assert back["C4"] == ("Zürich", -1.25, "Łódź ß ✓")


def test_decode_flags_bad_payloads(spark):
    t = dt.datetime(2025, 1, 1)
    # Made-up payloads: good, truncated, not JSON, not an object, invalid UTF-8,
    # wrong field types, escapes and an extra field.
    payloads = [b'{"claim_id": "C1", "hospital": "H", "amount": 5, "diagnosis": "Flu"}',
                b'{"claim_id": "C2", "hosp', b"not json", b"[1, 2]", b"\xff\xfe{}",
                b'{"claim_id": 7, "amount": "12.5", "diagnosis": null, "extra": 1}',
                b'{"claim_id": "C\\u0033", "amount": 1e2}', b"{}"]
    df = spark.createDataFrame([("k", p, t) for p in payloads], MSG)
    got = [tuple(r)[2:] for r in msg.decode_claim_messages(df).collect()]
    assert got == [("C1", "H", 5.0, "Flu", True), (None, None, None, None, False),
                   (None, None, None, None, False), (None, None, None, None, False),
                   (None, None, None, None, False), (None, None, None, None, True),
                   ("C3", None, 100.0, None, True), (None, None, None, None, True)]


def test_offsets_are_gap_free_in_arrival_order(spark):
    base = dt.datetime(2025, 1, 1)
    keys = ["Alpha", "Beta", "Gamma", "Delta", None]
    data = [(keys[i % 5], f"v{i % 7}".encode(), base + dt.timedelta(seconds=i % 11)) for i in range(200)]
    df = spark.createDataFrame(data, MSG)
    got = rows(msg.message_offsets(df, 3), "key", "value", "produced_at", "partition", "offset")
    shard = {k: int(hashlib.md5(k.encode()).hexdigest(), 16) % 3 for k in keys if k}
    expected = []
    for p in range(3):
        mine = sorted([r for r in data if r[0] and shard[r[0]] == p], key=lambda r: (r[2], r[1]))
        expected += [(k, v, t, p, i) for i, (k, v, t) in enumerate(mine)]
    norm = lambda rs: sorted(((k, bytes(v), t, p) for k, v, t, p, _ in rs), key=repr)
    assert norm(got) == norm(expected)
    by_shard = {}
    for k, v, t, p, o in got:
        by_shard.setdefault(p, []).append((o, t, bytes(v)))
    for p, items in by_shard.items():
        items.sort()
        assert [o for o, _, _ in items] == list(range(len(items)))
        assert [(t, v) for _, t, v in items] == sorted((t, v) for _, t, v in items)


def test_numbering_does_not_depend_on_task_count(spark):
    df = spark.range(0, 500).select((F.col("id") % 4).alias("g"), (F.col("id") * 7 % 500).alias("o"))
    a = sorted(rows(number_within_groups(df, ["g"], ["o"], partitions=3)))
    b = sorted(rows(number_within_groups(df, ["g"], ["o"], partitions=17)))
    assert a == b
    for g in range(4):
        mine = sorted(o for gg, o, _ in a if gg == g)
        assert sorted(n for gg, _, n in a if gg == g) == list(range(len(mine)))


def test_next_offsets_cover_empty_shards(spark):
    df = spark.createDataFrame([("Alpha", b"x", dt.datetime(2025, 1, 1))] * 3 + [(None, b"y", dt.datetime(2025, 1, 1))], MSG)
    p = int(hashlib.md5(b"Alpha").hexdigest(), 16) % 3
    got = dict(rows(msg.next_offsets(spark, df, 3)))
    assert got == {i: (3 if i == p else 0) for i in range(3)}


def test_whole_payload_must_be_one_object(spark):
    # Payloads made up for the test.
    payloads = ['{"claim_id":"x"}', ' {"claim_id":"x"} ', '{"claim_id":"w","claim_id":"x"}', '{"claim_id":"x"} trailing',
                '{"claim_id":"x"} {"claim_id":"y"}', '{"claim_id":"x"},{"claim_id":"y"}', '{"claim_id":"x"}] x',
                '{"claim_id":"x"},"end":1} x', '["x"]', ""]
    rows = spark.createDataFrame([(str(i), bytearray(p.encode()), None) for i, p in enumerate(payloads)],
                                 "key string, value binary, produced_at timestamp")
    found = {int(r.key): (r.valid, r.claim_id) for r in msg.decode_claim_messages(rows).collect()}
    assert found == {i: (i < 3, "x" if i < 3 else None) for i in range(len(payloads))}
