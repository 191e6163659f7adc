"""Running hospital totals count every message once, in whatever order and batches it comes."""

import datetime as dt
import os

from claimsmith.streaming import claims, runner

SCHEMA = "key string, value binary, produced_at timestamp_ntz"


def test_copies_count_once_across_batches_and_restarts(spark, tmp_dir):
    day = dt.datetime(2025, 3, 1, 23, 59)
    # Made-up messages: a copy, the same payload at another time and under another key, bad payloads, a null hospital.
    one = ("A", b'{"claim_id": "1", "hospital": "A", "amount": 0.1}', day)
    two = ("A", b'{"claim_id": "1", "hospital": "A", "amount": 0.2}', day)
    batches = [[one, one, two, (None, b"{", day), (None, b"{", day)],
               [one, (one[0], one[1], day + dt.timedelta(minutes=1)), ("B", one[1], day), (None, b'{"claim_id": "9"}', day)],
               [two, (None, b'{"claim_id": "9"}', day), ("A", b'{"hospital": "A", "amount": 1e21}', day - dt.timedelta(days=400))]]
    inbox, out, checkpoint = (os.path.join(tmp_dir, name) for name in ("in", "out", "checkpoint"))
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(SCHEMA).parquet(inbox)
        runner.run_to_end(runner.complete_to_parquet(claims.daily_hospital_totals(stream), out, checkpoint))
    found = {(r.hospital, str(r.day)): (r.claim_count, r.total_amount) for r in spark.read.parquet(out).collect()}
    assert found == {("A", "2025-03-01"): (3, 0.4), ("A", "2025-03-02"): (1, 0.1), (None, "2025-03-01"): (1, None),
                     ("A", "2024-01-26"): (1, 1e21)}
