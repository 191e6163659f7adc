"""Consumer runs that resume, and SQL reports that need one another."""

import datetime as dt
import os

import pytest

from claimsmith.operators import messages as msg
from claimsmith.plans import consumer, sql_reports
from claimsmith.sources import files


def test_ledger_goes_on_without_gaps(spark, small_dir, tmp_dir):
    found = consumer.run_resume_message_consumer(spark, small_dir, tmp_dir).collect()
    log = spark.read.parquet(os.path.join(small_dir, "claim_messages.parquet"))
    for shard in range(3):
        own = sorted((r for r in found if r.partition == shard), key=lambda r: r.run_month)
        assert own[0].from_offset == 0 and all(a.next_offset == b.from_offset for a, b in zip(own, own[1:]))
        assert own[-1].next_offset == {r.partition: r.next_offset for r in msg.next_offsets(spark, log).collect()}[shard]
    columns = ["key", "value", "produced_at", "partition", "offset"]
    whole, read = msg.message_offsets(log).select(*columns), spark.read.parquet(f"{tmp_dir}/messages").select(*columns)
    assert whole.select("partition", "offset", "value").exceptAll(read.select("partition", "offset", "value")).count() == 0
    assert read.count() == whole.count()


def test_stopped_run_is_done_anew(spark, tmp_dir, monkeypatch):
    # Made-up messages; the second run stops after it stored them, before it is committed.
    rows = lambda *amounts: spark.createDataFrame([("A", b'{"amount": %d}' % a, dt.datetime(2025, 1, 1)) for a in amounts],
                                                  "key string, value binary, produced_at timestamp_ntz")
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    consumer.consume(spark, rows(1, 2), tmp_dir, january)
    with monkeypatch.context() as stop:
        stop.setattr(consumer, "decode_payload", lambda value: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            consumer.consume(spark, rows(3), tmp_dir, february)
    for _ in range(2):
        consumer.consume(spark, rows(3), tmp_dir, february)
    own = [tuple(r) for r in consumer.ledger(spark, tmp_dir).where("next_offset > 0").orderBy("run").collect()]
    assert [r[2:] for r in own] == [(0, 2, 3.0), (2, 3, 3.0)] and files.exists(spark, f"{tmp_dir}/ledger/run=2025-02-01")


def test_reports_run_in_the_order_they_need(spark, claims, patients, tmp_dir):
    reports = sql_reports.CITY_REPORTS | {"a_loop": "SELECT * FROM b_loop", "b_loop": "SELECT * FROM A_LOOP", "after_loop": "SELECT * FROM a_loop",
                                          "at_run_time": "SELECT raise_error('x') AS e FROM claims"}
    for given in (reports, dict(reversed(reports.items()))):
        found = {r.title: (r.outcome, r.row_count, r.column_names) for r in
                 sql_reports.run_reports(spark, given, tmp_dir, claims=claims, patients=patients).collect()}
        assert found["high_value"] == ("done", 1, claims.columns) and found["by_city"] == ("done", 1, ["city", "claim_count"])
        assert found["busy_cities"] == ("done", 0, ["city"])
        assert {t: found[t][0] for t in ("broken", "after_broken", "at_run_time", "after_loop")} == {
            "broken": "failed", "after_broken": "skipped", "at_run_time": "failed", "after_loop": "skipped"}
        assert found["a_loop"][0] == found["b_loop"][0] == "failed"
    assert spark.read.parquet(f"{tmp_dir}/by_city").first().city == "Denver"
