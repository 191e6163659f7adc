"""Streams equal the batch answer, also when the input arrives in several
files and the query is stopped and restarted in between."""

import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from claimsmith.streaming import claims as st
from claimsmith.streaming import runner


def _drop(folder, name, frame):
    frame.to_parquet(os.path.join(folder, name), index=False)


def test_restart_neither_loses_nor_repeats(spark, small_dir, tmp_dir):
    feed = pd.read_parquet(os.path.join(small_dir, "claim_feed.parquet"))
    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    half = len(feed) // 2
    _drop(inbox, "part1.parquet", feed.iloc[:half])
    schema = spark.read.parquet(os.path.join(small_dir, "claim_feed.parquet")).schema
    ck_hv, out_hv = os.path.join(tmp_dir, "ck-hv"), os.path.join(tmp_dir, "hv")
    ck_dt, out_dt = os.path.join(tmp_dir, "ck-dt"), os.path.join(tmp_dir, "dt")

    def run():
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        runner.run_to_end(runner.append_to_parquet(st.high_value_lines(lines), out_hv, ck_hv))
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        runner.run_to_end(runner.complete_to_parquet(st.diagnosis_totals(lines), out_dt, ck_dt))

    run()
    _drop(inbox, "part2.parquet", feed.iloc[half:])
    run()
    run()
    whole = spark.read.parquet(os.path.join(small_dir, "claim_feed.parquet"))
    batch_hv = st.high_value_lines(whole).drop("ingested_at")
    stream_hv = spark.read.parquet(out_hv).drop("ingested_at")
    assert stream_hv.count() == batch_hv.count()
    assert stream_hv.exceptAll(batch_hv).count() == 0
    batch_dt = st.diagnosis_totals(whole)
    stream_dt = spark.read.parquet(out_dt)
    assert sorted(map(tuple, stream_dt.collect())) == sorted(map(tuple, batch_dt.collect()))


def test_log_action_counts_stream(spark, small_dir, tmp_dir):
    inbox = os.path.join(tmp_dir, "logs")
    os.makedirs(inbox)
    shutil.copy(os.path.join(small_dir, "ingest_log.parquet"), os.path.join(inbox, "a.parquet"))
    schema = spark.read.parquet(inbox).schema
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    for _ in range(2):
        lines = spark.readStream.schema(schema).parquet(inbox)
        runner.run_to_end(runner.complete_to_parquet(st.action_counts(lines), out, ck))
    got = dict(map(tuple, spark.read.parquet(out).collect()))
    want = dict(map(tuple, st.action_counts(spark.read.parquet(inbox)).collect()))
    assert got == want
    assert sum(got.values()) == spark.read.parquet(inbox).count()


def test_messages_stream_quarantines_bad_payloads(spark, small_dir, tmp_dir):
    inbox = os.path.join(tmp_dir, "msgs")
    os.makedirs(inbox)
    shutil.copy(os.path.join(small_dir, "claim_messages.parquet"), os.path.join(inbox, "a.parquet"))
    schema = spark.read.parquet(inbox).schema
    events, quarantine, ck = (os.path.join(tmp_dir, n) for n in ("events", "quarantine", "ck"))
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(inbox)
        runner.run_to_end(st.messages_to_claim_events(spark, stream, events, quarantine, ck))
    total = spark.read.parquet(inbox).count()
    n_events = spark.read.parquet(events).count()
    n_bad = spark.read.parquet(quarantine).count()
    assert n_events + n_bad == total
    assert spark.read.parquet(quarantine).filter(F.col("value").isNull()).count() == 0


def test_text_stream_reads_finished_files(spark, tmp_dir):
    from claimsmith.streaming.sources import text_stream

    inbox = os.path.join(tmp_dir, "logs")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.log"), "w") as fh:
        fh.write("2024-01-01 00:00:00 - Found file a.csv\n2024-01-01 00:00:01 - Moved a.csv\n\n")
    out, ck = os.path.join(tmp_dir, "counts"), os.path.join(tmp_dir, "ck")
    runner.run_to_end(runner.complete_to_parquet(st.action_counts(text_stream(spark, inbox)), out, ck))
    assert dict(map(tuple, spark.read.parquet(out).collect())) == {"Found": 1, "Moved": 1, None: 1}


def test_replayed_batch_is_not_written_twice(spark, small_dir, tmp_dir):
    inbox = os.path.join(tmp_dir, "msgs")
    os.makedirs(inbox)
    shutil.copy(os.path.join(small_dir, "claim_messages.parquet"), os.path.join(inbox, "a.parquet"))
    schema = spark.read.parquet(inbox).schema
    events, quarantine, ck = (os.path.join(tmp_dir, n) for n in ("events", "quarantine", "ck"))
    stream = spark.readStream.schema(schema).parquet(inbox)
    runner.run_to_end(st.messages_to_claim_events(spark, stream, events, quarantine, ck))
    first = spark.read.parquet(events).count()
    # Simulate a crash after the batch was written but before it was committed.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    stream = spark.readStream.schema(schema).parquet(inbox)
    runner.run_to_end(st.messages_to_claim_events(spark, stream, events, quarantine, ck))
    assert spark.read.parquet(events).count() == first
    assert str(last) in os.listdir(commits)


def test_file_sink_replay_is_not_duplicated(spark, small_dir, tmp_dir):
    inbox = os.path.join(tmp_dir, "lines")
    os.makedirs(inbox)
    shutil.copy(os.path.join(small_dir, "claim_feed.parquet"), os.path.join(inbox, "a.parquet"))
    schema = spark.read.parquet(inbox).schema
    out, ck = os.path.join(tmp_dir, "hv"), os.path.join(tmp_dir, "ck")
    lines = spark.readStream.schema(schema).parquet(inbox)
    runner.run_to_end(runner.append_to_parquet(st.high_value_lines(lines), out, ck))
    first = spark.read.parquet(out).count()
    # Simulate a crash after the sink wrote the batch but before the commit.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    lines = spark.readStream.schema(schema).parquet(inbox)
    runner.run_to_end(runner.append_to_parquet(st.high_value_lines(lines), out, ck))
    assert spark.read.parquet(out).count() == first > 0


def test_high_value_lines_take_only_plain_numbers(spark):
    made_up = [" 501 ", "\t+5e3\n", ".6e4", "1e999", "500", "NaN", "inf", "700d", "$900", "1,200.00", "", None]
    rows = spark.createDataFrame([("f", i, "c", "d", text) for i, text in enumerate(made_up)],
                                 "source_file string, line_no int, claim_id string, diagnosis string, claim_amount string")
    found = st.high_value_lines(rows)
    assert {r.line_no: r.claim_amount for r in found.collect()} == {0: 501, 1: 5000, 2: 6000, 3: float("inf")}
    assert "Filter (try_cast(claim_amount" in found._jdf.queryExecution().analyzed().toString()  # before any pattern
