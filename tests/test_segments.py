import random

from pyspark.sql import functions as F

from claimsmith.operators.logs import ingest_runs
from claimsmith.operators.segments import segment_start


def test_segment_start_matches_brute_force_across_buckets(spark):
    rng = random.Random(3)
    data, lid = [], 0
    for f in ["x.log", "y.log", "z.log"]:
        for _ in range(rng.randint(20, 60)):
            lid += rng.randint(1, 4)
            data.append((f, lid, rng.random() < 0.15))
    df = spark.createDataFrame(data, "f string, id bigint, s boolean")
    for width in (3, 10, 1000):
        got = {(r.f, r.id): r.seg for r in segment_start(df, "f", "id", F.col("s"), "seg", width).collect()}
        last = {}
        for f, i, s in sorted(data, key=lambda r: (r[0], r[1])):
            if s:
                last[f] = i
            assert got[(f, i)] == last.get(f)


def test_ingest_runs(spark):
    # Made-up log lines of two runs, one without an end line, with noise.
    lines = [
        "2024-01-01 00:00:00 - Found file early.csv",
        "2024-01-01 00:00:01 - === Ingest run started ===",
        "2024-01-01 00:00:02 - Found file a.csv",
        "2024-01-01 00:00:03 - Archived a.csv after processing",
        "2024-01-01 00:00:04 - Found file b.csv",
        "2024-01-01 00:00:05 - Failed b.csv: bad row - unexpected quote",
        "    at Parser.line(Parser.java:10)",
        "2024-01-01 00:00:06 -Found file c.csv",
        "",
        "2024-01-01 00:00:07 - === Ingest run finished ===",
        "2024-01-02 00:00:00 - === Ingest run started ===",
        "2024-01-02 00:00:01 - Landing folder empty, nothing to do.",
    ]
    df = spark.createDataFrame([(i, "h/ingest.log", v) for i, v in enumerate(lines)],
                               "line_id bigint, log_file string, value string")
    got = sorted(tuple(r) for r in ingest_runs(df, bucket_width=4).collect())
    assert [g[1:] for g in got] == [
        (1, __import__("datetime").datetime(2024, 1, 1, 0, 0, 1), True, 2, 1, 1, False),
        (10, __import__("datetime").datetime(2024, 1, 2, 0, 0, 0), False, 0, 0, 0, True)]
