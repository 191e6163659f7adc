"""Monitoring on a few made-up rows with answers written by hand."""

import datetime as dt

from claimsmith.operators import monitoring


def test_feed_quality_by_hospital_and_month(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, "1", "5", "2025-01-02"), ("a.csv", 1, "1", "5", "2025-01-02"), ("a.csv", 1, " ", "x", ""),
         ("a.csv", 1, "2", "x", ""), ("b.csv", 1, "3", ".5e1", ""), ("b.csv", 1, "3", None, None),
         ("c.csv", 1, "4", "-1", None), ("c.csv", 2, "5", "7", "02/30/2025"), ("d.txt", 1, None, None, None)],
        "source_file string, provider_id long, claim_id string, claim_amount string, date_submitted string")
    arrived = lambda name, month, day: (name, 9, dt.datetime(2025, month, day))
    files = spark.createDataFrame([arrived("a.csv", 1, 1), arrived("b.csv", 1, 31), arrived("c.csv", 2, 1), arrived("d.txt", 1, 1)],
                                  "file_name string, provider_id long, arrived_at timestamp_ntz")
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert sorted(map(tuple, monitoring.hospital_feed_quality(lines, files).collect())) == [
        (1, january, 6, 4, 4 / 6, 1, 2, 1), (1, february, 1, 0, 0.0, 0, 0, 0), (2, february, 1, 1, 1.0, 0, 0, 1)]
    assert monitoring.hospital_feed_quality(lines.limit(0), files).count() == 0
