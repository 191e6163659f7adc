"""Properties: results do not depend on how the input is partitioned, and
title case follows its rule for arbitrary text."""

import regex
from hypothesis import strategies as st

from claimsmith.catalog import table
from claimsmith.operators.segments import segment_start


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_log_segments_do_not_depend_on_partitioning(spark, small_dir):
    from pyspark.sql import functions as F

    log = table(spark, small_dir, "ingest_log")
    start = F.col("value").endswith("=== Ingest run started ===")
    a = segment_start(log.repartition(1), "log_file", "line_id", start, "s", 50)
    b = segment_start(log.repartition(9), "log_file", "line_id", start, "s", 7)
    assert _rows(a.select("line_id", "s")) == _rows(b.select("line_id", "s"))


def _title_rule(text):
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


NAME_CHARS = st.sampled_from(list("abcxyzABCXYZ éÉñÑøØłŁ'-.0123 ") + ["Ngọc", "ẞ"])
