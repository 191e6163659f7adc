"""Cells that stand for nothing, and functions applied to single values."""

import os
from claimsmith.sources import parquet


def test_empty_partition_value_survives(spark, tmp_dir):
    path = os.path.join(tmp_dir, "by-status")
    parquet.write_partitioned(spark.createDataFrame([(1, ""), (2, None), (3, "a")], "n int, status string"), path)
    assert {(r.n, r.status) for r in parquet.read_partitioned(spark, path).collect()} == {(1, ""), (2, None), (3, "a")}
    assert parquet.count_partition(spark, path, "status", "").first().row_count == 1
