"""Landing-folder ingestion: each file once, failing files stay, restarts
after a crash add no row twice."""

import os

import pytest
from claimsmith.sources import files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


EXPECTED = [("batch_1.csv", 2, "C1", "101", None, "150.0", "2026-04-01"),
            ("batch_1.csv", 3, "C2", "102", None, "", "2026-04-01"),
            ("batch_2.csv", 2, "C3", None, "ann", "99.5", "2026-04-02"),
            ("batch_2.csv", 3, "C3", None, "ann", "99.5", "2026-04-02")]


def test_checksums_move_with_their_file(spark, tmp_dir):
    source, target = os.path.join(tmp_dir, "from"), os.path.join(tmp_dir, "to")
    os.makedirs(source)
    for name in ("a.csv", ".a.csv.crc", "b.csv"):
        _write(source, name, name)
    files.move_all(spark, [f"{source}/a.csv", f"{source}/b.csv"], target)
    assert os.listdir(source) == [] and sorted(n for n in os.listdir(target)) == [".a.csv.crc", "a.csv", "b.csv"]
