"""Logs that grow, pause in the middle of a line and are rotated while watched."""

import os
import random

import pytest

from claimsmith.streaming import logs, runner


def _append(folder, name, text):
    with open(os.path.join(folder, name), "ab") as fh:
        fh.write(text)


@pytest.fixture
def watched(spark, tmp_dir):
    """(folder, run): ``run`` watches until everything there is read and returns the failures."""
    folder, out, checkpoint = (os.path.join(tmp_dir, name) for name in ("logs [1] #2", "out", "checkpoint"))
    os.makedirs(os.path.join(folder, "host"))

    def run():
        runner.run_to_end(logs.watch_failed_files(logs.growing_logs(spark, folder), out, checkpoint))
        return sorted(map(tuple, logs.failed_files(spark, out).collect()), key=str)

    return folder, run


def test_appended_unfinished_and_rotated(watched):
    folder, run = watched
    # Made-up log lines.
    _append(folder, "a.log", b"2026-01-01 10:00:00 - Found file x.csv\n\n2026-01-01 10:00:01 - Failed x.csv: no header: 3\n2026 - Fail")
    first = [("a.log", 3, "x.csv", "no header: 3")]
    assert run() == first == run()
    _append(folder, "a.log", b"ed y.csv\n2026 - failed z\n")
    more = first + [("a.log", 4, "y.csv", None)]
    assert run() == more
    os.rename(os.path.join(folder, "a.log"), os.path.join(folder, "a.log.1"))
    _append(folder, "a.log", b"2027 - Failed y.csv\n")
    _append(folder, "host/b.log", b"no line feed yet - Failed b")
    assert run() == sorted(more + [("a.log", 1, "y.csv", None)], key=str) == run()
    _append(folder, "host/b.log", b"\n")
    assert ("host/b.log", 1, "b", None) in run()


def test_any_split_gives_the_same_lines(tmp_dir, monkeypatch):
    pick = random.Random(3)
    text = b"first\n" + b"".join(bytes(pick.choices(b"ab\n", k=pick.randint(0, 12))) for _ in range(60))
    _append(tmp_dir, "c.log", text)
    for stretch, chunk in ((1, 1), (7, 3), (50, 1000)):
        monkeypatch.setattr(logs, "STRETCH", stretch)
        monkeypatch.setattr(logs, "CHUNK", chunk)
        reader, cut = logs._LogReader(tmp_dir, ".*"), pick.randint(1, len(text))
        end = reader.latestOffset()
        middle = {key: cut for key in end}
        parts = reader.partitions({}, middle) + reader.partitions(middle, end)
        assert [row[4] for part in parts for row in reader.read(part)] == text.decode().split("\n")[:-1]


def test_removed_log_is_an_error(tmp_dir):
    _append(tmp_dir, "d.log", b"x\n")
    reader = logs._LogReader(tmp_dir, ".*")
    part, = reader.partitions({}, reader.latestOffset())
    os.rename(os.path.join(tmp_dir, "d.log"), os.path.join(tmp_dir, "other"))
    with pytest.raises(FileNotFoundError):
        list(reader.read(part))
