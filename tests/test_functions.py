import hashlib
import random

from claimsmith.functions import (
    log_action, md5_mod
    )


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_log_action(spark):
    values = ["2024-01-03 01:09:15 - === Ingest run started ===",
              "2024-01-03 01:09:15 - Failed f.csv: bad row - unexpected quote",
              "2024-01-03 01:09:15 -Found f.csv", "", "    at Trace.line(x.java:1)",
              "2024-01-03 01:09:15 - Archived"]
    assert _one(spark, log_action("v"), values) == ["===", "Failed", None, None, None, "Archived"]


def test_md5_mod_matches_whole_digest(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choice("abcXYZ ßé-'") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    keys += [None, ""]
    for n in (3, 7, 1000, (1 << 31) - 1):
        got = _one(spark, md5_mod("v", n), keys)
        want = [None if k is None else int(hashlib.md5(k.encode()).hexdigest(), 16) % n for k in keys]
        assert got == want
