"""Compare a Spark result with the same answer stated in SQL and run by DuckDB."""

import math

import duckdb
import pandas as pd

TABLES = ["claim_feed", "landing_files", "claim_records", "patients", "providers",
          "ingest_log", "claim_messages"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def normalised(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    out = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, out


def assert_matches(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols
    got = normalised(df.collect())
    exp = normalised(expected)
    assert len(got) == len(exp)
    assert got == exp
