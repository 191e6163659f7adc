import os

import pytest
from claimsmith.plans import loads
from tests.conftest import rows

LINES = "claim_id string, source_file string, line_no int, arrived_at timestamp, v string"


def test_load_feed_is_idempotent(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "claims")
    first = sorted(rows(loads.run_load_feed_into_claims(spark, small_dir, path)), key=repr)
    second = sorted(rows(loads.run_load_feed_into_claims(spark, small_dir, path)), key=repr)
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_etl_equals_elt(spark, small_dir, tmp_dir):
    etl = loads.run_etl_clean_load(spark, small_dir, os.path.join(tmp_dir, "etl"))
    elt = loads.run_elt_clean_load(spark, small_dir, os.path.join(tmp_dir, "raw"),
                                   os.path.join(tmp_dir, "elt"))
    assert etl.columns == elt.columns
    assert etl.exceptAll(elt).count() == 0 and elt.exceptAll(etl).count() == 0
