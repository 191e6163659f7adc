"""The physical plans do what the operators promise: partitions are pruned,
top-k avoids a full sort, filters reach the scan and Python runs only for the
user-function operator."""

import os

from claimsmith.catalog import table
from claimsmith.plans import feeds, reports, storage


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_count_reads_one_folder(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "by-status")
    storage.run_partition_claims_by_status(spark, small_dir, path)
    df = storage.count_status_partition(spark, path, "Approved")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(status" in plan and "Approved" in plan
    want = table(spark, small_dir, "claim_records").filter("status = 'Approved'").count()
    assert df.collect()[0][0] == want


def test_top_claims_is_top_k(spark, small_dir):
    plan = _plan(reports.run_top_claims(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(reports.run_filter_status_diagnosis(spark, small_dir))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(status,Approved)" in pushed and "In(diagnosis" in pushed
    assert "ReadSchema: struct<claim_id:string,diagnosis:string,claim_amount:double,status:string>" in plan


def test_only_udf_fee_runs_python(spark, small_dir):
    assert "ArrowEvalPython" in _plan(feeds.run_udf_fee(spark, small_dir))
    for job in (reports.run_payout_and_fees, reports.run_fee_rounded, feeds.run_normalize_claims,
                feeds.run_title_case_name):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan, job.__name__


def test_udf_fee_equals_builtin_fee(spark, small_dir):
    assert feeds.fee_udf_equals_builtin(spark, small_dir)
