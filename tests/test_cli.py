import os

from claimsmith.__main__ import main
from claimsmith.plans import reports


def test_report_command_writes_the_report(spark, small_dir, tmp_dir):
    out = os.path.join(tmp_dir, "payout")
    main(["report", "payout_and_fees", "--catalog", small_dir, "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    expected = sorted(map(tuple, reports.run_payout_and_fees(spark, small_dir).collect()), key=repr)
    assert written == expected and written
