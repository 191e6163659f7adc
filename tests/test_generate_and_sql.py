from pyspark.sql import functions as F

from claimsmith.sources.generate import DIAGNOSES, generate_claims, generate_dirty_claims
from claimsmith.sources.sql import rebuild_from_sql, sql_over_views


def test_generated_claims_are_deterministic_and_in_range(spark):
    a = generate_claims(spark, 2000, seed=7, partitions=3)
    b = generate_claims(spark, 2000, seed=7, partitions=11)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("patient_id"), F.max("patient_id"), F.min("claim_amount"),
                  F.max("claim_amount"), F.countDistinct("diagnosis"), F.countDistinct("status"),
                  F.count("*")).collect()[0]
    assert 1000 <= stats[0] and stats[1] <= 9998
    assert 50.0 <= stats[2] and stats[3] <= 10000.0
    assert stats[4] == len(DIAGNOSES) and stats[5] == 3 and stats[6] == 2000


def test_dirty_claims_miss_about_a_fifth(spark):
    df = generate_dirty_claims(spark, 20000, 0.2, seed=1)
    share = df.filter(F.col("claim_amount").isNull()).count() / 20000
    assert 0.18 < share < 0.22


def test_sql_over_views_and_rebuild(spark, claims, tmp_dir):
    q = "SELECT diagnosis, sum(claim_amount) AS total FROM c GROUP BY diagnosis"
    got = dict(map(tuple, sql_over_views(spark, q, c=claims).collect()))
    assert got["Flu"] == 275.0
    path = tmp_dir + "/t"
    assert rebuild_from_sql(spark, q, path, c=claims).count() == 4
    assert rebuild_from_sql(spark, q, path, c=claims.filter("diagnosis = 'Flu'")).count() == 1
