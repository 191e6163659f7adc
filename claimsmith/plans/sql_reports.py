"""Sets of titled SQL reports that read given tables and one another."""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import table
from claimsmith.functions.money import nan_to_null
from claimsmith.session import scratch_path

#: Where claims above 500 come from, and two reports that can't be made.
CITY_REPORTS = {
    "busy_cities": "SELECT city FROM by_city WHERE claim_count > (SELECT AVG(claim_count) FROM by_city)",
    "by_city": "SELECT p.city, COUNT(*) AS claim_count FROM high_value h JOIN patients p ON h.patient_id = p.patient_id GROUP BY p.city",
    "high_value": "SELECT * FROM claims WHERE claim_amount > 500",
    "broken": "SELECT no_such_column FROM claims",
    "after_broken": "SELECT * FROM broken",
}


def run_reports(spark: SparkSession, reports: dict[str, str], out: str, **frames: DataFrame) -> DataFrame:
    """Run every report and keep its rows as a table ``<out>/<title>``.

    Returns title, outcome, row_count and column_names. A report that reads
    another one runs after it, in whatever order they are given: Spark names the
    table it misses. One that can't be run has ``failed``; one that needs a
    failed or skipped report is ``skipped``; all others are ``done``. Reports that need each
    other have failed. ``frames`` and reports are temporary views while this runs.
    """
    titles = {title.lower(): title for title in reports}
    outcomes: dict[str, tuple] = {}

    def run(title: str, waiting: tuple[str, ...]) -> None:
        path = f"{out.rstrip('/')}/{title}"
        while True:
            try:
                spark.sql(reports[title]).write.mode("overwrite").parquet(path)
                rows = spark.read.parquet(path)
                rows.createOrReplaceTempView(title)
                outcomes[title] = (title, "done", rows.count(), rows.columns)
                return
            except AnalysisException as error:
                missing = (error.getMessageParameters() or {}).get("relationName", "").strip("`").lower()
                needed = titles.get(missing) if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND" else None
                chain = (*waiting, title)
                if needed in chain:  # all of a circle fail, whichever came first
                    outcomes.update((t, (t, "failed", None, None)) for t in chain[chain.index(needed):])
                elif needed is None:
                    outcomes[title] = (title, "failed", None, None)
                elif needed not in outcomes:
                    run(needed, chain)
                if title in outcomes:
                    return
                if outcomes[needed][1] != "done":
                    outcomes[title] = (title, "skipped", None, None)
                    return
            except PySparkException:
                outcomes[title] = (title, "failed", None, None)
                return

    for title in reports:
        spark.catalog.dropTempView(title)
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    try:
        for title in reports:
            if title not in outcomes:
                run(title, ())
    finally:
        for name in (*reports, *frames):
            spark.catalog.dropTempView(name)
    return spark.createDataFrame([*outcomes.values()], "title string, outcome string, row_count long, column_names array<string>")


def run_sql_reports(spark: SparkSession, data_dir: str, reports: dict[str, str] | None = None, out: str | None = None) -> DataFrame:
    """Run SQL reports over ``claims`` and ``patients``."""
    claims = table(spark, data_dir, "claim_records").withColumn("claim_amount", nan_to_null(F.col("claim_amount")))
    return run_reports(spark, reports or CITY_REPORTS, out or scratch_path(spark, "reports"),
                       claims=claims, patients=table(spark, data_dir, "patients"))
