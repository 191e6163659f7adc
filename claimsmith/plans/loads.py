"""Loading jobs: typed claims from landed lines, quarantine, and the two
ways of cleaning claims (transform then load, load then transform)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsmith.catalog import CLAIM_RECORDS, table
from claimsmith.functions.money import nan_to_null
from claimsmith.operators import feed
from claimsmith.session import scratch_path
from claimsmith.sources import tables

RAW_FEED_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("claim_amount", T.StringType()),
    T.StructField("date_submitted", T.StringType()),
    T.StructField("status", T.StringType()),
])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.csv_lines_with_arrival(table(spark, data_dir, "claim_feed"),
                                       table(spark, data_dir, "landing_files"))


def load_feed_into_claims(spark: SparkSession, lines: DataFrame, claims_path: str) -> DataFrame:
    """Upsert landed lines into the typed claims table at ``claims_path``.

    The first line per claim id (earliest file arrival, then file name,
    then line) wins; ids already in the table are skipped, so a rerun or a
    restart adds nothing. Returns the table after the load.
    """
    typed = feed.typed_claims(lines)
    tables.insert_or_ignore(spark, typed, claims_path, ["claim_id"], feed.FIRST_LINE_ORDER,
                            CLAIM_RECORDS)
    return tables.read(spark, claims_path, CLAIM_RECORDS)


def run_load_feed_into_claims(spark: SparkSession, data_dir: str,
                              claims_path: str | None = None) -> DataFrame:
    """Load every landed ``*.csv`` line into a typed claims table."""
    return load_feed_into_claims(spark, _lines(spark, data_dir),
                                 claims_path or scratch_path(spark, "claims"))


def run_insert_or_ignore_feed_claims(spark: SparkSession, data_dir: str,
                                     table_path: str | None = None) -> DataFrame:
    """Load landed lines, as text, into a table keyed by claim id."""
    path = table_path or scratch_path(spark, "feed-claims")
    tables.insert_or_ignore(spark, _lines(spark, data_dir), path, ["claim_id"],
                            feed.FIRST_LINE_ORDER, RAW_FEED_SCHEMA)
    return tables.read(spark, path, RAW_FEED_SCHEMA)


def quarantine(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write lines that cannot be loaded, with all cells and the first
    failed check, to the quarantine table; return the lines that pass."""
    checked = feed.with_quarantine_reason(lines)
    checked.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    return checked.filter(F.col("reason").isNull()).drop("reason")


def run_feed_quarantine(spark: SparkSession, data_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Quarantine unloadable landed lines; returns the quarantined lines."""
    path = quarantine_path or scratch_path(spark, "quarantine")
    lines = table(spark, data_dir, "claim_feed").filter(F.col("source_file").endswith(".csv"))
    quarantine(spark, lines, path)
    return spark.read.parquet(path).select("source_file", "line_no", "claim_id", "reason")


def etl_clean(raw: DataFrame) -> DataFrame:
    """Zero-fill missing (null or NaN) amounts and upper-case diagnosis.

    The diagnosis is not filled: a null stays null.
    """
    return raw.withColumns({
        "claim_amount": F.coalesce(nan_to_null("claim_amount"), F.lit(0.0)),
        "diagnosis": F.upper("diagnosis"),
    })


#: The same cleaning as :func:`etl_clean`, stated in SQL over the raw table.
ELT_CLEAN_SQL = """
SELECT claim_id, patient_id, provider_id, upper(diagnosis) AS diagnosis,
       CASE WHEN claim_amount IS NULL OR isnan(claim_amount) THEN 0.0 ELSE claim_amount END
         AS claim_amount,
       status, date_submitted
FROM raw_claims
"""


def run_etl_clean_load(spark: SparkSession, data_dir: str,
                       clean_path: str | None = None) -> DataFrame:
    """Transform the claims, then replace the clean claims table with them."""
    path = clean_path or scratch_path(spark, "clean-claims-etl")
    tables.replace(etl_clean(table(spark, data_dir, "claim_records")), path)
    return spark.read.parquet(path)


def run_elt_clean_load(spark: SparkSession, data_dir: str, raw_path: str | None = None,
                       clean_path: str | None = None) -> DataFrame:
    """Load the raw claims unchanged, then rebuild the clean table from them in SQL."""
    raw_path = raw_path or scratch_path(spark, "raw-claims")
    clean_path = clean_path or scratch_path(spark, "clean-claims-elt")
    tables.replace(table(spark, data_dir, "claim_records"), raw_path)
    spark.read.parquet(raw_path).createOrReplaceTempView("raw_claims")
    tables.replace(spark.sql(ELT_CLEAN_SQL), clean_path)
    return spark.read.parquet(clean_path)


_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
_DATE_OK = ("(date_submitted IS NULL OR (regexp_matches(date_submitted, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
            "AND try_strptime(date_submitted, '%Y-%m-%d') IS NOT NULL) OR "
            "(regexp_matches(date_submitted, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
            "AND try_strptime(date_submitted, '%m/%d/%Y') IS NOT NULL))")

FEED_QUARANTINE_SQL = f"""
SELECT source_file, line_no, claim_id,
       CASE WHEN claim_id IS NULL OR trim(claim_id, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'missing_claim_id'
            WHEN claim_amount IS NULL OR NOT regexp_matches(claim_amount, '{_NUMBER}') THEN 'bad_amount'
            WHEN NOT {_DATE_OK} THEN 'bad_date' END AS reason
FROM claim_feed
WHERE source_file LIKE '%.csv' AND reason IS NOT NULL
"""

ETL_CLEAN_LOAD_SQL = ELT_CLEAN_SQL.replace("raw_claims", "claim_records")

_FIRST = """
WITH lines AS (
  SELECT c.*, f.arrived_at FROM claim_feed c JOIN landing_files f ON c.source_file = f.file_name
  WHERE c.source_file LIKE '%.csv' AND c.claim_id IS NOT NULL
    AND trim(c.claim_id, ' ' || chr(9) || chr(10) || chr(13)) <> ''),
firsts AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY arrived_at, source_file, line_no) = 1)
"""

INSERT_OR_IGNORE_FEED_CLAIMS_SQL = _FIRST + """
SELECT claim_id, source_file, line_no, patient_id, patient_name, diagnosis, claim_amount,
       date_submitted, status
FROM firsts
"""

LOAD_FEED_INTO_CLAIMS_SQL = _FIRST + f"""
SELECT claim_id,
       CASE WHEN regexp_matches(patient_id, '^\\s*[0-9]+(\\.0)?\\s*$')
            THEN TRY_CAST(regexp_extract(patient_id, '^\\s*([0-9]+)', 1) AS BIGINT) END AS patient_id,
       provider_id,
       CASE WHEN trim(diagnosis) = '' OR lower(trim(diagnosis)) IN ('na', 'n/a', 'null', '-') THEN NULL
            ELSE upper(trim(diagnosis)) END AS diagnosis,
       CASE WHEN regexp_matches(claim_amount, '{_NUMBER}')
            THEN TRY_CAST(regexp_extract(claim_amount, '{_NUMBER}', 1) AS DOUBLE) END AS claim_amount,
       CASE lower(trim(status)) WHEN 'approved' THEN 'Approved' WHEN 'pending' THEN 'Pending'
            WHEN 'denied' THEN 'Denied' END AS status,
       CASE WHEN regexp_matches(date_submitted, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(date_submitted, '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(date_submitted, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
            THEN CAST(try_strptime(date_submitted, '%m/%d/%Y') AS DATE) END AS date_submitted
FROM firsts
"""
