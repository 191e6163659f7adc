import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("claimsmith-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (session.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


CLAIMS_SCHEMA = ("claim_id string, patient_id bigint, provider_id bigint, diagnosis string, "
                 "claim_amount double, status string, date_submitted date")

#: The five sample claims used throughout the goldens.
SAMPLE_CLAIMS = [
    ("C001", 101, 1, "Flu", 150.0, "Approved", None),
    ("C002", 101, 2, "X-Ray", 250.0, "Pending", None),
    ("C003", 102, 1, "Surgery", 5500.0, "Approved", None),
    ("C004", 103, 2, "Checkup", 85.0, "Denied", None),
    ("C005", 104, 1, "Flu", 125.0, "Approved", None),
]

SAMPLE_PATIENTS = [
    (101, "Ann Lee", 34, "Boston"),
    (102, "Bo Chen", 61, "Denver"),
    (103, "Cy Diaz", 17, "Austin"),
    (104, "Di Egan", 72, "Salem"),
]


@pytest.fixture
def claims(spark):
    return spark.createDataFrame(SAMPLE_CLAIMS, CLAIMS_SCHEMA)


@pytest.fixture
def patients(spark):
    return spark.createDataFrame(SAMPLE_PATIENTS, "patient_id bigint, name string, age int, city string")


def rows(df, *cols):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
