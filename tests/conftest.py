import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import brute


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def world(spark, tables_dir):
    """The tables of a folder as plain rows, and what plain Python makes of the feed."""
    read = lambda t: [r.asDict() for r in spark.read.parquet(f"{tables_dir}/{t}.parquet").collect()]
    tables = {t: read(t) for t in ("landed_files", "feed_lines", "clean_rows", "daily_totals")}
    tables["files"] = [f for f in tables["landed_files"] if brute.CANDIDATE.fullmatch(f["path"])]
    tables["clean"], tables["daily"], tables["validation"] = brute.process(tables["landed_files"], tables["feed_lines"])
    return tables
