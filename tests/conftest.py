import pytest

from tests.helpers import generated, write_tables
from tests.odd_rows import with_edge_case_rows
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture(scope="session")
def finely_cut(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the smallest generated dataset with edge-case rows added to every table."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **with_edge_case_rows(generated("sf0.001"))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
