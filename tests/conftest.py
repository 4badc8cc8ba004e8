import os
from pathlib import Path

import pytest

from filinglake.session import get_session
from filinglake.sinks.tables import ensure_database
from tests.odd_rows import write_with_edge_case_rows

# Short runs are fastest with only the C1 JIT compiler enabled.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.log.level": "FATAL",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory):
    """Copy the smallest dataset, adding edge-case rows to each table."""
    return write_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def database(spark):
    return ensure_database(spark, None)
