import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import CHECKPOINT_DIR, build_session
from tests.support import CODES, write_extracts


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a daylight-saving time zone to catch time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyhouse tests",
        "local[*]",
        {
            CHECKPOINT_DIR: str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def extracts(tmp_path):
    """Return a factory that writes the given tables and default reference codes as extracts."""
    return lambda **tables: write_extracts(
        tmp_path / "source", **{"ref_codes": CODES, **tables}
    )
