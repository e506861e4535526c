import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from heedwise.queries.folder import DataFolder
from heedwise.session import build_session
from heedwise.sinks.output import Output
from heedwise.workspace import spill

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        # Tests run many small plans, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def clean(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return the clean table built from the sample data."""
    return spill(DataFolder(spark, str(data_dir)).clean)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def not_installed(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Keep the working directory off the workers' ``sys.path`` to simulate executors without the package installed."""
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
