import os
from pathlib import Path

import pytest

from tests import sample_extracts
from tidestar.session import build_session, create_small_dataframe
from tidestar.tables import Layer

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, as results must be time zone independent."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-Duser.timezone=UTC -Dderby.stream.error.file={temp_dir / 'derby.log'} "
        "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.extraJavaOptions": java_options,
            "spark.driver.memory": "4g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract_folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return paths to the supplied extracts, a small edge-case dataset and an empty dataset."""
    return {
        "supplied": str(data_root / "sf0.01"),
        "odd": sample_extracts.write(tmp_path_factory.mktemp("odd"), size=120),
        "empty": sample_extracts.write(tmp_path_factory.mktemp("empty"), size=0),
    }


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto broadcast joins and partition coalescing to simulate plans for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
