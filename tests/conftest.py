import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from playledger.session import build_session
from playledger.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


def spy_on_writes(
    monkeypatch: pytest.MonkeyPatch, on_write: Callable[[DataFrame], None]
) -> None:
    def wrap_with_spy(write_method):
        def wrapper(writer, *args, **kwargs):
            on_write(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "save", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_with_spy(getattr(DataFrameWriter, name))
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight-saving time zone, which must not affect any result.

    Failed tasks are retried once to mimic cluster behaviour.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to files during the test, including checkpoints."""
    written_dfs = []
    spy_on_writes(monkeypatch, written_dfs.append)
    return written_dfs


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_lookups(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("playledger.operators.joins.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast joins and lowering AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )


@pytest.fixture
def as_if_bulky(monkeypatch):
    """Enable key colocation and dictionary encoding at any input size, with a tiny dictionary."""
    monkeypatch.setattr("playledger.session.BULKY_BYTES", 0)
    monkeypatch.setattr("playledger.operators.codebook.SAMPLE", 1.0)
    monkeypatch.setattr("playledger.operators.codebook.MAX_ENTRIES", 3)
