import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from spokeline.session import build_session
from spokeline.storage.store import Store
from tests import event_log
from tests.dirty_tables import write_dirty_copy
from tests.support import data_dir

# Generate deterministic examples, and disable timing checks so that load from the Spark JVM cannot fail them.
hypothesis_settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    max_examples=300,
    suppress_health_check=[HealthCheck.too_slow],
)
hypothesis_settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        **event_log.EVENT_LOG_CONF,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_copy(data_dir("sf0.01"), folder)
    return str(folder)
