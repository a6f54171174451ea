import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from curbline import tuning
from curbline.session import RECOMMENDED_SETTINGS, build_session, session_settings
from curbline.sources.tables import Table
from curbline.warehouse import Warehouse
from tests import datasets
from tests.support import get_query_plan, sample_dir


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward",
        help="what whole queries run on: awkward, empty, or a folder under TEST_DATA_DIR",
    )
    parser.addoption(
        "--task-rows",
        type=int,
        help="run whole queries with tasks of this many rows and without broadcasts",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        help="a session setting NAME=VALUE for whole queries",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Inputs are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with unusual DST transitions exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    dataset_name = request.config.getoption("data")
    builders = {"awkward": datasets.write_awkward, "empty": datasets.write_empty}
    if dataset_name not in builders:
        return str(sample_dir(dataset_name))
    folder = tmp_path_factory.mktemp(dataset_name)
    builders[dataset_name](sample_dir("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="module")
def run_query(request, spark, data_dir):
    """Yield a function that runs a query on the selected dataset and returns an Arrow table."""
    task_rows = request.config.getoption("task_rows")
    settings = dict(
        setting.split("=", 1) for setting in request.config.getoption("conf")
    )
    with session_settings(
        spark, settings | (_split_settings(task_rows) if task_rows else {})
    ):
        yield lambda query: query(spark, data_dir).toArrow()


@pytest.fixture(params=["whole", "split"])
def any_task_size(request, spark):
    """Run a test as is, then with tiny tasks and no broadcasts to simulate much larger data."""
    with session_settings(
        spark, _split_settings(40) if request.param == "split" else {}
    ):
        yield


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, _split_settings(40)):
        yield


@pytest.fixture
def plain_session(spark):
    """Run a test without the recommended SQL settings, as in a user-provided session."""
    original_settings = {name: spark.conf.get(name) for name in RECOMMENDED_SETTINGS}
    modifiable_names = list(filter(spark.conf.isModifiable, original_settings))
    for name in modifiable_names:
        spark.conf.unset(name)
    yield
    for name in modifiable_names:
        spark.conf.set(name, original_settings[name])


@pytest.fixture
def checkpoints(monkeypatch):
    """Record the query plan and resulting DataFrame of each checkpoint made during the test."""
    recorded = []
    original_checkpoint = DataFrame.checkpoint

    def recording_checkpoint(df):
        recorded.append(entry := (get_query_plan(df), original_checkpoint(df)))
        return entry[1]

    monkeypatch.setattr(DataFrame, "checkpoint", recording_checkpoint)
    return recorded


@pytest.fixture
def writes(monkeypatch):
    """Record the query plan of each DataFrame written during the test."""
    plans, original_write = [], DataFrame.write.fget
    recording_write = property(
        lambda df: plans.append(get_query_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(DataFrame, "write", recording_write)
    return plans


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast threshold so that only a few rows can be broadcast."""
    settings = {
        tuning.BROADCAST_BYTES: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def partitions_read(monkeypatch):
    """Return a function that lists the partitions scanned by each read of a table so far."""
    dfs, original_read = [], Table.read

    def recording_read(*args, **kwargs):
        dfs.append(df := original_read(*args, **kwargs))
        return df

    def get_scanned_partitions(table: str) -> list[set[str]]:
        pattern = rf"/{table}/data/\w+/period=([\d-]+)/"
        periods_per_read = (
            set(re.findall(pattern, " ".join(df.inputFiles()))) for df in dfs
        )
        return [periods for periods in periods_per_read if periods]

    monkeypatch.setattr(Table, "read", recording_read)
    return get_scanned_partitions


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


def _split_settings(task_rows: int) -> dict[str, str]:
    return {tuning.TASK_ROWS: str(task_rows), tuning.BROADCAST_BYTES: "0"}
