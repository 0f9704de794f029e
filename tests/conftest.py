import pytest

from lakeworks.session import build_session
from lakeworks.sinks.merged import MergedTable
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import with_read_counter, data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("lakeworks tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def data_with(spark, tmp_path_factory):
    """Return a factory that writes the given raw table rows to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def stored_reads(spark, monkeypatch):
    """Return an accumulator that counts rows read from ``MergedTable`` files."""
    rows_read = spark.sparkContext.accumulator(0)
    original_load = MergedTable._load
    monkeypatch.setattr(
        MergedTable,
        "_load",
        lambda *args: with_read_counter(original_load(*args), rows_read),
    )
    return rows_read


@pytest.fixture
def settings(spark):
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
