import pytest

from tallyvault.operators.skew import HOT_ROWS_SETTING
from tallyvault.session import build_session
from tests.awkward import write_edge_case_tables
from tests.compare import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_keys(spark):
    """Lower the hot key threshold to 12 rows so that small tables trigger skew handling (salting and slicing)."""
    spark.conf.set(HOT_ROWS_SETTING, "12")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture(params=["plain", "hot"])
def either_way(request):
    """Run a test with both the default and the lowered hot key threshold."""
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


@pytest.fixture(scope="session")
def small_source():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_source():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
