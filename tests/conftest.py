import pyarrow.parquet as pq
import pytest

from spintally.plans.outputs import Outputs
from spintally.schemas import TABLE_SCHEMAS
from tests import small_day
from tests.odd_rows import make_edge_case_tables
from tests.support import build_local_session, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    edge_cases = make_edge_case_tables()
    tables = {}
    for name in TABLE_SCHEMAS:
        sample_rows = pq.read_table(
            f"{sample_dir('sf0.001')}/{name}.parquet"
        ).to_pylist()
        tables[name] = [tuple(row.values()) for row in sample_rows] + edge_cases[name]
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    tables = {
        "streams": small_day.STREAMS,
        "users": small_day.USERS,
        "songs": small_day.SONGS,
    }
    return write_tables(tmp_path_factory.mktemp("small"), **tables)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))
