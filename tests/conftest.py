import os

import pytest

from nearlake.models.codebook import Codebook
from nearlake.session import local_session
from nearlake.sources.model_files import encoder_from_table
from nearlake.sources.tables import read_table
from tests.brute_force import ReferenceTables
from tests.odd_tables import write_edge_case_tables

EDGE_CASE_TABLES = "built-in odd tables"


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="compare the ready-made jobs on this folder of TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or [
            "sf0.001",
            EDGE_CASE_TABLES,
        ]
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return ReferenceTables(str(folder))


@pytest.fixture(scope="session")
def tables(request):
    if request.param == EDGE_CASE_TABLES:
        return request.getfixturevalue("odd")
    return ReferenceTables(data_folder(request.param))


@pytest.fixture(scope="session")
def table(spark, odd):
    """Return a function that reads an edge-case table by name."""
    return lambda name: read_table(spark, odd.folder, name)


@pytest.fixture(scope="session")
def encoder(table):
    return encoder_from_table(table("model_tokens"))


@pytest.fixture(scope="session")
def codebook(table):
    return Codebook.from_tables(table("leaf_centroids"), table("root_centroids"))


@pytest.fixture
def folder(tmp_path):
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "out")
