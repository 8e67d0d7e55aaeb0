import pytest

from tests.conftest import data_folder


@pytest.fixture(scope="session")
def corpus():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_corpus():
    return data_folder("sf0.001")
