from __future__ import annotations

import os

import pytest

from shelfcast.session import get_session
from tests.building import write_tables
from tests.odd_chain import edge_case_tables


@pytest.fixture(scope="session")
def spark():
    return get_session(8, {"spark.log.level": "ERROR"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with about 2,000 shop-item pairs, enough to compare query results."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with about 20,000 shop-item pairs, enough to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Tiny retail dataset consisting mostly of dirty records and edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())
