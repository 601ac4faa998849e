"""Fixtures shared by all tests."""

from functools import partial

import pytest
from hypothesis import HealthCheck, settings

from lakesmith import Lake
from lakesmith.sources.literals import literal_rows
from tests import odd_rows
from tests.support import (
    CONSTRAINED_CLUSTER_CONF,
    get_local_session,
    session_settings,
    write_source,
)

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture
def cramped(spark):
    """Constrain the Spark config so that small inputs exercise the code paths for large ones."""
    with session_settings(spark, CONSTRAINED_CLUSTER_CONF):
        yield


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory, called as `frame(rows, schema)`."""
    return partial(literal_rows, spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)
