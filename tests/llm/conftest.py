"""Shared fixtures for the corpus tests."""

import re

import pytest

from lakesmith.llm import staging
from tests.support import get_physical_plan


@pytest.fixture
def only_native_steps(monkeypatch):
    """Fail if a materialized plan uses a Python UDF, Cartesian product or nested loop join."""
    materialize = staging.materialize

    def check_and_materialize(df):
        assert (
            re.findall(
                "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
            )
            == []
        )
        return materialize(df)

    monkeypatch.setattr(staging, "materialize", check_and_materialize)
