from __future__ import annotations

import re

import pytest

from shelfcast import execution


@pytest.fixture
def assert_no_python(monkeypatch):
    """Return a check that final and intermediate query plans have no Python UDFs, Cartesian or nested loop joins."""
    written_dfs = []
    original_save_table = execution.save_table
    monkeypatch.setattr(
        execution,
        "save_table",
        lambda df, path: written_dfs.append(df) or original_save_table(df, path),
    )

    def check_plans(result_df) -> None:
        assert written_dfs
        for df in [*written_dfs, result_df]:
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search(
                "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan
            )

    return check_plans
