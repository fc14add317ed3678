"""Plan shape of every read-only report: it stays in the JVM (no Python
evaluation), joins no table to itself pairwise (no cartesian or nested-loop
join), and never sorts a whole table in one window partition."""

from __future__ import annotations

import inspect
import json

import pytest

from playerlens.plans import reports
from tests.conftest import sf_dir

REPORTS = sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                 if fn.__module__ == reports.__name__ and not name.startswith("_"))
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, name):
    df = getattr(reports, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node
    for node in json.loads(df._jdf.queryExecution().sparkPlan().toJSON()):
        if node["class"].endswith("WindowExec"):
            assert node["partitionSpec"], "window without partition keys"
