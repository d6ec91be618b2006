from __future__ import annotations

import inspect

import pytest

from headway.plans import queries

REPORTS = [name for name, fn in inspect.getmembers(queries, inspect.isfunction)
           if fn.__module__ == queries.__name__ and not name.startswith("_")]


@pytest.mark.parametrize("name", REPORTS)
def test_no_plan_evaluates_python(spark, sf01, name):
    plan = getattr(queries, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "PythonUDF"):
        assert marker not in plan, (name, marker)


def test_every_report_is_listed():
    assert len(REPORTS) >= 28
