"""Physical plans stay on the JVM where built-in expressions suffice.

Only the jobs whose logic has no built-in form (timer chains, a per-window
user function, the registered pandas aggregate, and the jobs that run a
stream to produce their table) may contain Python evaluation.
"""

import os

import pytest

from tidemark.__main__ import jobs

PYTHON_ALLOWED = {
    "periodic_user_count",
    "periodic_user_count_wall_clock",
    "window_user_function",
    "order_event_concat_sql",
    "streaming_late_dropping_counts",
    "hourly_url_counts_upsert",
}
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "AggregateInPandas")


@pytest.mark.parametrize("name", sorted(set(jobs()) - PYTHON_ALLOWED))
def test_no_python_in_plan(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = jobs()[name](spark, base)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in PYTHON_NODES if node in plan]
    assert not found, f"{name} evaluates Python: {found}"


def test_filters_and_columns_reach_the_scan(spark):
    from tidemark.plans import routing

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = routing.filter_user_clicks(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u0000000001)]" in plan
    assert "ReadSchema: struct<seq:bigint,user_id:string,url:string,ts:timestamp>" in plan
