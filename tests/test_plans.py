"""Physical plan checks: the fact stays in the JVM and reads only what it needs."""

import datetime as dt
import os
import uuid

from orderflow.jobs import orders as jobs
from orderflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_no_cartesian_no_global_window(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.order_line_fact(spark, base))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "Window [" not in plan or "SinglePartition" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in plan


def test_dedups_combine_copies_before_the_shuffle(spark):
    from orderflow.plans import orders as O
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, base)
    for df in (O.listed_orders(t.order_headers), O.distinct_lines(t.order_entries)):
        plan = _plan(df)
        assert "partial_max" in plan
        assert plan.index("partial_max") > plan.index("Exchange")


def test_hot_copy_group_keeps_whole_result(spark):
    from tests import builders as B
    from orderflow.plans import orders as O
    # made-up listing: one order listed 30,000 times (a third of the rows) among 60,000 others
    hot = [B.header("00000000001", page=i % 50 + 1,
                    listed=B.T0 + dt.timedelta(seconds=i)) for i in range(30000)]
    cold = [B.header(f"{i + 2:011d}") for i in range(60000)]
    headers = spark.createDataFrame(hot + cold, B.HEADERS)
    orders = O.listed_orders(headers)
    assert orders.count() == 60001
    row = orders.where("code = '00000000001'").first()
    assert row.listed_at == B.T0 + dt.timedelta(seconds=29999)
