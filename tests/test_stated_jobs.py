"""Tests that compare each job with its reference SQL.

On tables this small, query planning dominates the runtime, so the selected jobs run concurrently.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyvault.operators import survivorship
from tallyvault.plans.phone_mart import phone_mart

SLOW_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def assert_efficient_plan(df):
    slow_operator = SLOW_OPERATORS.search(
        df._jdf.queryExecution().sparkPlan().toString()
    )
    assert not slow_operator, f"slow operator {slow_operator[0]}"


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check the physical plan of every write, since the DataFrame a job returns may be only a table scan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_efficient_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def test_detects_cross_join_inside_job(spark, small_source, monkeypatch):
    original_priority_weight = survivorship.priority_weight
    monkeypatch.setattr(
        survivorship,
        "priority_weight",
        lambda *args: original_priority_weight(*args).crossJoin(spark.range(2)),
    )
    with pytest.raises(AssertionError, match="slow operator"):
        phone_mart(spark, small_source)
