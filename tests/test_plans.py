"""Physical plans stay distributed: no Cartesian products or nested-loop joins, no
row-at-a-time Python UDFs, and filters reach the Parquet scan."""

import pytest

from conftest import data_dir
from martlens.sources.warehouse import Warehouse
from registry import ANALYSES

# Analyses that start streams or fit models run eagerly; their plans are covered elsewhere.
SKIP = {n for n in ANALYSES if n.startswith("streaming_")}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(ANALYSES) - SKIP))
def test_plan_has_no_quadratic_or_row_python_operators(spark, name):
    plan = plan_of(ANALYSES[name](Warehouse(spark, data_dir("sf0.001"))))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_status_filter_is_pushed_into_the_scan(spark):
    plan = plan_of(ANALYSES["sales_by_state"](Warehouse(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_key:bigint,order_status:string>" in plan
