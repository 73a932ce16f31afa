"""Plan shape: built-in expressions only, no cartesian products, scans pruned to used columns."""

import csv
import datetime as dt
import os
import tempfile

import pytest

from ecomstar import jobs
from ecomstar.plans.dashboard import DASHBOARD_KEYS, dashboard_results
from ecomstar.plans.layers import cleaned_layer, star_schema
from ecomstar.sources import staging as st

QUERIES = [
    "fact_order_items",
    "dashboard_kpis",
    "payment_distribution",
    "orders_by_month",
    "route_logistics",
    "payment_by_category",
    "top_states",
    "check_foreign_keys",
    "clean_users",
    "clean_feedback",
    "json_flatten",
    "order_batch_upsert",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_hour_query_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(jobs.orders_by_hour(spark, os.path.join(data_root, "sf0.01")))
    orders_scan = [line for line in plan.splitlines() if "order_dataset.parquet" in line][0]
    assert "ReadSchema: struct<order_id:string,order_date:timestamp_ntz>" in orders_scan


def test_unused_lookups_are_pruned(spark, data_root):
    # The hour histogram needs neither payments nor users: Catalyst drops both joins because
    # their keys are unique after cleaning.
    plan = _plan(jobs.orders_by_hour(spark, os.path.join(data_root, "sf0.01")))
    assert "payment_dataset" not in plan and "user_dataset" not in plan


def test_feedback_numbering_only_where_the_id_is_read(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    assert "Window" not in _plan(jobs.orders_by_hour(spark, path))
    assert "Window" in _plan(jobs.delay_by_feedback(spark, path))


def test_update_leaves_the_warehouse_as_a_rebuild_would(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    figures = {tuple(r)[:4]: r.value_after for r in jobs.warehouse_update(spark, folder).collect()}
    dates = (dt.date(2016, 1, 1), dt.date(2019, 12, 31))
    inputs = dict(st.read_inputs(spark, folder)) | {st.ORDERS: jobs.order_batch_upsert(spark, folder).drop("source")}
    rebuilt = star_schema(cleaned_layer(spark, inputs, *dates))
    for name, result in dashboard_results(rebuilt.tables()).items():
        keys = DASHBOARD_KEYS[name]
        for row in result.collect():
            groups = [None if row[k] is None else str(row[k]) for k in keys] + [None] * (2 - len(keys))
            for measure in set(result.columns) - set(keys):
                assert figures.get((name, measure, *groups)) == pytest.approx(row[measure])
