"""Erasing buyers: all stored tables and files, unchanged figures, and going on after an interruption."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows

from ecomstar import jobs
from ecomstar.plans import dashboard, erasure, warehouse, warehouse_sql
from ecomstar.session import new_run_dir
from ecomstar.sources import staging as st
from ecomstar.sources.tables import table_replace


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reported_rows_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(jobs.erase_buyers(spark, path), path, warehouse_sql.ERASE_BUYERS_SQL)


def stored_values(folder):
    files = glob.glob(f"{folder.removeprefix('file:')}/db/**/*.parquet", recursive=True)
    assert files
    return {v for file in files for column in pq.read_table(file).columns if str(column.type) == "string" for v in column.to_pylist()}


def test_no_stored_file_keeps_an_erased_id(spark, data_root, monkeypatch):
    run = new_run_dir(spark, "erasure-test")
    ns = "erasure_test"
    inputs = dict(st.read_inputs(spark, os.path.join(data_root, "odd")))
    for name in (st.ORDERS, st.USERS):
        inputs[name] = spark.table(table_replace(inputs[name], ns, name, f"{run}/db"))
    warehouse.warehouse_rebuild(spark, inputs, ns)
    without_address = {r.value for r in spark.table(f"{ns}.key_violations").where("column = 'UserID' AND value <> ''").collect()}
    some = {r.user_name for r in inputs[st.USERS].select("user_name").distinct().limit(20).collect()}
    erased = {*some, *without_address} - {None}
    assert without_address and erased <= stored_values(run)
    figures = lambda: sorted(map(str, dashboard.figures(dashboard.dashboard_results({t: spark.table(f"{ns}.{t}") for t in dashboard.STAR_TABLES})).collect()))
    before = figures()
    states = lambda: sorted(str(r.UserState) for r in spark.table(f"{ns}.dim_users").collect())
    states_before = states()
    buyers = spark.createDataFrame([(b,) for b in [*erased, "unknown", None]], "id string")

    # interrupted once the first tables are replaced
    sql, dropped = spark.sql, []

    def failing(statement, *args, **kwargs):
        if statement.startswith("DROP TABLE") and statement.endswith("PURGE"):
            dropped.append(statement)
        if len(dropped) == 3 and statement.startswith("ALTER TABLE"):
            raise ConnectionError("made up for the test")
        return sql(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", failing)
    with pytest.raises(ConnectionError):
        erasure.erase_buyers(spark, ns, buyers)
    monkeypatch.undo()
    report = {r.table_name: r for r in erasure.erase_buyers(spark, ns, buyers).collect()}

    assert not erased & stored_values(run)
    assert figures() == before and states() == states_before
    users = spark.table(f"{ns}.users_d")
    assert report["users_d"].erased_rows == users.where("user_city = '' AND user_zip_code = ''").count() == len(some - {None})
    assert users.select("user_id").distinct().count() == report["users_d"].row_count
    in_orders, in_fact = ({r[0] for r in spark.table(f"{ns}.{t}").select(c).collect()} for t, c in (("orders_d", "user_id"), ("fact_order_items", "UserID")))
    assert in_fact <= in_orders
    assert not [t.name for t in spark.catalog.listTables(ns) if "eras" in t.name]


def test_changed_figures_stop_the_erasure(spark, data_root, monkeypatch):
    ns = "erasure_stopped"
    inputs = dict(st.read_inputs(spark, os.path.join(data_root, "odd")))
    for name in (st.ORDERS, st.USERS):
        inputs[name] = spark.table(table_replace(inputs[name], ns, name, f"{new_run_dir(spark, 'erasure-test')}/db"))
    warehouse.warehouse_rebuild(spark, inputs, ns)
    before = sorted(map(str, spark.table(f"{ns}.fact_order_items").collect()))
    monkeypatch.setattr(erasure, "pseudonymised", lambda table, *_: table.limit(5))
    with pytest.raises(erasure.FiguresChangedError):
        erasure.erase_buyers(spark, ns, spark.table(f"{ns}.users_d").select("user_id"))
    assert sorted(map(str, spark.table(f"{ns}.fact_order_items").collect())) == before
    assert not [t.name for t in spark.catalog.listTables(ns) if "eras" in t.name]
