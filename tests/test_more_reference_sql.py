"""Loading, checks, merging, flattening and streaming jobs against DuckDB reference SQL."""

import os

import pytest
from compare import assert_same_rows

from ecomstar import jobs
from ecomstar.operators import analytics_sql, flatten_sql, inference_sql, quality_sql, upsert_sql
from ecomstar.plans import warehouse_sql

CASES = {
    "infer_schema": (jobs.infer_schema, inference_sql.INFER_SCHEMA_SQL),
    "coerce_and_fill": (jobs.coerce_and_fill, inference_sql.COERCE_AND_FILL_SQL),
    "coerce_date_columns": (jobs.coerce_date_columns, inference_sql.COERCE_DATE_COLUMNS_SQL),
    "full_load": (jobs.full_load, inference_sql.FULL_LOAD_SQL),
    "table_scan": (jobs.table_scan, inference_sql.TABLE_SCAN_SQL),
    "table_replace": (jobs.table_replace_job, inference_sql.TABLE_REPLACE_SQL),
    "table_append": (jobs.table_append_job, inference_sql.TABLE_APPEND_SQL),
    "order_batch_upsert": (jobs.order_batch_upsert, upsert_sql.ORDER_BATCH_UPSERT_SQL),
    "check_primary_keys": (jobs.check_primary_keys, quality_sql.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_column_limits": (jobs.check_column_limits, quality_sql.CHECK_COLUMN_LIMITS_SQL),
    "validate_staging": (jobs.validate_staging, quality_sql.VALIDATE_STAGING_SQL),
    "flatten_characters": (jobs.flatten_characters, flatten_sql.FLATTEN_CHARACTERS_SQL),
    "flatten_houses": (jobs.flatten_houses, flatten_sql.FLATTEN_HOUSES_SQL),
    "flatten_spells": (jobs.flatten_spells, flatten_sql.FLATTEN_SPELLS_SQL),
    "flatten_books": (jobs.flatten_books, flatten_sql.FLATTEN_BOOKS_SQL),
    "json_flatten": (jobs.json_flatten, flatten_sql.JSON_FLATTEN_SQL),
    "api_fetch_failures": (jobs.api_fetch_failures, flatten_sql.API_FETCH_FAILURES_SQL),
    "csv_sink": (jobs.csv_sink, flatten_sql.CSV_SINK_SQL),
    "api_catalogue_export": (jobs.api_catalogue_export, flatten_sql.API_CATALOGUE_EXPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), path, sql)


BUILDS = {
    "build_intermediate_layer": (jobs.build_intermediate_layer, warehouse_sql.BUILD_INTERMEDIATE_LAYER_SQL),
    "build_star_schema": (jobs.build_star_schema, warehouse_sql.BUILD_STAR_SCHEMA_SQL),
    "warehouse_rebuild": (jobs.warehouse_rebuild, warehouse_sql.WAREHOUSE_REBUILD_SQL),
    "dashboard_refresh": (jobs.dashboard_refresh, warehouse_sql.DASHBOARD_REFRESH_SQL),
    "seller_scorecard": (jobs.seller_scorecard, analytics_sql.SELLER_SCORECARD_SQL),
    "repeat_buyers": (jobs.repeat_buyers, analytics_sql.REPEAT_BUYERS_SQL),
}


@pytest.mark.parametrize("name", sorted(BUILDS))
def test_builds_report_the_rows_written(spark, data_root, name):
    path = os.path.join(data_root, "sf0.01")
    job, sql = BUILDS[name]
    assert_same_rows(job(spark, path), path, sql)


def test_rebuild_twice_gives_identical_tables(spark, data_root):
    path = os.path.join(data_root, "odd")
    first = sorted(jobs.warehouse_rebuild(spark, path).collect())
    assert first == sorted(jobs.warehouse_rebuild(spark, path).collect())
