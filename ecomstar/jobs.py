"""Runnable jobs: each takes a session and the folder of staged Parquet tables and returns the
result as a DataFrame (lazy unless the job writes tables, in which case it reports what it wrote).

These are the entry points a scheduler or notebook calls; the operators they compose live in
``ecomstar.operators``, ``ecomstar.sources``, ``ecomstar.plans`` and ``ecomstar.streaming``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomstar.operators import (
    analytics,
    approximate,
    baskets,
    buyers,
    calendar,
    cleaning,
    dimensions,
    drivers,
    fact,
    flatten,
    forecast,
    inference,
    models,
    order_accounts,
    quality,
    upsert,
)
from ecomstar.plans import api_export, dashboard, erasure, loading, warehouse
from ecomstar.plans.layers import star_from_folder
from ecomstar.session import new_run_dir
from ecomstar.sources import csv, tables
from ecomstar.sources import staging as st
from ecomstar.sources.tables import table_replace, table_rewrite


# Calendar for measures that must not lose orders dated outside the default one.
ALL_DATES = (dt.date(1900, 1, 1), dt.date(9999, 12, 31))


def _inputs(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return st.read_inputs(spark, folder, names)


# ---- cleaned layer ---------------------------------------------------------------------------


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """One payment row per order: sorted sequence, instalment and type lists and the summed value."""
    return cleaning.clean_payments(st.read_table(spark, folder, st.PAYMENTS))


def clean_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback with unique ids, each prefixed by its occurrence number in arrival order."""
    return cleaning.clean_feedback(st.read_table(spark, folder, st.FEEDBACK))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with categories turned from snake case into title-cased words."""
    return cleaning.clean_products(st.read_table(spark, folder, st.PRODUCTS))


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with text zip codes and title-cased city and state."""
    return cleaning.clean_sellers(st.read_table(spark, folder, st.SELLERS))


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user with distinct zip codes, cities and states in first-seen order."""
    return cleaning.clean_users(st.read_table(spark, folder, st.USERS))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the buyer column renamed and cleaned feedback ids attached."""
    fb = cleaning.clean_feedback(st.read_table(spark, folder, st.FEEDBACK))
    return cleaning.clean_orders(st.read_table(spark, folder, st.ORDERS), fb)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order, product and seller with joined item numbers, sums and a line count."""
    return cleaning.clean_order_items(st.read_table(spark, folder, st.ORDER_ITEMS))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar: one row per day of the default range."""
    return calendar.date_dimension(spark)


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The clock: one row per minute of the day."""
    return calendar.time_dimension(spark)


# ---- star schema -----------------------------------------------------------------------------


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension keyed by user id."""
    return dimensions.dim_users(clean_users(spark, folder))


def dim_feedbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback dimension keyed by the prefixed feedback id."""
    return dimensions.dim_feedbacks(clean_feedback(spark, folder))


def dim_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment dimension: one combined payment per order."""
    return dimensions.dim_payments(clean_payments(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with descriptive column names."""
    return dimensions.dim_products(clean_products(spark, folder))


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension keyed by seller id."""
    return dimensions.dim_sellers(clean_sellers(spark, folder))


def date_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and clock keys of each order row's five timestamps."""
    return fact.date_time_keys(st.read_table(spark, folder, st.ORDERS))


def delivery_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Late flag, days late and shipping days of each order row."""
    return fact.delivery_measures(st.read_table(spark, folder, st.ORDERS))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The order-item fact over the whole staged folder."""
    return star_from_folder(spark, folder).fact_order_items


# ---- dashboard analytics ---------------------------------------------------------------------


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders in the fact."""
    return analytics.total_orders(star_from_folder(spark, folder).fact_order_items)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Payment value summed over all fact rows, as the dashboard shows it."""
    return analytics.total_revenue(star_from_folder(spark, folder).fact_order_items)


def average_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean item quantity per fact row (the dashboard's 'average instalments')."""
    return analytics.average_installments(star_from_folder(spark, folder).fact_order_items)


def delayed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders delivered on a later day than estimated."""
    return analytics.delayed_orders(star_from_folder(spark, folder).fact_order_items)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The four header metrics in one row, from one aggregation."""
    return analytics.dashboard_kpis(star_from_folder(spark, folder).fact_order_items)


def revenue_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue counting each order's payment once."""
    return analytics.revenue_per_order(star_from_folder(spark, folder).fact_order_items)


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per payment bucket and their share."""
    s = star_from_folder(spark, folder)
    return analytics.payment_distribution(s.fact_order_items, s.dim_payments)


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per month of the order date."""
    return analytics.orders_by_month(star_from_folder(spark, folder).fact_order_items)


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per hour of day the order was placed."""
    return analytics.orders_by_hour(star_from_folder(spark, folder).fact_order_items)


def orders_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per season of the order date."""
    return analytics.orders_by_season(star_from_folder(spark, folder).fact_order_items)


def delay_by_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days late per review score."""
    s = star_from_folder(spark, folder)
    return analytics.delay_by_feedback(s.fact_order_items, s.dim_feedbacks)


def route_logistics(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, lateness and shipping time per seller-state to user-state route."""
    s = star_from_folder(spark, folder)
    return analytics.route_logistics(s.fact_order_items, s.dim_sellers, s.dim_users)


def payment_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per product category and payment bucket."""
    s = star_from_folder(spark, folder)
    return analytics.payment_by_category(s.fact_order_items, s.dim_products, s.dim_payments)


def payment_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Category and payment counts rolled up per payment method."""
    s = star_from_folder(spark, folder)
    return analytics.payment_category_rollup(s.fact_order_items, s.dim_products, s.dim_payments)


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty user states with the most fact rows."""
    return analytics.top_states(star_from_folder(spark, folder).fact_order_items)


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest month and its fact rows."""
    return analytics.peak_month(star_from_folder(spark, folder).fact_order_items)


def state_geo_frequency(spark: SparkSession, folder: str, coordinates: DataFrame) -> DataFrame:
    """``top_states`` with map coordinates from ``coordinates`` (State, Latitude, Longitude)."""
    return analytics.state_geo_frequency(star_from_folder(spark, folder).fact_order_items, coordinates)


# ---- data quality ----------------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values of the seven keyed tables that are NULL or repeated."""
    s = star_from_folder(spark, folder)
    return quality.check_primary_keys(
        quality.star_primary_keys(s.tables(), calendar.date_dimension(spark), calendar.time_dimension(spark))
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact references without a row in their dimension."""
    s = star_from_folder(spark, folder)
    return quality.check_foreign_keys(
        s.fact_order_items, s.tables(), calendar.date_dimension(spark), calendar.time_dimension(spark)
    )


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than their declared width, per checked column."""
    s = star_from_folder(spark, folder)
    return quality.check_column_limits(s.fact_order_items, s.dim_users)


def validate_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Count staging violations per table and rule; the offending rows are written to a
    quarantine table first and the counts are read from it."""
    run = new_run_dir(spark, "validate")
    namespace = _namespace(run)
    qualified = table_replace(quality.staging_violations(st.read_inputs(spark, folder)), namespace, "staging_quarantine", f"{run}/db")
    return quality.count_violations(spark.table(qualified))


# ---- loading and tables ----------------------------------------------------------------------


def _namespace(run_dir: str) -> str:
    return "ecomstar_" + run_dir.rsplit("-", 1)[-1]


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order table in the catalog, then read it back whole as the cleaning stage does."""
    run = new_run_dir(spark, "scan")
    qualified = table_replace(st.read_table(spark, folder, st.ORDERS), _namespace(run), "order_dataset", f"{run}/db")
    return tables.table_scan(spark, qualified)


def table_replace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order table twice into a namespace; the second write fully replaces the first."""
    run = new_run_dir(spark, "replace")
    orders = st.read_table(spark, folder, st.ORDERS)
    table_replace(orders, _namespace(run), "order_dataset", f"{run}/db")
    qualified = table_replace(orders, _namespace(run), "order_dataset", f"{run}/db")
    return spark.table(qualified)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order export lines into a typed staging table and read it back."""
    run = new_run_dir(spark, "load")
    qualified, _ = loading.full_load(st.read_table(spark, folder, st.ORDER_BATCH_TEXT), _namespace(run), "order_batch", f"{run}/db")
    return spark.table(qualified)


def table_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged export lines to a stored copy of the order table; nothing existing is
    changed.  Returns the table read back."""
    run = new_run_dir(spark, "append")
    ns = _namespace(run)
    target = table_replace(st.read_table(spark, folder, st.ORDERS), ns, "order_dataset", f"{run}/db")
    staged, _ = loading.full_load(st.read_table(spark, folder, st.ORDER_BATCH_TEXT), ns, "order_batch")
    tables.table_append(spark.table(staged), target)
    return spark.table(target)


_ORDER_TEXT_COLUMNS = [
    "order_id",
    "user_name",
    "order_status",
    "order_date",
    "order_approved_date",
    "pickup_date",
    "delivered_date",
    "estimated_time_delivery",
]


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each text column of the order export lines."""
    return inference.infer_schema(st.read_table(spark, folder, st.ORDER_BATCH_TEXT), _ORDER_TEXT_COLUMNS)


def coerce_and_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Order export lines cast to their declared types with missing values filled."""
    schema = {c: inference.STRING for c in _ORDER_TEXT_COLUMNS[:3]}
    schema.update({c: inference.TIMESTAMP for c in _ORDER_TEXT_COLUMNS[3:]})
    return inference.coerce_and_fill(st.read_table(spark, folder, st.ORDER_BATCH_TEXT), schema)


def coerce_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Order export lines with every '_date' column parsed as a timestamp."""
    return inference.coerce_date_columns(st.read_table(spark, folder, st.ORDER_BATCH_TEXT))


def order_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export lines into a stored copy of the order table, replacing it, and read the
    merged table back."""
    run = new_run_dir(spark, "upsert")
    ns = _namespace(run)
    orders = st.read_table(spark, folder, st.ORDERS).drop("ingested_at").distinct()
    target = table_replace(orders.withColumn("source", F.lit(upsert.TABLE_SOURCE)), ns, "orders", f"{run}/db")
    merged = upsert.order_batch_upsert(spark.table(target).drop("source"), st.read_table(spark, folder, st.ORDER_BATCH_TEXT))
    # The merge reads the table it replaces, so its result is checkpointed to the shared folder
    # first; the replace then no longer depends on the old files.
    table_replace(merged.checkpoint(), ns, "orders")
    return spark.table(target)


# ---- catalogue API ---------------------------------------------------------------------------


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every good API response as (request, element, key, value) rows."""
    return flatten.json_flatten(st.read_table(spark, folder, st.API_PAYLOADS))


def flatten_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Character records of the catalogue API as text columns."""
    return flatten.flatten_characters(st.read_table(spark, folder, st.API_PAYLOADS))


def flatten_houses(spark: SparkSession, folder: str) -> DataFrame:
    """House records of the catalogue API as text columns."""
    return flatten.flatten_houses(st.read_table(spark, folder, st.API_PAYLOADS))


def flatten_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spell records of the catalogue API as text columns."""
    return flatten.flatten_spells(st.read_table(spark, folder, st.API_PAYLOADS))


def flatten_books(spark: SparkSession, folder: str) -> DataFrame:
    """Book records of the catalogue API as text columns."""
    return flatten.flatten_books(st.read_table(spark, folder, st.API_PAYLOADS))


def api_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """API requests that produced no rows, with the reason."""
    return flatten.api_fetch_failures(st.read_table(spark, folder, st.API_PAYLOADS))


def api_catalogue_export(spark: SparkSession, folder: str) -> DataFrame:
    """One CSV file per endpoint from its latest good response; rows written."""
    run = new_run_dir(spark, "api-export")
    return api_export.api_catalogue_export(spark, st.read_table(spark, folder, st.API_PAYLOADS), run)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flattened book records as CSV with a fixed header and read them back."""
    books = flatten.flatten_books(st.read_table(spark, folder, st.API_PAYLOADS))
    headers = ["request_id", "element_index", *[out for out, _, _ in flatten.FIELDS["books"]]]
    path = f"{new_run_dir(spark, 'csv')}/books.csv"
    csv.write_csv(books, path, headers)
    csv.write_csv(books, path, headers)
    return csv.read_csv_text(spark, path)


# ---- warehouse builds ------------------------------------------------------------------------


def build_intermediate_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned layer as tables; rows per table."""
    run = new_run_dir(spark, "layer")
    return warehouse.build_intermediate_layer(spark, st.read_inputs(spark, folder), _namespace(run), f"{run}/db")


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned layer, then the star schema; rows per star table."""
    run = new_run_dir(spark, "star")
    ns = _namespace(run)
    warehouse.build_intermediate_layer(spark, st.read_inputs(spark, folder), ns, f"{run}/db")
    return warehouse.build_star_schema(spark, ns, ns)


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned layer then star schema, written end to end; rows per table."""
    run = new_run_dir(spark, "rebuild")
    return warehouse.warehouse_rebuild(spark, st.read_inputs(spark, folder), _namespace(run), f"{run}/db")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse and materialise the dashboard's result tables; rows per result."""
    run = new_run_dir(spark, "dashboard")
    ns = _namespace(run)
    warehouse.warehouse_rebuild(spark, st.read_inputs(spark, folder), ns, f"{run}/db")
    return dashboard.dashboard_refresh(spark, ns, ns)


def staging_folder_load(spark: SparkSession, csv_folder: str, layouts: Sequence[str] = ()) -> DataFrame:
    """Load a folder of CSV files, each into its own typed staging table; the schema found per file."""
    run = new_run_dir(spark, "staging")
    return loading.staging_folder_load(spark, csv_folder, _namespace(run), f"{run}/db", layouts=layouts)


def dashboard_from_csv(spark: SparkSession, csv_folder: str, layouts: Sequence[str] = ()) -> DataFrame:
    """From a folder of CSV files through staging, cleaned layer and star schema to every figure
    that the dashboard shows."""
    run = new_run_dir(spark, "csv-dashboard")
    ns = _namespace(run)
    loading.staging_folder_load(spark, csv_folder, ns, f"{run}/db", layouts=layouts)
    warehouse.warehouse_rebuild(spark, loading.loaded_inputs(spark, ns), ns)
    dashboard.dashboard_refresh(spark, ns, ns)
    return dashboard.dashboard_figures(spark, ns)


def warehouse_update(spark: SparkSession, folder: str, start: dt.date = dt.date(2016, 1, 1), end: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Merge the order export lines into a built warehouse and compare every dashboard figure
    before and after.  Merging the same lines again changes no table."""
    run = new_run_dir(spark, "update")
    ns = _namespace(run)
    inputs = dict(st.read_inputs(spark, folder))
    inputs[st.ORDERS] = spark.table(table_replace(inputs[st.ORDERS].drop("ingested_at").distinct(), ns, st.ORDERS, f"{run}/db"))
    warehouse.warehouse_rebuild(spark, inputs, ns, start=start, end=end)
    dashboard.dashboard_refresh(spark, ns, ns)
    before = dashboard.dashboard_figures(spark, ns).checkpoint()  # the results are replaced below
    lines = st.read_table(spark, folder, st.ORDER_BATCH_TEXT)
    changed = upsert.changed_orders(inputs[st.ORDERS], lines).checkpoint()  # the table is replaced below
    orders = table_rewrite(upsert.order_batch_upsert(inputs[st.ORDERS], lines).drop("source"), ns, st.ORDERS)
    warehouse.refresh_orders(spark, spark.table(orders), changed, ns, start, end)
    dashboard.dashboard_refresh(spark, ns, ns)
    return dashboard.changed_figures(before, dashboard.dashboard_figures(spark, ns))


def erase_buyers(spark: SparkSession, folder: str, inactive_since: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """Build a warehouse that keeps its staged orders and users, then erase the buyers without an
    order since ``inactive_since`` from all of its tables; rows and erased rows per table."""
    run = new_run_dir(spark, "erase")
    ns = _namespace(run)
    inputs = dict(st.read_inputs(spark, folder))
    for name in (st.ORDERS, st.USERS):
        inputs[name] = spark.table(table_replace(inputs[name], ns, name, f"{run}/db"))
    warehouse.warehouse_rebuild(spark, inputs, ns)
    return erasure.erase_buyers(spark, ns, erasure.inactive_buyers(inputs[st.ORDERS], inactive_since))


# ---- approximate views -----------------------------------------------------------------------


def approx_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per month."""
    return approximate.approx_orders_by_month(star_from_folder(spark, folder).fact_order_items)


def shipping_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per seller state."""
    s = star_from_folder(spark, folder)
    return approximate.shipping_days_quantiles(s.fact_order_items, s.dim_sellers)


def approx_top_states(spark: SparkSession, folder: str) -> DataFrame:
    """User states holding at least 1% of fact rows, with their counts."""
    return approximate.approx_top_states(star_from_folder(spark, folder).fact_order_items)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as text tables (``folder`` holds the ``*.csv`` files)."""
    return csv.csv_scan(spark, folder).drop(csv.SEQUENCE)


# ---- predictive views ------------------------------------------------------------------------


def low_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a later review scores 1 or 2, from a model trained on earlier orders."""
    s = star_from_folder(spark, folder)
    return models.low_score_model(s.fact_order_items, s.dim_feedbacks, s.dim_sellers)


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a later order arrives late, from order-time features only."""
    i = st.read_inputs(spark, folder, (st.ORDERS, st.ORDER_ITEMS, st.USERS, st.SELLERS, st.PRODUCTS))
    return models.late_delivery_model(i[st.ORDERS], i[st.ORDER_ITEMS], i[st.USERS], i[st.SELLERS], i[st.PRODUCTS])


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: volume, late share, shipping time and review score."""
    s = star_from_folder(spark, folder, *ALL_DATES)
    return analytics.seller_scorecard(s.fact_order_items, s.dim_sellers, s.dim_feedbacks)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of new buyers and how many order again within 90 days."""
    return analytics.repeat_buyers(st.read_table(spark, folder, st.ORDERS))


def category_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of order-to-delivery days per category."""
    s = star_from_folder(spark, folder, *ALL_DATES)
    return approximate.category_delivery_days(s.fact_order_items, s.dim_products)


def seller_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of hours from approval to pickup per seller state."""
    t = st.read_inputs(spark, folder)
    return approximate.seller_response_times(t["order_dataset"], t["order_item_dataset"], clean_sellers(spark, folder))


# ---- buyers, baskets and accounts ------------------------------------------------------------


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What orders cost against what was paid, per month and outcome.  Every order's outcome is
    stored, and those that are not settled go to an exceptions table for finance."""
    run = new_run_dir(spark, "reconciliation")
    ns = _namespace(run)
    t = _inputs(spark, folder, st.ORDERS, st.ORDER_ITEMS, st.PAYMENTS)
    stored = spark.table(table_replace(order_accounts.order_outcomes(t[st.ORDERS], t[st.ORDER_ITEMS], t[st.PAYMENTS]), ns, "order_outcomes", f"{run}/db"))
    table_replace(stored.where("outcome <> 'settled'"), ns, "payment_exceptions")
    return order_accounts.reconciliation_totals(stored)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """What customers paid, per month and category.  Each item's share of its order's payments is
    stored, for reports by product or seller."""
    run = new_run_dir(spark, "revenue")
    t = _inputs(spark, folder, st.ORDERS, st.ORDER_ITEMS, st.PAYMENTS)
    shares = table_replace(order_accounts.revenue_shares(t[st.ORDER_ITEMS], t[st.PAYMENTS]), _namespace(run), "item_revenue", f"{run}/db")
    return order_accounts.revenue_by_category(spark.table(shares), t[st.ORDERS], dim_products(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by recency, frequency and spending."""
    return buyers.customer_value_scores(st.read_table(spark, folder, st.ORDERS), st.read_table(spark, folder, st.PAYMENTS))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift over chance."""
    return baskets.products_bought_together(st.read_table(spark, folder, st.ORDER_ITEMS))


def order_change_drivers(spark: SparkSession, folder: str, month_before: str = "2018-07", month_after: str = "2018-09") -> DataFrame:
    """The change in orders between two months by state, category and payment method."""
    s = star_from_folder(spark, folder)
    return drivers.order_change_drivers(s.fact_order_items, s.dim_products, s.dim_payments, month_before, month_after)


def category_pain_points(spark: SparkSession, folder: str) -> DataFrame:
    """Categories with more low reviews than their deliveries explain."""
    t = _inputs(spark, folder, st.ORDERS, st.ORDER_ITEMS, st.FEEDBACK)
    return drivers.category_pain_points(t[st.ORDERS], t[st.ORDER_ITEMS], t[st.FEEDBACK], dim_products(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2018, 9, 3)) -> DataFrame:
    """Expected weekly orders of every product category for the eight weeks from ``cutoff`` on."""
    t = _inputs(spark, folder, st.ORDERS, st.ORDER_ITEMS)
    return forecast.category_demand_forecast(t[st.ORDERS], t[st.ORDER_ITEMS], clean_products(spark, folder), cutoff)
