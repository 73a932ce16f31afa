"""Reference SQL (DuckDB dialect) for the cleaned layer, the generated dimensions and the five
projected dimensions, over the staged tables registered as views under their own names.

These statements restate each operator's result in plain SQL so tests can compare the Spark
plans with an independent engine.  Each constant is one complete SELECT.
"""

from __future__ import annotations

import datetime as dt

from ecomstar.operators.calendar import DEFAULT_END, DEFAULT_START


def title_sql(expr: str) -> str:
    """Title case in DuckDB: split into letter / non-letter runs, capitalise each run."""
    return (
        rf"array_to_string(list_transform(regexp_extract_all({expr}, '(\p{{L}}+|\P{{L}}+)', 1), "
        r"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def number_list_sql(expr: str) -> str:
    return f"array_to_string(list_transform(list_sort(list({expr})), lambda x: CAST(x AS VARCHAR)), ', ')"


def money_sum_sql(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(24,6))) AS DOUBLE)"


CLEAN_PAYMENTS_SQL = f"""
SELECT coalesce(order_id, '') AS payment_id,
       {number_list_sql("coalesce(payment_sequential, 0)")} AS payment_sequential,
       {number_list_sql("coalesce(payment_installments, 0)")} AS payment_installments,
       array_to_string(list_sort(list({title_sql("replace(coalesce(payment_type, ''), '_', ' ')")})), ', ') AS payment_type,
       {money_sum_sql("coalesce(payment_value, 0)")} AS payment_value
FROM payment_dataset
GROUP BY coalesce(order_id, '')
"""

CLEAN_FEEDBACK_SQL = """
SELECT CAST(row_number() OVER (PARTITION BY coalesce(feedback_id, '') ORDER BY ingest_seq) - 1 AS VARCHAR)
         || '_' || coalesce(feedback_id, '') AS feedback_id,
       coalesce(order_id, '') AS order_id,
       CAST(coalesce(feedback_score, 0) AS INTEGER) AS feedback_score,
       feedback_form_sent_date,
       feedback_answer_date
FROM feedback_dataset
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT coalesce(product_id, '') AS product_id,
       {title_sql("replace(coalesce(product_category, ''), '_', ' ')")} AS product_category,
       coalesce(product_name_lenght, 0) AS product_name_lenght,
       coalesce(product_description_lenght, 0) AS product_description_lenght,
       coalesce(product_photos_qty, 0) AS product_photos_qty,
       coalesce(product_weight_g, 0) AS product_weight_g,
       coalesce(product_length_cm, 0) AS product_length_cm,
       coalesce(product_height_cm, 0) AS product_height_cm,
       coalesce(product_width_cm, 0) AS product_width_cm
FROM products_dataset
"""

CLEAN_SELLERS_SQL = f"""
SELECT coalesce(seller_id, '') AS seller_id,
       CAST(coalesce(seller_zip_code, 0) AS VARCHAR) AS seller_zip_code,
       {title_sql("coalesce(seller_city, '')")} AS seller_city,
       {title_sql("coalesce(seller_state, '')")} AS seller_state
FROM seller_dataset
"""

CLEAN_USERS_SQL = f"""
WITH stacked AS (
  SELECT coalesce(user_name, '') AS user_id, ingest_seq AS seq, 'zip' AS attr,
         CAST(coalesce(customer_zip_code, 0) AS VARCHAR) AS value FROM user_dataset
  UNION ALL
  SELECT coalesce(user_name, ''), ingest_seq, 'city', {title_sql("coalesce(customer_city, '')")} FROM user_dataset
  UNION ALL
  SELECT coalesce(user_name, ''), ingest_seq, 'state', {title_sql("coalesce(customer_state, '')")} FROM user_dataset
), firsts AS (
  SELECT user_id, attr, value, min(seq) AS seq FROM stacked GROUP BY user_id, attr, value
)
SELECT user_id,
       array_to_string(list(value ORDER BY seq) FILTER (WHERE attr = 'zip'), ', ') AS user_zip_code,
       array_to_string(list(value ORDER BY seq) FILTER (WHERE attr = 'city'), ', ') AS user_city,
       array_to_string(list(value ORDER BY seq) FILTER (WHERE attr = 'state'), ', ') AS user_state
FROM firsts
GROUP BY user_id
"""

CLEAN_ORDERS_SQL = f"""
WITH feedback_d AS ({CLEAN_FEEDBACK_SQL})
SELECT o.order_id, o.user_id, o.order_status, o.order_date, o.order_approved_date, o.pickup_date,
       o.delivered_date, o.estimated_time_delivery, f.feedback_id
FROM (SELECT coalesce(order_id, '') AS order_id, coalesce(user_name, '') AS user_id,
             coalesce(order_status, '') AS order_status, order_date, order_approved_date,
             pickup_date, delivered_date, estimated_time_delivery
      FROM order_dataset) o
LEFT JOIN feedback_d f ON o.order_id = f.order_id
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id,
       {number_list_sql("order_item_id")} AS order_item_id,
       {money_sum_sql("price")} AS price,
       {money_sum_sql("shipping_cost")} AS shipping_cost,
       product_id, seller_id, count(*) AS quantity
FROM (SELECT coalesce(order_id, '') AS order_id, coalesce(order_item_id, 0) AS order_item_id,
             coalesce(product_id, '') AS product_id, coalesce(seller_id, '') AS seller_id,
             coalesce(price, 0) AS price, coalesce(shipping_cost, 0) AS shipping_cost
      FROM order_item_dataset)
GROUP BY order_id, product_id, seller_id
"""


def date_dimension_sql(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> str:
    return f"""
SELECT CAST(d AS DATE) AS Date,
       CAST(strftime(d, '%Y%m%d') AS BIGINT) AS DateKey,
       CAST(day(d) AS INTEGER) AS Day,
       dayname(d) AS DayName,
       CAST(month(d) AS INTEGER) AS Month,
       monthname(d) AS MonthName,
       CAST(quarter(d) AS INTEGER) AS Quarter,
       CAST(year(d) AS INTEGER) AS Year,
       CAST(isodow(d) - 1 AS INTEGER) AS DayOfWeek,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS IsWeekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS Season
FROM range(DATE '{start.isoformat()}', DATE '{end.isoformat()}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""


DATE_DIMENSION_SQL = date_dimension_sql()

TIME_DIMENSION_SQL = """
SELECT printf('%02d:%02d:00', h, m) AS Time,
       CAST(h * 10000 + m * 100 AS BIGINT) AS TimeKey,
       CAST(h AS INTEGER) AS Hour, CAST(m AS INTEGER) AS Minute, 0 AS Second,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS AM_PM,
       CASE WHEN h < 6 THEN 'Night' WHEN h < 12 THEN 'Morning' WHEN h < 18 THEN 'Afternoon'
            ELSE 'Evening' END AS TimeOfDay
FROM (SELECT i // 60 AS h, i % 60 AS m FROM range(1440) t(i))
"""

DIM_USERS_SQL = f"""
SELECT user_id AS UserID, user_zip_code AS UserZIPCode, user_city AS UserCity, user_state AS UserState
FROM ({CLEAN_USERS_SQL})
"""

DIM_FEEDBACKS_SQL = f"""
SELECT feedback_id AS FeedbackID, feedback_score AS FeedbackScore,
       feedback_form_sent_date AS FeedbackFormSentDate, feedback_answer_date AS FeedbackAnswerDate
FROM ({CLEAN_FEEDBACK_SQL})
"""

DIM_PAYMENTS_SQL = f"""
SELECT payment_id AS PaymentID, payment_value AS PaymentValue,
       payment_installments AS PaymentInstallments, payment_sequential AS PaymentSequential,
       payment_type AS PaymentType
FROM ({CLEAN_PAYMENTS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id AS ProductID, product_category AS ProductCategory,
       product_name_lenght AS ProductNameLength, product_description_lenght AS ProductDescriptionLength,
       product_photos_qty AS ProductPhotosQuantity, product_weight_g AS ProductWeightInGrams,
       product_length_cm AS ProductLengthInCm, product_height_cm AS ProductHeightInCm,
       product_width_cm AS ProductWidthInCm
FROM ({CLEAN_PRODUCTS_SQL})
"""

DIM_SELLERS_SQL = f"""
SELECT seller_id AS SellerID, seller_city AS SellerCity, seller_state AS SellerState,
       seller_zip_code AS SellerZIPCode
FROM ({CLEAN_SELLERS_SQL})
"""
