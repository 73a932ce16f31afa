"""Data-quality checks that report violations instead of enforcing constraints.

Spark tables carry no key constraints, so key and width rules are checked by jobs that return
the offending values.  Each check is a small number of aggregations.  The fact's references are
counted per value first.  Those to the five dimensions are then joined where they were counted, so
each id is shuffled once; those to calendar and clock have few values and are checked together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomstar.operators.fact import DATE_KEY_COLUMNS, TIME_KEY_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or occur more than once.

    ``tables`` maps a table name to (table, key column).  Returns ``table_name, key_column,
    key_value, occurrences``; an empty result means every key holds.
    """
    frames = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counts.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("_k").cast("string").alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def star_primary_keys(star_tables: dict[str, DataFrame], date_d: DataFrame, times_d: DataFrame) -> dict:
    """The seven keyed tables of the star, in the form ``check_primary_keys`` takes."""
    return {
        "dim_users": (star_tables["dim_users"], "UserID"),
        "dim_feedbacks": (star_tables["dim_feedbacks"], "FeedbackID"),
        "dim_payments": (star_tables["dim_payments"], "PaymentID"),
        "dim_products": (star_tables["dim_products"], "ProductID"),
        "dim_sellers": (star_tables["dim_sellers"], "SellerID"),
        "date_d": (date_d, "DateKey"),
        "times_d": (times_d, "TimeKey"),
    }


# The fact's id columns and their dimensions, whose key columns have the same names.
ID_REFERENCES = (
    ("UserID", "dim_users"),
    ("ProductID", "dim_products"),
    ("SellerID", "dim_sellers"),
    ("PaymentID", "dim_payments"),
    ("FeedbackID", "dim_feedbacks"),
)


def check_foreign_keys(
    fact: DataFrame, dims: dict[str, DataFrame], date_d: DataFrame, times_d: DataFrame
) -> DataFrame:
    """Non-NULL fact references without a dimension row, with the number of fact rows holding
    each missing value.  Returns ``fact_column, missing_value, fact_rows``."""
    def missing_ids(column: str, dim: str) -> DataFrame:
        value = F.col(column).cast("string").alias("missing_value")
        counted = fact.select(value).where("missing_value IS NOT NULL").groupBy("missing_value").agg(F.count(F.lit(1)).alias("fact_rows"))
        missing = counted.join(dims[dim].select(F.col(column).alias("missing_value")), "missing_value", "left_anti")
        return missing.select(F.lit(column).alias("fact_column"), "missing_value", "fact_rows")

    refs = [
        *[(c, "date_d") for c in DATE_KEY_COLUMNS],
        *[(c, "times_d") for c in TIME_KEY_COLUMNS],
    ]
    stacked = fact.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("fact_column"), F.lit(d).alias("dim"), F.col(c).cast("string").alias("v"))
                    for c, d in refs
                ]
            )
        ).alias("r")
    ).select("r.*").where(F.col("v").isNotNull())
    # Map-side combine first: one row per distinct referenced value instead of per fact row.
    counted = stacked.groupBy("fact_column", "dim", "v").agg(F.count(F.lit(1)).alias("fact_rows"))
    keys = _union(
        [
            date_d.select(F.lit("date_d").alias("dim"), F.col("DateKey").cast("string").alias("v")),
            times_d.select(F.lit("times_d").alias("dim"), F.col("TimeKey").cast("string").alias("v")),
        ]
    )
    missing_times = counted.join(keys, ["dim", "v"], "left_anti").select("fact_column", F.col("v").alias("missing_value"), "fact_rows")
    return _union([*[missing_ids(column, dim) for column, dim in ID_REFERENCES], missing_times])


# Declared widths (characters) of the fact's text columns and the users' city.
FACT_COLUMN_LIMITS = (
    ("OrderID", 255),
    ("UserID", 255),
    ("ProductID", 255),
    ("SellerID", 255),
    ("PaymentID", 255),
    ("FeedbackID", 255),
    ("UserState", 70),
    ("OrderStatus", 20),
    ("DeliveryDelayCheck", 6),
)
USER_COLUMN_LIMITS = (("UserCity", 255),)


def _limit_counts(df: DataFrame, table: str, limits) -> DataFrame:
    counts = df.agg(
        *[F.count_if(F.length(c) > n).alias(f"_{i}") for i, (c, n) in enumerate(limits)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(n).cast("int").alias("max_length"),
                F.col(f"_{i}").cast("bigint").alias("over_limit"),
            )
            for i, (c, n) in enumerate(limits)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def check_column_limits(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Values longer than their declared width: one row per checked column, zeros included."""
    return _limit_counts(fact, "fact_order_items", FACT_COLUMN_LIMITS).unionByName(
        _limit_counts(dim_users, "dim_users", USER_COLUMN_LIMITS)
    )


# ---- staging validation ----------------------------------------------------------------------

# First (key) column of each staged table.
STAGED_KEYS = {
    "order_dataset": "order_id",
    "order_item_dataset": "order_id",
    "payment_dataset": "order_id",
    "feedback_dataset": "feedback_id",
    "user_dataset": "user_name",
    "seller_dataset": "seller_id",
    "products_dataset": "product_id",
}

# (rule, child table, child column, parent table, parent column)
STAGED_REFERENCES = (
    ("orphan_order", "order_item_dataset", "order_id", "order_dataset", "order_id"),
    ("orphan_order", "payment_dataset", "order_id", "order_dataset", "order_id"),
    ("orphan_order", "feedback_dataset", "order_id", "order_dataset", "order_id"),
    ("orphan_user", "order_dataset", "user_name", "user_dataset", "user_name"),
    ("orphan_product", "order_item_dataset", "product_id", "products_dataset", "product_id"),
    ("orphan_seller", "order_item_dataset", "seller_id", "seller_dataset", "seller_id"),
)


def staging_violations(inputs: dict[str, DataFrame]) -> DataFrame:
    """Every offending staged row, tagged: ``table_name, rule, row`` (the row as JSON text).

    blank_key: key NULL or blank; exact_repeat: copies of a fully identical row beyond the
    first; orphan_*: a reference with no parent row (exact comparison).
    """
    frames = []
    for table, key in STAGED_KEYS.items():
        df = inputs[table]
        # One grouping of identical rows serves both rules: a blank-key group yields all its
        # rows, a repeated group yields its copies beyond the first.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        row = F.to_json(F.struct(*df.columns)).alias("row")
        blank = F.col(key).isNull() | (F.trim(F.col(key).cast("string")) == "")
        frames.append(
            groups.where(blank)
            .select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
            .select(F.lit(table).alias("table_name"), F.lit("blank_key").alias("rule"), row)
        )
        frames.append(
            groups.where(F.col("_n") > 1)
            .select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
            .select(F.lit(table).alias("table_name"), F.lit("exact_repeat").alias("rule"), row)
        )
    for rule, child, ccol, parent, pcol in STAGED_REFERENCES:
        c, p = inputs[child], inputs[parent].select(F.col(pcol).alias("_parent")).distinct()
        orphans = c.join(p, c[ccol] == p["_parent"], "left_anti")
        frames.append(
            orphans.select(F.lit(child).alias("table_name"), F.lit(rule).alias("rule"), F.to_json(F.struct(*c.columns)).alias("row"))
        )
    return _union(frames)


def staging_rule_pairs() -> list[tuple[str, str]]:
    pairs = [(t, "blank_key") for t in STAGED_KEYS] + [(t, "exact_repeat") for t in STAGED_KEYS]
    pairs += [(child, rule) for rule, child, *_ in STAGED_REFERENCES]
    return pairs


def count_violations(violations: DataFrame) -> DataFrame:
    """One row per (table, rule) checked, with the number of offending rows, zeros included."""
    spark = violations.sparkSession
    pairs = spark.createDataFrame(staging_rule_pairs(), "table_name string, rule string")
    counts = violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return pairs.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )
