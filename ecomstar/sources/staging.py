"""The raw (staged) input tables of the warehouse, one Parquet table per name in a folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

ORDERS = "order_dataset"
ORDER_ITEMS = "order_item_dataset"
PAYMENTS = "payment_dataset"
FEEDBACK = "feedback_dataset"
USERS = "user_dataset"
SELLERS = "seller_dataset"
PRODUCTS = "products_dataset"
ORDER_BATCH_TEXT = "order_batch_text"
API_PAYLOADS = "api_payloads"

WAREHOUSE_INPUTS = (ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK, USERS, SELLERS, PRODUCTS)

_ORDER_TEXT = (
    "order_id string, user_name string, order_status string, order_date string, order_approved_date string, "
    "pickup_date string, delivered_date string, estimated_time_delivery string"
)

# Column layout of each staged table.  Reading with a declared schema skips footer sampling on
# the driver and makes a drifted file fail loudly instead of silently changing types.
STAGED_SCHEMAS = {
    ORDERS: (
        "order_id string, user_name string, order_status string, order_date timestamp_ntz, "
        "order_approved_date timestamp_ntz, pickup_date timestamp_ntz, delivered_date timestamp_ntz, "
        "estimated_time_delivery timestamp_ntz, ingested_at timestamp_ntz"
    ),
    ORDER_ITEMS: (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "pickup_limit_date timestamp_ntz, price double, shipping_cost double"
    ),
    PAYMENTS: (
        "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
        "payment_value double"
    ),
    FEEDBACK: (
        "feedback_id string, order_id string, feedback_score bigint, feedback_form_sent_date timestamp_ntz, "
        "feedback_answer_date timestamp_ntz, ingest_seq bigint"
    ),
    USERS: (
        "user_name string, customer_zip_code bigint, customer_city string, customer_state string, ingest_seq bigint"
    ),
    SELLERS: "seller_id string, seller_zip_code bigint, seller_city string, seller_state string",
    PRODUCTS: (
        "product_id string, product_category string, product_name_lenght bigint, "
        "product_description_lenght bigint, product_photos_qty bigint, product_weight_g bigint, "
        "product_length_cm bigint, product_height_cm bigint, product_width_cm bigint"
    ),
    ORDER_BATCH_TEXT: f"source_file string, line_no bigint, {_ORDER_TEXT}",
    API_PAYLOADS: "request_id bigint, endpoint string, requested_at timestamp_ntz, status_code int, body string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files), with the declared
    schema when the table is one of the staged inputs."""
    reader = spark.read
    if name in STAGED_SCHEMAS:
        reader = reader.schema(STAGED_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class StagedTables(Mapping):
    """Staged tables of one folder, each opened on first use."""

    def __init__(self, spark: SparkSession, folder: str, names=WAREHOUSE_INPUTS):
        self._spark, self._folder, self._names = spark, folder, tuple(names)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._folder, name)
        return self._open[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_inputs(spark: SparkSession, folder: str, names=WAREHOUSE_INPUTS) -> StagedTables:
    """The staged tables of one folder by name, opened lazily."""
    return StagedTables(spark, folder, names)
