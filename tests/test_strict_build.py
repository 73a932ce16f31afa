"""A strict star build checks every key before it touches a table."""

import os

import pytest
from pyspark.sql import functions as F

from ecomstar.plans import warehouse
from ecomstar.session import new_run_dir
from ecomstar.sources import staging


def test_strict_build_with_orphans_leaves_earlier_tables_unchanged(spark, data_root):
    staged = staging.read_inputs(spark, os.path.join(data_root, "sf0.001"))
    names = ("order", "order_item", "payment", "feedback", "user", "seller", "products")
    inputs = {f"{name}_dataset": staged[f"{name}_dataset"] for name in names}
    lost = inputs["order_item_dataset"].agg(F.min("seller_id")).first()[0]
    inputs["seller_dataset"] = inputs["seller_dataset"].where(F.col("seller_id") != lost)
    run = new_run_dir(spark, "strict")
    namespace = os.path.basename(run).replace("-", "_")
    warehouse.build_intermediate_layer(spark, inputs, namespace, f"{run}/db")

    def content():
        spark.catalog.clearCache()
        hashed = lambda name: spark.table(f"{namespace}.{name}").select(F.xxhash64("*").cast("decimal(38,0)").alias("h"))
        return {name: tuple(hashed(name).agg(F.count("*"), F.sum("h")).first()) for name in warehouse.STAR_TABLES}

    warehouse.build_star_schema(spark, namespace, namespace)
    before = content()
    assert before["fact_order_items"][0] > 0
    with pytest.raises(warehouse.KeyViolationError, match="without a dimension row"):
        warehouse.build_star_schema(spark, namespace, namespace, strict=True)
    assert content() == before
    warehouse.build_star_schema(spark, namespace, namespace)
    assert content() == before
