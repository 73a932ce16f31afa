"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ecomstar.session import new_run_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives later joins a plain table whose
    skewed partitions adaptive execution can split.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


Model = TypeVar("Model")


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a fitted model; tasks get it by calling the result.

    It travels with its class, so executors need not have this package, and each worker opens it
    once for all of its tasks.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def get() -> Model:
        if not hasattr(packed, "opened"):
            packed.opened = cloudpickle.loads(packed.value)
        return packed.opened

    return get
