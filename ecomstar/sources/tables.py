"""Catalog tables: read whole, replace, and append with casting to the stored types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table whole: every row, every column, types unchanged."""
    return spark.table(name)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace (database) when it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{where}")


def table_replace(
    df: DataFrame, namespace: str, table: str, location: str | None = None, fmt: str = "parquet"
) -> str:
    """Create ``namespace`` if absent, drop ``namespace.table`` and recreate it with ``df``'s
    rows and schema.  Returns the qualified table name."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace, location)
    qualified = f"{_quote(namespace)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "parquet":  # most columns are ids in hexadecimal digits, which the default codec hardly shrinks
        writer = writer.option("compression", "zstd")
    writer.saveAsTable(qualified)
    return qualified


def table_rewrite(df: DataFrame, namespace: str, table: str) -> str:
    """``table_replace`` for rows that are read from the very table they replace: they are written
    beside it first.  Returns the qualified table name."""
    spark = df.sparkSession
    written = table_replace(df, namespace, f"{table}_rewritten")
    qualified = f"{_quote(namespace)}.{_quote(table)}"
    spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {qualified}")
    return qualified


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to their types; a column ``df``
    lacks becomes NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_append(df: DataFrame, qualified_table: str) -> None:
    """Append ``df`` to an existing table, casting columns by name to the table's types.
    Existing rows are not touched; appending the same rows twice stores them twice."""
    spark = df.sparkSession
    target = spark.table(qualified_table).schema
    conform_to(df, target).write.insertInto(qualified_table)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table whole, split into ``num_partitions`` range queries on a numeric
    ``partition_column`` so the executors fetch it in parallel.  The bounds only shape the
    ranges; rows outside them are still read (by the first and last range)."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
