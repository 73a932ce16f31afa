"""Bulk load of text exports into a typed staging table."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomstar.operators.inference import STRING, coerce_and_fill, column_report, inferred_types
from ecomstar.sources.csv import SEQUENCE, csv_tables
from ecomstar.sources.staging import STAGED_SCHEMAS, WAREHOUSE_INPUTS
from ecomstar.sources.tables import ensure_namespace, table_replace

log = logging.getLogger(__name__)

PASS_THROUGH = ("source_file", "line_no", "table_name", "_seq")


def full_load(
    text: DataFrame,
    namespace: str,
    table: str,
    location: str | None = None,
    mode: str = "any",
    overrides: dict[str, str] | None = None,
) -> tuple[str, dict[str, str]]:
    """Infer one type per column over all lines, cast every line to it and (re)create the
    staging table ``namespace.table``.  Returns the table name and the inferred schema, which
    is also logged.  Bookkeeping columns (file, line, sequence) pass through unchanged;
    ``mode`` and ``overrides`` are as in ``infer_schema``."""
    columns = [c for c in text.columns if c not in PASS_THROUGH]
    schema = inferred_types(text, columns, mode, overrides)
    log.info("inferred schema for %s.%s: %s", namespace, table, schema)
    typed = coerce_and_fill(text, schema)
    return table_replace(typed, namespace, table, location), schema


# Ids that stay text even where all of them look like numbers.
ID_COLUMNS = ("order_id", "user_name", "product_id", "seller_id", "feedback_id")


def table_names(stems: Iterable[str]) -> dict[str, str]:
    """A catalog table name for each file stem: signs other than letters, digits and ``_`` become
    ``_``, and names that would then coincide (in any case) get further ones."""
    names: dict[str, str] = {}
    for stem in stems:
        name = re.sub(r"[^A-Za-z0-9_]", "_", stem)
        while name.lower() in {taken.lower() for taken in names.values()}:
            name += "_"
        names[stem] = name
    return names


def staging_folder_load(
    spark: SparkSession, folder: str, namespace: str, location: str | None = None, text_columns: Sequence[str] = ID_COLUMNS, layouts: Sequence[str] = ()
) -> DataFrame:
    """Load every CSV file of ``folder`` into a typed staging table named after it (see ``table_names``).

    Each file has its own columns and types: they are inferred as in ``full_load``, except for
    ``text_columns``, and ``layouts`` adds timestamp layouts.  Tables of an earlier load are
    replaced.  Returns ``table_name, column_name, column_type, row_count, missing``: one row per
    file and column, where missing counts the values that are absent or did not parse.
    """
    ensure_namespace(spark, namespace, location)
    reports = []
    tables = csv_tables(spark, folder)
    names = table_names(tables)
    for name, text in tables.items():
        text = text.drop(SEQUENCE)
        report = column_report(text, overrides={c: STRING for c in text_columns if c in text.columns}, layouts=layouts).collect()
        types = {r["column_name"]: r["column_type"] for r in report}
        log.info("inferred schema for %s.%s: %s", namespace, names[name], types)
        table_replace(coerce_and_fill(text, types, layouts), namespace, names[name])
        reports += [(name, *r) for r in report]
    return spark.createDataFrame(reports, "table_name string, column_name string, column_type string, row_count bigint, missing bigint")


def loaded_inputs(spark: SparkSession, namespace: str) -> Mapping[str, DataFrame]:
    """The warehouse's inputs from the staging tables of ``namespace``, in their declared types.

    Inferred types differ from the declared ones where, say, all prices are whole numbers.  What
    does not convert becomes NULL.
    """

    def declared(name: str) -> DataFrame:
        table, schema = spark.table(f"`{namespace}`.`{name}`"), spark.createDataFrame([], STAGED_SCHEMAS[name]).schema
        have = set(table.columns)
        return table.select(*[(F.col(f.name) if f.name in have else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema])

    return {name: declared(name) for name in WAREHOUSE_INPUTS}
