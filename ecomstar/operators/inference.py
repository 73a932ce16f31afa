"""Type inference and coercion of all-text tables (text exports and CSV folders).

A column is numeric when any of its values is a decimal number: bigint if every such number is
whole and fits, double otherwise.  Failing that it is a timestamp if any value parses in an accepted
layout, else text.  One aggregation over all columns computes the profile, so inferring a wide
table costs one pass and collects one row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomstar.functions.parsing import is_decimal_number, null_if_missing, parse_timestamp

BIGINT, DOUBLE, TIMESTAMP, STRING = "bigint", "double", "timestamp_ntz", "string"


def _as_double(v: Column) -> Column:
    return F.when(is_decimal_number(v), v.try_cast("double"))


def _is_whole(v: Column) -> Column:
    d = _as_double(v)
    return d.isNotNull() & (F.abs(d) < F.lit(2.0**63)) & (d == F.floor(d))


def profile(df: DataFrame, columns: list[str], layouts: Sequence[str] = (), texts: Collection[str] = ()) -> DataFrame:
    """One row per column: all rows, and counts of present values, numbers, numbers that are no
    bigint, and parsable timestamps.  Columns in ``texts`` are known to be text: nothing is parsed in
    them, and the last three counts are 0."""
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(columns):
        v = null_if_missing(F.col(c).cast("string"))
        if c in texts:
            aggs += [F.count(v).alias(f"p{i}"), *[F.lit(0).cast("bigint").alias(f"{kind}{i}") for kind in "nft"]]
            continue
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(is_decimal_number(v)).alias(f"n{i}"),
            F.count_if(is_decimal_number(v) & ~_is_whole(v)).alias(f"f{i}"),
            F.count_if(parse_timestamp(v, layouts).isNotNull()).alias(f"t{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"p{i}").alias("present"),
                F.col(f"n{i}").alias("numbers"),
                F.col(f"f{i}").alias("fractions"),
                F.col(f"t{i}").alias("timestamps"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.explode(rows).alias("r")).select("r.*")


def column_report(
    df: DataFrame, columns: list[str] | None = None, mode: str = "any", overrides: dict[str, str] | None = None, layouts: Sequence[str] = ()
) -> DataFrame:
    """``column_name, column_type, row_count, missing`` for each column (types as in
    ``infer_schema``); missing are the values that are absent or do not parse in that type."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    cols = columns or df.columns
    p = profile(df, cols, layouts, texts=[c for c, type_name in (overrides or {}).items() if type_name == STRING])
    if mode == "any":
        numeric, temporal = F.col("numbers") > 0, F.col("timestamps") > 0
    else:
        numeric = (F.col("present") > 0) & (F.col("numbers") == F.col("present"))
        temporal = (F.col("present") > 0) & (F.col("timestamps") == F.col("present"))
    inferred = (
        F.when(numeric, F.when(F.col("fractions") > 0, DOUBLE).otherwise(BIGINT))
        .when(temporal, TIMESTAMP)
        .otherwise(STRING)
    )
    for name, type_name in (overrides or {}).items():
        inferred = F.when(F.col("column_name") == name, F.lit(type_name)).otherwise(inferred)
    parsed = F.when(F.col("column_type").isin(BIGINT, DOUBLE), F.col("numbers")).when(F.col("column_type") == TIMESTAMP, F.col("timestamps")).otherwise(F.col("present"))
    return p.withColumn("column_type", inferred).select("column_name", "column_type", F.col("rows").alias("row_count"), (F.col("rows") - parsed).alias("missing"))


def infer_schema(
    df: DataFrame, columns: list[str] | None = None, mode: str = "any", overrides: dict[str, str] | None = None, layouts: Sequence[str] = ()
) -> DataFrame:
    """``column_name, inferred_type`` for each column, one of bigint, double, timestamp_ntz or
    string (lazy; one aggregation when evaluated).

    ``mode='any'``: one number makes a column numeric (and its other text 0), one parsable
    value makes it a timestamp.  ``mode='all'``: a column is numeric or a timestamp only when
    every present value is, so stray text never turns into zeros.  ``overrides`` pins the type
    of named columns, for instance ids that must stay text; ``layouts`` are further timestamp
    layouts (see ``parse_timestamp``).
    """
    return column_report(df, columns, mode, overrides, layouts).select("column_name", F.col("column_type").alias("inferred_type"))


def inferred_types(
    df: DataFrame, columns: list[str] | None = None, mode: str = "any", overrides: dict[str, str] | None = None
) -> dict[str, str]:
    """Run ``infer_schema`` and return it as a dict (collects one row per column)."""
    return {r["column_name"]: r["inferred_type"] for r in infer_schema(df, columns, mode, overrides).collect()}


def coerce_value(col: Column | str, type_name: str, layouts: Sequence[str] = ()) -> Column:
    """Cast one text column: missing or bad numbers become 0, bad timestamps NULL, missing
    strings ''; other text is kept as is."""
    v = null_if_missing(F.col(col).cast("string") if isinstance(col, str) else col)
    if type_name == BIGINT:
        return F.coalesce(
            F.when(is_decimal_number(v), v.try_cast("decimal(38,10)").try_cast("bigint")), F.lit(0).cast("bigint")
        )
    if type_name == DOUBLE:
        return F.coalesce(_as_double(v), F.lit(0.0))
    if type_name == TIMESTAMP:
        return parse_timestamp(v, layouts)
    return F.coalesce(v, F.lit(""))


def coerce_and_fill(df: DataFrame, schema: dict[str, str], layouts: Sequence[str] = ()) -> DataFrame:
    """Cast the columns named in ``schema`` to their types; other columns pass through."""
    return df.select(
        *[coerce_value(c, schema[c], layouts).alias(c) if c in schema else F.col(c) for c in df.columns]
    )


def coerce_date_columns(df: DataFrame) -> DataFrame:
    """Parse every column whose lower-cased name contains ``_date`` as a timestamp; failures
    and missing values become NULL, other columns are unchanged."""
    return df.select(
        *[
            parse_timestamp(F.col(c).cast("string")).alias(c) if "_date" in c.lower() else F.col(c)
            for c in df.columns
        ]
    )
