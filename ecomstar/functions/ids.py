"""Text ids as shorter binary ones, for steps that shuffle many rows by their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def short_id(column: str) -> Column:
    """A binary value that is equal for equal ids only, and NULL for NULL.

    32 hexadecimal digits at the end of an id take 16 bytes; shuffles compress such digits hardly at
    all.  Any other id keeps its bytes.  ``long_id`` gives the id back.
    """
    c = f"`{column}`"
    digits = f"right({c}, 32)"
    return F.expr(
        f"CASE WHEN length({c}) >= 32 AND lower(hex(unhex({digits}))) = {digits} "
        f"THEN concat(X'01', unhex({digits}), CAST(left({c}, length({c}) - 32) AS BINARY)) "
        f"ELSE concat(X'00', CAST({c} AS BINARY)) END"
    )


def long_id(column: str) -> Column:
    """The text id of a ``short_id``."""
    c = f"CAST(`{column}` AS BINARY)"
    return F.expr(
        f"CASE WHEN substring({c}, 1, 1) = X'01' THEN concat(CAST(substring({c}, 18) AS STRING), lower(hex(substring({c}, 2, 16)))) "
        f"ELSE CAST(substring({c}, 2) AS STRING) END"
    )


def with_short_ids(table: DataFrame, *columns: str) -> DataFrame:
    """``table`` with the ids in ``columns`` shortened."""
    return table.withColumns({column: short_id(column) for column in columns})
