"""DuckDB spellings of the lenient text parsing rules, shared by the reference SQL."""

from __future__ import annotations

from ecomstar.functions.parsing import DAY_FIRST_TIMESTAMP, DECIMAL_NUMBER, ISO_TIMESTAMP, MISSING_TOKENS

MISSING_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing_sql(x: str) -> str:
    """NULL for a missing token, else the text."""
    return f"CASE WHEN {x} IN ({MISSING_LIST}) THEN NULL ELSE {x} END"


def number_sql(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{DECIMAL_NUMBER}'), false)"


def timestamp_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '{ISO_TIMESTAMP}') THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_full_match({x}, '{DAY_FIRST_TIMESTAMP}') THEN "
        f"try_cast(regexp_replace({x}, '{DAY_FIRST_TIMESTAMP}', '\\3-\\2-\\1 \\4:\\5:00') AS TIMESTAMP) END"
    )
