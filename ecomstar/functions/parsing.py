"""Lenient parsing of text exports: missing tokens, decimal numbers and timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in the text exports (compared exactly, untrimmed); an empty field
# or NULL is missing too.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted timestamp layouts: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss and dd/MM/yyyy HH:mm.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_FIRST_TIMESTAMP = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_missing(col: Column | str) -> Column:
    """NULL for a missing token, else the text unchanged."""
    c = _c(col)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_decimal_number(col: Column | str) -> Column:
    """True when the text is a plain decimal number (no hex, no 'NaN', no '1d')."""
    return F.coalesce(_c(col).rlike(DECIMAL_NUMBER), F.lit(False))


def _parse_layout(c: Column, layout: str) -> Column:
    """Parse a caller's layout; the text is read as UTC and its distance from 1970 added up, so the
    session's time zone does not matter."""
    instant = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(f"{layout} XXX"))
    since_1970 = F.make_dt_interval(secs=F.unix_micros(instant).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970


def parse_timestamp(col: Column | str, layouts: Sequence[str] = ()) -> Column:
    """Parse one of the accepted layouts to ``timestamp_ntz``.

    Anything else, or an impossible value such as ``2017-13-45 10:00:00``, gives NULL.  The
    layouts are checked with a pattern first and then cast, so no time zone is involved.
    ``layouts`` names further ones as Spark datetime patterns, such as ``MMM d, yyyy HH:mm:ss``;
    they are tried in turn where the accepted layouts fail.
    """
    c = _c(col)
    iso = F.regexp_replace(c, "T", " ")
    day_first = F.regexp_replace(c, DAY_FIRST_TIMESTAMP, "$3-$2-$1 $4:$5:00")
    parsed = (
        F.when(c.rlike(ISO_TIMESTAMP), iso.try_cast("timestamp_ntz"))
        .when(c.rlike(DAY_FIRST_TIMESTAMP), day_first.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
    return F.coalesce(parsed, *[_parse_layout(c, layout) for layout in layouts]) if layouts else parsed
