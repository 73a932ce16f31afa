"""Calendar and clock keys computed directly from timestamps.

The calendar and clock dimensions have one row per day and per minute without gaps, so looking
a timestamp up in them equals computing its key: ``yyyyMMdd`` for the day (NULL outside the
calendar range) and ``hour*10000 + minute*100`` for the minute.  Computing the keys avoids ten
joins per fact row.

The ``*_sql`` forms return SQL text, which a caller can combine into one ``selectExpr`` so a
wide projection is parsed once on the JVM instead of being assembled call by call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def date_key_sql(ts: str) -> str:
    c = _q(ts)
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + dayofmonth({c}) AS BIGINT)"


def in_calendar_date_key_sql(ts: str, start: dt.date, end: dt.date) -> str:
    c = _q(ts)
    return (
        f"CASE WHEN to_date({c}) BETWEEN DATE'{start.isoformat()}' AND DATE'{end.isoformat()}' "
        f"THEN {date_key_sql(ts)} END"
    )


def time_key_sql(ts: str) -> str:
    c = _q(ts)
    return f"CAST(hour({c}) * 10000 + minute({c}) * 100 AS BIGINT)"


def date_key(ts: str) -> Column:
    """``yyyyMMdd`` as a bigint, from the calendar date of a timestamp (no time-zone shift)."""
    return F.expr(date_key_sql(ts))


def in_calendar_date_key(ts: str, start: dt.date, end: dt.date) -> Column:
    """The date key when the timestamp's date lies in ``[start, end]``, else NULL."""
    return F.expr(in_calendar_date_key_sql(ts, start, end))


def time_key(ts: str) -> Column:
    """``hour*10000 + minute*100`` as a bigint; seconds are ignored."""
    return F.expr(time_key_sql(ts))
