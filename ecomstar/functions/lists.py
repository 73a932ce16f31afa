"""Ordered string aggregates.

Spark's ``collect_list`` gives no order guarantee, so every list is sorted explicitly: by value,
or by an arrival-order column carried next to the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def _ref(col: Column | str) -> str | None:
    return "`" + col.replace("`", "``") + "`" if isinstance(col, str) else None


def sorted_join(col: Column | str, sep: str = SEPARATOR) -> Column:
    """Aggregate: all values of the group (repeats kept) sorted by code point and joined."""
    ref = _ref(col)
    if ref:
        return F.expr(f"array_join(sort_array(collect_list({ref})), '{sep}')")
    return F.array_join(F.sort_array(F.collect_list(col)), sep)


def sorted_number_join(col: Column | str, sep: str = SEPARATOR) -> Column:
    """Aggregate: all numbers of the group sorted numerically, then written as text and joined."""
    ref = _ref(col)
    if ref:
        return F.expr(f"array_join(transform(sort_array(collect_list({ref})), x -> CAST(x AS STRING)), '{sep}')")
    return F.array_join(F.transform(F.sort_array(F.collect_list(col)), lambda x: x.cast("string")), sep)


def first_seen_join_sql(pairs: str, sep: str = SEPARATOR) -> str:
    """SQL text of ``first_seen_join`` over the SQL expression ``pairs``."""
    return f"array_join(transform(array_sort(collect_list({pairs})), p -> p.value), '{sep}')"


def first_seen_join(pairs: Column | str, sep: str = SEPARATOR) -> Column:
    """Aggregate over ``struct(seq, value)`` pairs: values in ascending ``seq`` order, joined.

    Callers reduce each distinct value to its first ``seq`` beforehand, which both makes the
    values distinct and keeps the collected list as short as the answer itself.  A string
    argument is taken as SQL text.
    """
    if isinstance(pairs, str):
        return F.expr(first_seen_join_sql(pairs, sep))
    return F.array_join(F.transform(F.array_sort(F.collect_list(pairs)), lambda p: p["value"]), sep)
