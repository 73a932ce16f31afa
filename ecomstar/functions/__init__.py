"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from ecomstar.functions.keys import date_key, in_calendar_date_key, time_key
from ecomstar.functions.lists import first_seen_join, sorted_join, sorted_number_join
from ecomstar.functions.parsing import (
    MISSING_TOKENS,
    is_decimal_number,
    is_missing,
    null_if_missing,
    parse_timestamp,
)
from ecomstar.functions.payments import PAYMENT_BUCKETS, payment_bucket
from ecomstar.functions.text import snake_to_title, title_case

__all__ = [
    "MISSING_TOKENS",
    "PAYMENT_BUCKETS",
    "date_key",
    "first_seen_join",
    "in_calendar_date_key",
    "is_decimal_number",
    "is_missing",
    "null_if_missing",
    "parse_timestamp",
    "payment_bucket",
    "snake_to_title",
    "sorted_join",
    "sorted_number_join",
    "time_key",
    "title_case",
]
