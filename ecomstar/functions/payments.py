"""Payment method buckets of the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased payment type -> dashboard bucket; every other value (including joined lists such
# as 'Voucher, Voucher') is 'Others'.
PAYMENT_BUCKETS = {"credit card": "Credit Card", "blipay": "Blipay", "voucher": "Voucher"}
OTHER_BUCKET = "Others"


def payment_bucket(col: Column | str) -> Column:
    """Bucket a (title-cased, possibly joined) payment type, ignoring case but not spaces."""
    lowered = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for raw, label in PAYMENT_BUCKETS.items():
        expr = (F.when if expr is None else expr.when)(lowered == F.lit(raw), F.lit(label))
    return expr.otherwise(F.lit(OTHER_BUCKET))
