"""How the load stage leaves its tables: missing numbers are 0 and missing strings ''."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as an exact decimal and turned into a double at the end, so a total does not
# depend on how rows were split over tasks.  Six decimals hold every cent value exactly.
MONEY = "decimal(24,6)"


def fill_staged(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace NULL numbers by 0 and NULL strings by ''; timestamps and ``keep`` stay as they are.

    Built as one ``selectExpr`` so even a wide table is a single projection parsed on the JVM.
    """
    exprs = []
    for field in df.schema.fields:
        q = "`" + field.name.replace("`", "``") + "`"
        if field.name in keep:
            exprs.append(q)
        elif isinstance(field.dataType, T.StringType):
            exprs.append(f"coalesce({q}, '') AS {q}")
        elif isinstance(field.dataType, (T.IntegralType, T.FractionalType)):
            exprs.append(f"coalesce({q}, CAST(0 AS {field.dataType.simpleString()})) AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def money_sum(col: str) -> F.Column:
    """Aggregate: exact sum of a money column, as a double."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")
