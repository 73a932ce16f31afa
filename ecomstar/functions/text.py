"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A letter run or a run of anything else; \p{L} counts accented letters as letters.
_RUNS = r"(\p{L}+|\P{L}+)"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Text made only of letters and spaces: there, title case is exactly ``initcap`` (words start
# after a space), which runs inside generated code.  Anything else takes the run-by-run path.
_LETTERS_AND_SPACES = r"^[\p{L} ]*$"


def title_case_sql(expr: str) -> str:
    """SQL text of ``title_case`` applied to the SQL expression ``expr``."""
    runs = _RUNS.replace("\\", "\\\\")
    simple = _LETTERS_AND_SPACES.replace("\\", "\\\\")
    by_runs = (
        f"array_join(transform(regexp_extract_all({expr}, '{runs}', 1), "
        "w -> concat(upper(substring(w, 1, 1)), lower(substring(w, 2)))), '')"
    )
    return f"CASE WHEN {expr} RLIKE '{simple}' THEN initcap({expr}) ELSE {by_runs} END"


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Any non-letter ends a run, so ``KAB. TOLI-TOLI`` becomes ``Kab. Toli-Toli`` (Spark's
    ``initcap`` only starts words after a space).  NULL stays NULL, '' stays ''.
    """
    if isinstance(col, str):
        return F.expr(title_case_sql(quote(col)))
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def snake_to_title_sql(expr: str) -> str:
    return title_case_sql(f"translate({expr}, '_', ' ')")


def snake_to_title(col: Column | str) -> Column:
    """``bed_bath_table`` -> ``Bed Bath Table``: underscores to spaces, then title case."""
    if isinstance(col, str):
        return F.expr(snake_to_title_sql(quote(col)))
    return title_case(F.translate(col, "_", " "))
