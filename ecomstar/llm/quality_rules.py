"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per
failed rule, so a policy (a named set of rules) is a bit mask: applying another version of it, or
asking what a single rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"  # bytes 0x20 and 0x09 to 0x0D

# rule name -> condition under which a document fails it, over the measurements below
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "10 * n_exclamations > 3 * n_words",
}
# policy version -> the rules that reject a document
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "duplicate_lines"),
    "v2": tuple(RULES),
}
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def words_of(text: Column) -> Column:
    """The words of a text: what stands between blanks and the control characters 9 to 13."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def rule_mask(rules: Sequence[str], names: Sequence[str] = tuple(RULES)) -> int:
    """The bits of the given rules; a rule's bit is its place among ``names``."""
    return sum(1 << list(names).index(rule) for rule in set(rules))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of ``MEASURES`` (all bigint) to every document.

    A null text counts as empty: all measurements are 0.  Columns of the same names are replaced.
    ``n_repeat_words`` counts the words that lie in a three-word window found at least twice in
    the text.  Windows are hashed to 64 bits; hash and position are packed into one number, so a
    plain sort of numbers brings equal windows together inside the row, without a shuffle.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    step = documents.select(
        F.struct("*").alias("_row"),
        words_of(full).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(full, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(full) - F.length(F.regexp_replace(full, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.length(full) - F.length(F.replace(full, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    step = step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            # bits that a window's position needs; the others hold its hash
            "_bits": F.length(F.bin(F.size("_words"))),
            "_windows": F.expr(
                "IF(size(_words) < 3, CAST(array() AS array<bigint>), transform(sequence(0, size(_words) - 3),"
                " i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2))))"
            ),
        }
    )
    step = step.withColumn(
        "_sorted",
        F.expr(  # most texts repeat no window and need no sort
            """IF(size(array_distinct(_windows)) = size(_windows), CAST(array() AS array<bigint>),
                 sort_array(transform(_windows, (h, i) -> shiftleft(h, _bits) | CAST(i AS bigint))))"""
        ),
    )
    step = step.withColumn(
        "_starts",
        F.expr(
            """sort_array(transform(
                 filter(_sorted, (x, i) -> coalesce(
                   shiftright(get(_sorted, i - 1), _bits) = shiftright(x, _bits), false) OR coalesce(
                   shiftright(get(_sorted, i + 1), _bits) = shiftright(x, _bits), false)),
                 x -> x & (shiftleft(1L, _bits) - 1)))"""
        ),
    )
    step = step.withColumn(
        "n_repeat_words",
        F.expr(
            """aggregate(_starts, named_struct('last', -3L, 'n', 0L),
                 (a, s) -> named_struct('last', s, 'n', a.n + least(3L, s - a.last)), a -> a.n)"""
        ),
    )
    # A filter on a generated column stays above the generator.  Below it, the filter would hold copies
    # of the expressions above inside one another, and work through them anew for every window.
    others = [F.col("_row")[column].alias(column) for column in documents.columns if column not in MEASURES]
    return step.select(*others, F.inline_outer(F.array(F.struct(*MEASURES))))


def rule_ledger(documents: DataFrame, rules: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Documents with their measurements and ``failed_rules``, one bit per failed rule."""
    conditions = (rules or RULES).values()
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, condition in enumerate(conditions)]
    return measure(documents, text).withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def passes(mask: int, failed: str = "failed_rules") -> Column:
    """Whether a document of the ledger fails none of the rules in ``mask``."""
    return F.col(failed).bitwiseAND(F.lit(mask).cast("long")) == 0


def ablation(ledger: DataFrame, policies: dict[str, Sequence[str]] | None = None, rules: Sequence[str] = tuple(RULES)) -> DataFrame:
    """What each rule costs under each policy, from one pass over the ledger.

    One row per policy and rule: ``n_documents``, ``n_failed`` (documents that fail the rule),
    ``n_only`` (documents rejected by this rule alone, which dropping it would bring back) and
    ``n_kept``.  The ledger is first reduced to one row per distinct bit pattern.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    rows = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(1 << list(rules).index(rule)).cast("long").alias("bit"),
            F.lit(rule_mask(members, rules)).cast("long").alias("mask"),
        )
        for policy, members in (policies or POLICIES).items()
        for rule in members
    ]
    failed = F.col("failed_rules")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return (
        patterns.select("failed_rules", "n", F.inline(F.array(*rows)))
        .groupBy("policy", "rule")
        .agg(
            F.sum("n").alias("n_documents"),
            count(failed.bitwiseAND(F.col("bit")) != 0)("n_failed"),
            count(failed.bitwiseAND(F.col("mask")) == F.col("bit"))("n_only"),
            count(failed.bitwiseAND(F.col("mask")) == 0)("n_kept"),
        )
    )
