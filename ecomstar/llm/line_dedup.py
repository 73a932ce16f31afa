"""Deleting runs of lines that repeat earlier ones.

Every line is a 64-bit id, and a document is a sequence of them.  Prefix doubling names the
sequence of 2, 4, 8, ... lines that starts at each place by combining the names of its halves, so
any run of lines is named by two overlapping sequences, and suffixes that begin with the same run
form one interval of equal names.  Only equality matters here, so names stand in for sorted ranks
and no global sort is needed.  The first run of each interval stays, later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomstar.llm.quality_rules import WHITE_SPACE
from ecomstar.llm.storage import stored

NO_LONGS = "CAST(array() AS array<bigint>)"


def _line_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """Per document (``_key``, ``_order``) the shortest runs of at least ``min_words`` words that
    start or end at each of its lines: ``run.name``, ``run.first`` and ``run.last`` line."""
    levels = max(1, (min_words - 1).bit_length())
    step = documents.withColumn("_places", F.expr("filter(sequence(0, size(_lines) - 1), i -> get(_lines, i) RLIKE '[^ \\\\t-\\\\r]')"))
    step = step.withColumn("_n", F.size("_places"))
    step = step.withColumns(
        {
            "_name0": F.expr("transform(_places, i -> xxhash64(get(_lines, i)))"),
            "_size0": F.transform("_places", lambda i: F.size(F.array_remove(F.split(F.get("_lines", i), WHITE_SPACE), "")).cast("long")),
        }
    )
    for level in range(1, levels):
        half, width = 1 << (level - 1), 1 << level
        spread = f"IF(_n < {width}, {NO_LONGS}, transform(sequence(0, _n - {width}), i -> {{}}))"
        name, size = f"_name{level - 1}", f"_size{level - 1}"
        step = step.withColumns(
            {
                f"_name{level}": F.expr(spread.format(f"xxhash64(get({name}, i), get({name}, i + {half}))")),
                f"_size{level}": F.expr(spread.format(f"get({size}, i) + get({size}, i + {half})")),
            }
        )
    step = step.select(
        "_key", "_order", "_places", "_n",
        F.transform("_places", lambda _, i: i).alias("_each"),
        F.array(*[f"_name{k}" for k in range(levels)]).alias("_names"), F.array(*[f"_size{k}" for k in range(levels)]).alias("_sizes"),
    )
    # lines that fit before min_words are reached, from line i on or back from line i, by halving steps
    walk = """aggregate(sequence({top}, 0, -1), named_struct('lines', 0, 'words', 0L), (a, k) -> IF(
                coalesce(a.words + get(get(_sizes, k), {at}) < {least}, false),
                named_struct('lines', a.lines + shiftleft(1, k), 'words', a.words + get(get(_sizes, k), {at})), a),
              a -> a.lines + 1)"""
    ahead = walk.format(top=levels - 1, least=min_words, at="i + a.lines")
    back = walk.format(top=levels - 1, least=min_words, at="i - a.lines - shiftleft(1, k) + 1")
    spans = f"""array_distinct(concat(
        transform(_each, i -> named_struct('start', i, 'lines', {ahead})),
        transform(transform(_each, i -> named_struct('end', i, 'lines', {back})),
                  s -> named_struct('start', s.end - s.lines + 1, 'lines', s.lines))))"""
    step = step.withColumn("_spans", F.expr(f"filter({spans}, s -> s.start >= 0 AND s.start + s.lines <= _n)"))
    # explode_outer: explode would add a filter that evaluates all of the above a second time
    return step.select("_key", "_order", F.explode_outer("_spans").alias("s"), "_names", "_places").where("s IS NOT NULL").select(
        "_key", "_order",
        F.expr(
            """xxhash64(s.lines, get(get(_names, length(bin(s.lines)) - 1), s.start),
                 get(get(_names, length(bin(s.lines)) - 1), s.start + s.lines - shiftleft(1, length(bin(s.lines)) - 1)))"""
        ).alias("name"),
        F.expr("get(_places, s.start)").alias("first"), F.expr("get(_places, s.start + s.lines - 1)").alias("last"),
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = 30, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete every run of lines with at least ``min_words`` words that occurs earlier.

    "Earlier" is by ``doc_id``, then by place in the text; repeats within a document count.  The
    text keeps its other lines as they are; ``n_lines`` and ``n_removed`` (bigint) are added or
    replaced.  Lines without words never start or end a run.  A null text stays null with no
    lines.  Rows that repeat both id and text count as one document and are treated alike.
    """
    keyed = documents.select(F.struct("*").alias("_row"), F.xxhash64(doc_id, text).alias("_key"), F.split(text, "\n").alias("_lines"))
    runs = stored(_line_runs(keyed.where("_lines IS NOT NULL").select("_key", F.col("_row")[doc_id].alias("_order"), "_lines"), min_words).distinct(), "line-runs")
    place = F.struct("_order", "_key", "first")
    repeated = stored(runs.groupBy("name").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-runs")
    removed = (
        runs.join(repeated, "name")
        .where(~place.eqNullSafe(F.col("origin")))
        .groupBy("_key")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("_removed"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_removed"))
    added = {
        text: F.when(F.col("_removed").isNull(), F.col("_row")[text]).otherwise(F.expr("array_join(transform(_kept, i -> get(_lines, i)), '\n')")),
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
    }
    columns = {name: F.col("_row")[name] for name in documents.columns} | added
    return keyed.join(removed, "_key", "left").withColumn("_kept", kept).select(*[column.alias(name) for name, column in columns.items()])
