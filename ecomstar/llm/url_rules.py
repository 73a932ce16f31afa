"""Allow and block rules for urls, matched by a sorted sweep.

A rule is a host and a path prefix; it covers the host and all its subdomains.  Reversing the
host's labels (``www.example.com`` to ``com.example.www``) makes "host or subdomain" a prefix, so
each url is looked up once per prefix of its reversed host that has rules.  Within such a host a
path prefix is an interval of the sorted paths, intervals nest like brackets, and one pass over
paths and interval ends in sorted order finds the innermost rule of every path: opening an
interval pushes its rule on a stack, closing it pops the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomstar.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path: from the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", group_rows: int = 256) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules``: host, path, verdict.  Of the rules that fit, the one with the longest text wins
    (host and path counted together, then the longer host); among repeated rules with different
    verdicts, ``block`` wins.  A null url or one without ``://`` has an empty host and path and
    fits no rule.  Without a fitting rule, ``rule`` is null and the verdict is ``default``.
    Columns of these names in ``pages`` are replaced; repeated pages are each judged.

    Rows of one host are dealt into groups of about ``group_rows`` (more for hosts with many
    rules), each with a copy of the host's rules, so a host with most of the pages is spread over
    many tasks.
    """
    added = ("host", "path", "rule", "verdict")
    addressed = pages.select(F.struct("*").alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    asked = addressed.select("host", "path").where("host != ''").distinct()

    host_rules = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("prefix"), F.col("verdict").alias("ruling"))
        .where("host IS NOT NULL")
        .groupBy("host", "prefix")
        .agg(F.max("ruling").alias("ruling"))
        .withColumn("key", reversed_host(F.split("host", r"\.")))
    )
    depth = host_rules.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 0
    labels = F.slice(F.reverse(F.split("host", r"\.")), 1, depth)
    probes = asked.withColumn("labels", labels).select(
        "host", "path", F.explode(F.expr("transform(sequence(1, greatest(size(labels), 1)), n -> array_join(slice(labels, 1, n), '.'))")).alias("key")
    )
    per_host = host_rules.groupBy("key").agg(F.count("*").alias("n_rules"))
    load = (
        probes.groupBy("key").agg(F.count("*").alias("n_probes"))
        .join(per_host, "key")
        .select("key", F.ceil(F.col("n_probes") / F.greatest(F.lit(group_rows), 4 * F.col("n_rules"))).cast("int").alias("groups"))
    )
    load = stored(load, "url-hosts")
    ruled = host_rules.join(load, "key").withColumn("part", F.explode(F.expr("sequence(0, groups - 1)")))
    rule = F.struct(
        F.length(F.concat("host", "prefix")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "prefix").alias("rule"), F.col("ruling").alias("verdict")
    )
    start = F.col("prefix").cast("binary")
    none = F.lit(None)
    events = ruled.select(  # 0xFF occurs in no text, so it closes an interval after every path within it
        "key", "part", F.inline(F.array(
            F.struct(start.alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("step"), rule.alias("pushed")),
            F.struct(F.concat(start, F.lit(b"\xff")).alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("step"), none.alias("pushed")),
        )), none.cast("string").alias("host"), none.cast("string").alias("path"),
    )
    looked = probes.join(load, "key").select(
        "key", F.pmod(F.xxhash64("host", "path"), F.col("groups")).cast("int").alias("part"),
        F.col("path").cast("binary").alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("step"), none.alias("pushed"), "host", "path",
    )
    order = ["at", "kind"]
    swept = (
        events.unionByName(looked)
        # the stack's height, then the last rule pushed at that height: the top of the stack
        .withColumn("height", F.sum("step").over(Window.partitionBy("key", "part").orderBy(*order)))
        .withColumn("top", F.last("pushed", ignorenulls=True).over(Window.partitionBy("key", "part", "height").orderBy(*order)))
        .where("kind = 1 AND height > 0")
    )
    found = swept.groupBy("host", "path").agg(F.max("top").alias("top"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in added]
    found = stored(found, "url-verdicts")
    return addressed.join(found, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
