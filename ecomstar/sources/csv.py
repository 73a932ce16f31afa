"""CSV folders in and out.

Reading: every ``*.csv`` file directly inside a folder is one table named by its file stem.
All fields are read as text, so a value is never reinterpreted on the way in.  Writing: one
header line in a fixed column order, quotes doubled inside quoted fields, empty strings as
empty fields and no trimming.
"""

from __future__ import annotations

import csv
import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecomstar.functions.parsing import null_if_missing

TABLE_NAME = "table_name"
SEQUENCE = "_seq"


def _file(part: str) -> Column:
    """The path or name of the file that a row comes from; Spark gives it escaped as in a URI."""
    return F.url_decode(F.replace(F.col(f"_metadata.{part}"), F.lit("+"), F.lit("%2B")))


def _stem() -> Column:
    return F.regexp_extract(_file("file_name"), r"^(.*)\.csv$", 1)


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, stem, header, has_breaks`` of every ``*.csv`` file of ``folder`` (not its subfolders).

    One pass over the files as plain lines finds each file's first line and whether any quoted
    field holds a line break: then some line has an odd number of quotes.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder.rstrip("/"))
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    return (
        lines.select(_file("file_path").alias("path"), _stem().alias("stem"), "value", place.alias("place"), odd.alias("odd"))
        .groupBy("path", "stem")
        .agg(F.min_by("value", "place").alias("header"), F.bool_or("odd").alias("has_breaks"))
    )


def header_columns(header: str) -> list[str]:
    """Column names of a header line; empty and repeated ones (ignoring case) get their position added."""
    names: list[str] = []
    for at, name in enumerate(next(csv.reader([header.removeprefix("\ufeff")]))):
        taken = {n.lower() for n in names}
        names.append(name if name and name.lower() not in taken else f"{name or '_c'}{at}")
    return names


def _read_files(spark: SparkSession, paths: list[str], header: str, multi_line: bool) -> DataFrame:
    """Files with the same header as text, with the file stem and each record's place."""
    data_cols = header_columns(header)
    raw = (
        spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in data_cols]))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv([re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths])  # paths are not patterns
    )
    seq = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return raw.select(
        _stem().alias(TABLE_NAME),
        *[null_if_missing(F.col(f"`{c.replace('`', '``')}`")).alias(c) for c in data_cols],
        seq.alias(SEQUENCE),
    )


def _read_groups(spark: SparkSession, files: list) -> list[DataFrame]:
    """One DataFrame per distinct header.  Files with line breaks inside fields are read by one task
    each, all others in splits."""
    groups: dict[tuple[str, bool], list[str]] = {}
    for f in sorted(files, key=lambda f: f["path"]):
        groups.setdefault((f["header"], f["has_breaks"]), []).append(f["path"])
    return [_read_files(spark, paths, header, breaks) for (header, breaks), paths in groups.items()]


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.csv`` files of ``folder`` (not its subfolders) as text.

    Returns ``table_name`` (the file stem), the files' columns as strings with missing tokens
    turned into NULL, and a hidden ``_seq`` struct (file, block start, position) that keeps each
    line's arrival order within and across the files' splits.  Files are read by their own header;
    a column that a file lacks is NULL for it.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), _read_groups(spark, csv_files(spark, folder).collect()))


def csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every ``*.csv`` file of ``folder`` as a text table of its own, by file stem."""
    return {f["stem"]: _read_groups(spark, [f])[0].drop(TABLE_NAME) for f in csv_files(spark, folder).orderBy("stem").collect()}


def write_csv(df: DataFrame, path: str, headers: list[str], crlf: bool = False) -> None:
    """Write ``df[headers]`` as UTF-8 CSV at ``path``, replacing an earlier output there.

    NULL and '' are both written as an empty field.  The result is a folder of part files that
    ``read_csv_text`` (or any CSV reader) takes as one table.
    """
    writer = (
        df.select(*headers)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if crlf:
        writer = writer.option("lineSep", "\r\n")
    writer.csv(path)


def write_csv_file(df: DataFrame, path: str, headers: list[str]) -> None:
    """Write a small ``df[headers]`` as one CSV file at ``path``, replacing an earlier file there.

    One task writes all rows, so this is for results of bounded size; ``write_csv`` is for the rest.
    """
    jvm = df.sparkSession.sparkContext._jvm
    parts = f"{path}.{uuid.uuid4().hex}"
    write_csv(df.coalesce(1), parts, headers)
    folder, target = (jvm.org.apache.hadoop.fs.Path(name) for name in (parts, path))
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    fs = folder.getFileSystem(conf)
    part = next(status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("part-"))
    overwrite = df.sparkSession.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(part, target, overwrite)
    fs.delete(folder, True)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV written by ``write_csv`` with every field a string; an empty field reads as ''
    and no other token is special."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns])
