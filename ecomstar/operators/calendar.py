"""Generated dimensions: the calendar (one row per day) and the clock (one row per minute)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2016, 4, 9)
DEFAULT_END = dt.date(2018, 10, 17)


def _season(month: Column) -> Column:
    """Winter for December to February, Spring March to May, Summer June to August, else Fall."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def season_of_date_key(key: Column) -> Column:
    """Season of a ``yyyyMMdd`` key, as the calendar gives it (NULL for a NULL key)."""
    return F.when(key.isNotNull(), _season(((key / 100).cast("bigint") % 100).cast("int")))


def date_dimension(
    spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with key, names, parts, weekday
    (Monday 0), weekend flag and season.  Rows come from ``spark.range`` so even a long range is
    generated in parallel."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0)).select(d.alias("Date"))
    date = F.col("Date")
    return base.select(
        date,
        (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint").alias("DateKey"),
        F.dayofmonth(date).alias("Day"),
        F.date_format(date, "EEEE").alias("DayName"),
        F.month(date).alias("Month"),
        F.date_format(date, "MMMM").alias("MonthName"),
        F.quarter(date).alias("Quarter"),
        F.year(date).alias("Year"),
        F.weekday(date).alias("DayOfWeek"),
        F.when(F.weekday(date) >= 5, 1).otherwise(0).alias("IsWeekend"),
        _season(F.month(date)).alias("Season"),
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day: ``HH:mm:ss`` text, key ``hour*10000 + minute*100``, parts,
    AM/PM and the day part (Night, Morning, Afternoon, Evening in six-hour spans)."""
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    base = spark.range(0, 24 * 60).select(hour.alias("Hour"), minute.alias("Minute"))
    h, m = F.col("Hour"), F.col("Minute")
    return base.select(
        F.format_string("%02d:%02d:00", h, m).alias("Time"),
        (h * 10000 + m * 100).cast("bigint").alias("TimeKey"),
        h,
        m,
        F.lit(0).alias("Second"),
        F.when(h < 12, "AM").otherwise("PM").alias("AM_PM"),
        F.when(h < 6, "Night").when(h < 12, "Morning").when(h < 18, "Afternoon").otherwise("Evening").alias("TimeOfDay"),
    )
