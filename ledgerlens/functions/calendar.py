"""Calendar tables: one row per day between two dates, with the attributes reports group by.

Three conventions are supported, matching the three business areas:

* :func:`fiscal_calendar`: warehouse calendar with ISO weeks and a fiscal
  year that starts in ``fy_start_month`` and is named for the year it ends.
* :func:`member_calendar`: membership calendar with US-style weeks (week 1
  holds 1 January and weeks start on Sunday).
* :func:`finance_calendar`: P&L calendar with month-end flags, ``FYyyyy``
  labels (calendar fiscal year) and a current-year flag.

Weekends are Saturday and Sunday in all three.  The day spine is
``explode(sequence(start, end))`` on one row, so its size is the number of
days requested.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expr import key_from_date


def day_spine(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def _weekend(d: "F.Column") -> "F.Column":
    # weekday(): Monday = 0 ... Sunday = 6.
    return F.weekday(d) >= 5


def fiscal_calendar(spark: SparkSession, start: _dt.date, end: _dt.date, fy_start_month: int = 4) -> DataFrame:
    """Warehouse calendar: ISO week, fiscal year named for the year it ends, fiscal quarter 1 from the start month."""
    d = F.col("full_date")
    shifted = F.add_months(d, 12 - fy_start_month + 1) if fy_start_month != 1 else d
    fy = F.year(shifted)
    fq = F.floor(F.pmod(F.month(d) - fy_start_month, F.lit(12)) / 3).cast("int") + 1
    return day_spine(spark, start, end).select(
        key_from_date(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_num"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        _weekend(d).alias("is_weekend"),
        fy.alias("fiscal_year"),
        fq.alias("fiscal_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.format_string("FY%d-Q%d", fy, fq).alias("fiscal_period"),
    )


def member_calendar(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """Membership calendar: US week number (week 1 holds 1 January, weeks start Sunday)."""
    d = F.col("full_date")
    jan1 = F.trunc(d, "year")
    us_week = F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1
    return day_spine(spark, start, end).select(
        key_from_date(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        us_week.alias("week_num"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        _weekend(d).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.format_string("Q%d %d", F.quarter(d), F.year(d)).alias("quarter_label"),
    )


def finance_calendar(spark: SparkSession, start: _dt.date, end: _dt.date, current_year: int | None = None) -> DataFrame:
    """P&L calendar: ``Qn``, short month, month-end flag, ``FYyyyy`` and ``FYyyyy Qn`` labels, current-year flag."""
    d = F.col("full_date")
    current_year = current_year or _dt.date.today().year
    return day_spine(spark, start, end, "date_key").withColumnRenamed("date_key", "full_date").select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_short"),
        _weekend(d).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.format_string("FY%d", F.year(d)).alias("fiscal_year"),
        F.format_string("FY%d Q%d", F.year(d), F.quarter(d)).alias("fiscal_quarter"),
        (F.year(d) == current_year).alias("is_current_year"),
    )
