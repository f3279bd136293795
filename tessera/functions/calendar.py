"""Billing months: parse ``YYYY-MM`` and derive month bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_start(month: str) -> Column:
    """First day of a ``YYYY-MM`` month as a date literal."""
    return F.to_date(F.lit(month), "yyyy-MM")


def month_bounds(first_of_month: Column) -> dict[str, Column]:
    """Month label, last day, length in days and the following day of a month
    given by its first day."""
    last = F.last_day(first_of_month)
    return {
        "month": F.date_format(first_of_month, "yyyy-MM"),
        "first_day": first_of_month,
        "last_day": last,
        "days_in_month": F.dayofmonth(last),
        "next_day": F.date_add(last, 1),
    }


def month_sequence(start: Column, end: Column) -> Column:
    """Array of the first days of every month from ``start``'s to ``end``'s."""
    return F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))


def billing_periods(spark: SparkSession, first_month: str, last_month: str) -> DataFrame:
    """One row per month from ``first_month`` to ``last_month``: month,
    first_day, last_day, days_in_month, next_day. Its size is fixed by the
    arguments, never by data."""
    months = spark.range(1).select(
        F.explode(month_sequence(month_start(first_month), month_start(last_month))).alias("m")
    )
    return months.select(*[c.alias(n) for n, c in month_bounds(F.col("m")).items()])
