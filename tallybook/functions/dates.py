"""Calendar helpers expressed as Spark Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def month_sequence(first_month: Column, last_month: Column) -> Column:
    """Array of month starts from ``first_month`` to ``last_month`` inclusive."""
    return F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))


def months_spanned(lo: Column, hi: Column) -> Column:
    """Whole months from ``lo`` to ``hi``, plus one when more than 15 days remain.

    ``m`` is the calendar-month difference, less one when ``lo`` plus ``m``
    months (day clamped to the month end) passes ``hi``.
    """
    raw = (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo))
    m = F.when(F.add_months(lo, raw) > hi, raw - 1).otherwise(raw)
    return (m + F.when(F.datediff(hi, F.add_months(lo, m)) > 15, 1).otherwise(0)).cast("int")


def calendar_month_diff(lo: Column, hi: Column) -> Column:
    return (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo))
