"""Accounts looked after together, read as one book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.columns import MONEY
from tallybook.operators.ledger import is_internal
from tallybook.operators.recurring import SERIES_KEYS, detected_schedules, find_series
from tallybook.operators.reports import fill_months, with_month
from tallybook.sources.tables import written


def household_monthly_summary(ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """Income, payments, internal transfers and net of each household and month.

    ``settings`` names each account's household and the categories that mark
    its internal transfers.  Accounts without a household are left out;
    months without rows between a household's first and last are zero.
    """
    members = settings.filter("household_id IS NOT NULL").select("account_id", "household_id", "internal_categories")
    amount, internal = F.col("amount"), is_internal(categories=F.col("internal_categories"))
    sums = {
        "income": F.when(~internal & (amount > 0), amount),
        "payments": F.when(~internal & (amount < 0), -amount),
        "internal": F.when(internal, amount),
        "net": amount,
    }
    totals = with_month(ledger.join(members, "account_id")).groupBy("household_id", "month").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name) for name, value in sums.items()], F.count(F.lit(1)).alias("rows")
    )
    return fill_months(totals, ["household_id"], [*sums, "rows"])


def household_recurring(ledger: DataFrame, settings: DataFrame, order: Sequence[str]) -> DataFrame:
    """Recurring payments of each household, whichever of its accounts pays them.

    A payment moved to another account stays one series; ``accounts`` says how
    many accounts a series touches.  Accounts without a household are left out.
    """
    members = settings.filter("household_id IS NOT NULL").select("account_id", "household_id").distinct()
    book = ledger.join(members, "account_id").withColumnsRenamed({"account_id": "member_id", "household_id": "account_id"})
    series_rows, verdicts = find_series(written(book, "household_ledger"))
    members_of = series_rows.groupBy(*SERIES_KEYS).agg(F.count_distinct("member_id").cast("int").alias("accounts"))
    return detected_schedules(series_rows, verdicts, order).join(members_of, SERIES_KEYS).withColumnRenamed("account_id", "household_id")
