"""Running and closing balances, monthly overviews and report periods.

One account may hold a large share of all rows, so no window here is
partitioned by the account alone over raw rows.  Monthly balances are built
from monthly totals, and balances after each row from running totals over
slices of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.columns import MONEY
from tallybook.functions.dates import month_sequence, month_start
from tallybook.operators.ledger import is_internal
from tallybook.operators.reports import fill_months, with_month
from tallybook.operators.running import running_totals
from tallybook.sources.tables import ensure_checkpoint_dir


def running_balance(ledger: DataFrame, order_col: str = "posting_id") -> DataFrame:
    """Balance after every row of each account, ordered by (date, ``order_col``)."""
    ensure_checkpoint_dir(ledger.sparkSession)
    rows = ledger.select("account_id", order_col, "date", "amount").checkpoint()
    return running_totals(rows, ["account_id"], ["date", order_col], {"balance": (F.sum, "amount")}).withColumn("balance", F.col("balance").cast(MONEY))


def _monthly_flows(ledger: DataFrame) -> DataFrame:
    internal = is_internal()
    amount = F.col("amount")
    return with_month(ledger).groupBy("account_id", "month").agg(
        F.sum(F.when(~internal & (amount > 0), amount).otherwise(0)).alias("income"),
        F.sum(F.when(~internal & (amount < 0), -amount).otherwise(0)).alias("payments"),
        F.sum(F.when(internal, amount).otherwise(0)).alias("internal"),
        F.sum(amount).alias("net"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Income, payments, internal, net, row count and closing balance per month."""
    flows = _monthly_flows(ledger)
    filled = fill_months(flows, ["account_id"], ["income", "payments", "internal", "net", "rows"])
    upto = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "account_id",
        "month",
        "income",
        "payments",
        "internal",
        "net",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.sum("net").over(upto).cast(MONEY).alias("closing_balance"),
    )


def month_end_balances(ledger: DataFrame) -> DataFrame:
    """Closing balance per account and month, gaps carrying the balance."""
    return monthly_summary(ledger).select("account_id", "month", F.col("closing_balance").alias("balance"))


def _period_months(periods: DataFrame) -> DataFrame:
    """Each valid period exploded to the months it touches (range-join buckets)."""
    valid = periods.filter(F.col("from_date") <= F.col("to_date"))
    return valid.withColumn(
        "month", F.explode(month_sequence(month_start(F.col("from_date")), month_start(F.col("to_date"))))
    )


def filter_period(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Ledger rows inside each requested period, both ends inclusive.

    A range join: periods and rows meet on (account, month) buckets, then the
    exact bounds are tested, so no account's rows are paired with all of its
    periods.
    """
    buckets = _period_months(periods).select("period_id", "account_id", "from_date", "to_date", "month")
    rows = with_month(ledger)
    joined = rows.join(buckets, ["account_id", "month"])
    return joined.filter((F.col("date") >= F.col("from_date")) & (F.col("date") <= F.col("to_date"))).select(
        "period_id", "posting_id", "account_id", "date", "amount", "category"
    )


def period_summary(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Income, payments, internal transfers and net flow of each period.

    Rows are first reduced to per-day flows, which then meet the periods on
    (account, month) buckets; reversed or empty periods give zeros.
    """
    internal = is_internal()
    amount = F.col("amount")
    daily = with_month(ledger).groupBy("account_id", "month", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~internal & (amount > 0), amount).otherwise(0)).alias("income"),
        F.sum(F.when(~internal & (amount < 0), -amount).otherwise(0)).alias("payments"),
        F.sum(F.when(internal, amount).otherwise(0)).alias("internal"),
        F.sum(amount).alias("net"),
    )
    buckets = _period_months(periods).select("period_id", "account_id", "from_date", "to_date", "month")
    inside = daily.join(buckets, ["account_id", "month"]).filter(
        (F.col("date") >= F.col("from_date")) & (F.col("date") <= F.col("to_date"))
    )
    sums = inside.groupBy("period_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("income").alias("income"),
        F.sum("payments").alias("payments"),
        F.sum("internal").alias("internal"),
        F.sum("net").alias("net"),
    )
    return periods.select("period_id", "account_id").join(sums, "period_id", "left").select(
        "period_id",
        "account_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("income", "payments", "internal", "net")],
    )


def savings_rate(summary: DataFrame) -> DataFrame:
    """Share of each month's income that moved to the holder's own savings, in percent.

    ``saved`` is negative when money was taken back; without income there is
    no rate.
    """
    saved = (-F.col("internal")).cast(MONEY)
    rate = F.when(F.col("income") != 0, F.lit(100) * saved.cast("double") / F.col("income").cast("double"))
    return summary.select("account_id", "month", "income", saved.alias("saved"), rate.alias("rate"))


def reconcile_balances(ledger: DataFrame, stated: DataFrame) -> DataFrame:
    """Each stated balance beside the one expected from the account's opening balance and ledger.

    The first stated balance of an account opens it.  ``new_difference`` is
    what the difference gained since the previous stated balance; anything
    but zero marks that stretch as missing or doubling a booking.  The
    windows run over daily sums and stated balances, never over ledger rows.
    """
    days = ledger.groupBy("account_id", F.col("date").alias("as_of")).agg(F.sum("amount").alias("_flow"))
    balances = stated.select("balance_id", "account_id", "as_of", "balance", F.lit(True).alias("_stated"))
    so_far = Window.partitionBy("account_id").orderBy("as_of", F.col("_stated").asc_nulls_first(), "balance_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = balances.unionByName(days, allowMissingColumns=True).withColumn("_total", F.coalesce(F.sum("_flow").over(so_far), F.lit(0)))
    in_order = Window.partitionBy("account_id").orderBy("as_of", "balance_id")
    opening = F.first(F.col("balance") - F.col("_total")).over(in_order)
    expected = summed.filter("_stated").withColumn("expected", (opening + F.col("_total")).cast(MONEY))
    compared = expected.withColumn("difference", (F.col("balance") - F.col("expected")).cast(MONEY))
    change = (F.col("difference") - F.lag("difference").over(in_order)).cast(MONEY)
    return compared.select("balance_id", "account_id", "as_of", "balance", "expected", "difference", change.alias("new_difference"))
