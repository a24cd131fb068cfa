"""Jobs over the bank feed: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the Parquet tables ``postings``, ``accounts``,
``category_rules`` and ``report_periods``.  Every job builds the
categorised ledger from the feed and hands it to one operator.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.rule_tree import compile_rule
from tallybook.operators import balances, households, ledger as ledger_ops, ordering, reports
from tallybook.operators.categorize import lowered_fields, rule_conflicts as find_conflicts, rule_hits as count_rule_hits, with_lowered_fields
from tallybook.operators.rule_checks import validate_rule_set as check_rules
from tallybook.sources import postings as versions
from tallybook.sources.postings import current_postings, merge_daily_batches, posting_table
from tallybook.sources.tables import new_output_dir, read_table

LEDGER_VIEW = list(ledger_ops.LEDGER_VIEW)


def feed_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The categorised ledger of the current postings (not written)."""
    rules = read_table(spark, base_dir, "category_rules")
    return ledger_ops.ledger_from_postings(
        read_table(spark, base_dir, "postings"), read_table(spark, base_dir, "accounts"), rules
    )


def ledger_from_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the categorised ledger as a table keyed by posting_id and reads it back."""
    ledger = feed_ledger(spark, base_dir)
    path = new_output_dir(spark, "ledger")
    ledger.repartition("posting_id").sortWithinPartitions("posting_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def exclude_internal(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.exclude_internal(feed_ledger(spark, base_dir)).select(*LEDGER_VIEW)


def only_internal(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.only_internal(feed_ledger(spark, base_dir)).select(*LEDGER_VIEW)


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.payments(feed_ledger(spark, base_dir)).select(*LEDGER_VIEW)


def income(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.income(feed_ledger(spark, base_dir)).select(*LEDGER_VIEW)


def search_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose party contains 'Market', of at most -50.00, from 2023 on."""
    found = ledger_ops.search_ledger(
        feed_ledger(spark, base_dir),
        contains={"payment_party": "Market"},
        at_most={"amount": Decimal("-50.00")},
        at_least={"date": datetime.date(2023, 1, 1)},
    )
    return found.select(*LEDGER_VIEW)


def sort_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordering.sort_ledger(
        feed_ledger(spark, base_dir),
        order=["date", "amount", "posting_id"],
        columns=["posting_id", "account_id", "date", "amount"],
    )


def page_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordering.page_ledger(feed_ledger(spark, base_dir), page=0, size=20).select(
        "account_id", "posting_id", "position", "date", "amount"
    )


def last_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest rows of each account: the last page of its statement table, read from stored pages."""
    path = new_output_dir(spark, "pages")
    ledger = feed_ledger(spark, base_dir).select("account_id", "posting_id", "date", "amount")
    ordering.write_pages(ledger, path)
    return ordering.last_pages(spark.read.parquet(path)).select("account_id", "posting_id", "position", "page", "date", "amount")


def rule_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and first-match wins of every rule over the current postings."""
    rules = read_table(spark, base_dir, "category_rules")
    current = current_postings(read_table(spark, base_dir, "postings"))
    rows = current.join(read_table(spark, base_dir, "accounts").select("account_id", "rule_set_id"), "account_id")
    return count_rule_hits(rows, rules)


def rule_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of rules of which the earlier takes current postings from the later, to find rules in the wrong order."""
    current = current_postings(read_table(spark, base_dir, "postings"))
    rows = current.join(read_table(spark, base_dir, "accounts").select("account_id", "rule_set_id"), "account_id")
    return find_conflicts(rows, read_table(spark, base_dir, "category_rules"))


# The rule that selects grocery postings.
GROCERY_RULE = '{"or": {"payment_party": ["market", "grocer"], "description": ["veg box"]}}'


def match_rule(spark: SparkSession, base_dir: str, rule: str = GROCERY_RULE) -> DataFrame:
    """Current postings that one keyword rule matches."""
    current = with_lowered_fields(current_postings(read_table(spark, base_dir, "postings")))
    return current.filter(compile_rule(rule, lowered_fields())).select("account_id", "posting_id")


def uncategorized_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.uncategorized_parties(feed_ledger(spark, base_dir))


def category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_spend(feed_ledger(spark, base_dir))


def months_spanned(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.months_in_ledger(feed_ledger(spark, base_dir)).select("account_id", "first_date", "last_date", "months")


def category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_report(feed_ledger(spark, base_dir))


def category_monthly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_report(spark, base_dir).select("account_id", "category", "average")


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_report(spark, base_dir).select("account_id", "category", "share")


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_distribution(feed_ledger(spark, base_dir))


def category_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_catalog(
        feed_ledger(spark, base_dir),
        read_table(spark, base_dir, "accounts"),
        read_table(spark, base_dir, "category_rules"),
    )


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.date_bounds(feed_ledger(spark, base_dir))


def filter_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.filter_period(feed_ledger(spark, base_dir), read_table(spark, base_dir, "report_periods"))


def period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.period_summary(feed_ledger(spark, base_dir), read_table(spark, base_dir, "report_periods"))


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_totals(feed_ledger(spark, base_dir))


def monthly_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_totals(ledger_ops.payments(feed_ledger(spark, base_dir)))


def monthly_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_totals(ledger_ops.income(feed_ledger(spark, base_dir)))


def monthly_internal(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_totals(ledger_ops.only_internal(feed_ledger(spark, base_dir)))


def monthly_category_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_category(feed_ledger(spark, base_dir), "net")


def monthly_category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_category(ledger_ops.payments(feed_ledger(spark, base_dir)), "spend").select(
        "account_id", "month", "category", "spend"
    )


def monthly_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_line_items(feed_ledger(spark, base_dir))


def statement_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger under display names, account by account."""
    return ledger_ops.statement_view(feed_ledger(spark, base_dir))


def running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.running_balance(feed_ledger(spark, base_dir))


def month_end_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.month_end_balances(feed_ledger(spark, base_dir))


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.monthly_summary(feed_ledger(spark, base_dir))


def savings_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.savings_rate(monthly_summary(spark, base_dir))


def household_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return households.household_monthly_summary(feed_ledger(spark, base_dir), read_table(spark, base_dir, "account_settings"))


def balance_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.reconcile_balances(feed_ledger(spark, base_dir), read_table(spark, base_dir, "stated_balances"))


def validate_rule_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_rules(read_table(spark, base_dir, "category_rules"))


def upsert_postings(spark: SparkSession, base_dir: str, days_per_merge: int = 366) -> DataFrame:
    """Merges the feed's daily arrival batches, oldest first, into a new posting
    table keyed by posting_id, and returns the table.

    The feed is a backlog of years, so a merge takes up to ``days_per_merge``
    days; a job that runs every day merges that day alone into the same table.
    """
    table = posting_table(spark, new_output_dir(spark, "postings"))
    merge_daily_batches(table, read_table(spark, base_dir, "postings"), days_per_merge)
    return table.read()


def posting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of the feed's postings, so that a report can be repeated as of a past moment."""
    return versions.posting_history(read_table(spark, base_dir, "postings"))
