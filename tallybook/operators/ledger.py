"""The categorised ledger built from the bank feed, and its row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.columns import INTERNAL_CATEGORY
from tallybook.operators.categorize import categorize
from tallybook.sources.postings import current_postings

LEDGER_VIEW = ("account_id", "posting_id", "date", "payment_party", "amount", "description", "category")


def ledger_from_postings(postings: DataFrame, accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """One categorised row per current posting.

    The bank's own category is kept when present ('' included); otherwise the
    first matching rule of the account's rule set applies, else the fallback
    by sign.  Null party and description read as ''.
    """
    current = current_postings(postings).select(
        "account_id",
        "posting_id",
        F.col("booked_on").alias("date"),
        F.coalesce("payment_party", F.lit("")).alias("payment_party"),
        "amount",
        F.coalesce("description", F.lit("")).alias("description"),
        "type_of_transfer",
        F.col("category").alias("_bank_category"),
    )
    rule_sets = accounts.select("account_id", "rule_set_id")
    joined = current.join(rule_sets, "account_id", "left")
    return categorize(joined, rules, keep_existing="_bank_category").select(
        "account_id", "posting_id", "date", "payment_party", "amount", "description", "type_of_transfer", "category"
    )


def complete_ledger(feed: DataFrame, files: DataFrame) -> DataFrame:
    """The feed's ledger and those bookings of statement files that it lacks.

    A file row is left out if some feed row equals it in account, date, texts
    and amount.  ``source`` says where a row is from; file rows have no
    ``posting_id``.  ``feed`` is read twice, so hand over a written table.
    """
    key = ["account_id", "date", "payment_party", "type_of_transfer", "description", "amount"]
    missing = files.join(feed.select(*key), key, "left_anti").withColumn("posting_id", F.lit(None).cast("long"))
    columns = ["account_id", "source", "posting_id", *key[1:], "category"]
    return feed.withColumn("source", F.lit("feed")).select(*columns).unionByName(missing.withColumn("source", F.lit("file")).select(*columns))


def is_internal(category: Column | None = None, categories: Sequence[str] | Column = (INTERNAL_CATEGORY,)) -> Column:
    """True for transfers between the holder's own accounts; null category is not internal.

    ``categories`` are the names that mark them, or an array column with each row's own.
    """
    c = F.col("category") if category is None else category
    marked = F.array_contains(categories, c) if isinstance(categories, Column) else c.isin(list(categories))
    return F.coalesce(marked, F.lit(False))


def exclude_internal(ledger: DataFrame, categories: Sequence[str] | Column = (INTERNAL_CATEGORY,)) -> DataFrame:
    return ledger.filter(~is_internal(categories=categories))


def only_internal(ledger: DataFrame, categories: Sequence[str] | Column = (INTERNAL_CATEGORY,)) -> DataFrame:
    return ledger.filter(is_internal(categories=categories))


def payments(ledger: DataFrame, categories: Sequence[str] | Column = (INTERNAL_CATEGORY,)) -> DataFrame:
    """Non-internal spending rows, amounts made positive."""
    return exclude_internal(ledger, categories).filter(F.col("amount") < 0).withColumn("amount", -F.col("amount"))


def income(ledger: DataFrame, categories: Sequence[str] | Column = (INTERNAL_CATEGORY,)) -> DataFrame:
    return exclude_internal(ledger, categories).filter(F.col("amount") > 0)


def search_ledger(
    ledger: DataFrame,
    contains: dict[str, str] | None = None,
    at_most: dict[str, object] | None = None,
    at_least: dict[str, object] | None = None,
) -> DataFrame:
    """ANDed column filters as typed into a table: literal, case-sensitive
    ``contains`` tests and inclusive bounds."""
    cond = F.lit(True)
    for name, text in (contains or {}).items():
        cond = cond & F.col(name).contains(F.lit(text))
    for name, bound in (at_most or {}).items():
        cond = cond & (F.col(name) <= F.lit(bound))
    for name, bound in (at_least or {}).items():
        cond = cond & (F.col(name) >= F.lit(bound))
    return ledger.filter(cond)


def statement_view(ledger: DataFrame, currency: str = "€") -> DataFrame:
    """The statement table as a user reads it: dates as text, columns under their display names."""
    return ledger.select(
        F.date_format("date", "yyyy-MM-dd").alias("Date"),
        F.col("payment_party").alias("Payment Party"),
        F.col("amount").alias(f"Amount [{currency}]"),
        F.col("description").alias("Description"),
        F.col("category").alias("Category"),
    )
