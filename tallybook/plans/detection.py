"""Recurring-payment detection jobs: each takes (spark, base_dir) and returns a DataFrame.

The feed jobs read ``postings``, ``accounts`` and ``category_rules``; the
export job reads the statement tables instead.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import households, outlook, recurring as rec, reports
from tallybook.plans.exports import exports_ledger
from tallybook.plans.feed import feed_ledger
from tallybook.sources.tables import ensure_checkpoint_dir, new_output_dir, read_table, written

FEED_ORDER = ["posting_id"]
# What grouping rows into series and measuring their gaps needs of the ledger.
SERIES_COLUMNS = ["account_id", "posting_id", "date", "payment_party", "description"]
# Export rows have no id: rows of one date are ordered by these columns.
EXPORT_ORDER = ["payment_party", "description", "amount", "type_of_transfer"]


def _ledger(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The feed's ledger, or some ``columns`` of it, as a written table, since detection reads it several times."""
    return written(feed_ledger(spark, base_dir).select(*(columns or "*")), "ledger")


def _series_rows(spark: SparkSession, base_dir: str, noise: bool = False) -> DataFrame:
    return rec.find_series_rows(_ledger(spark, base_dir, *SERIES_COLUMNS), noise=noise)


def similar_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.party_pairs(feed_ledger(spark, base_dir))


def cluster_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.cluster_parties(feed_ledger(spark, base_dir))


def cluster_parties_all_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.cluster_parties(feed_ledger(spark, base_dir), keys=[])


def attach_party_group(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = _ledger(spark, base_dir)
    return rec.attach_party_group(ledger, rec.cluster_parties(ledger)).select(
        "account_id", "posting_id", "payment_party", "party_group", "group_size"
    )


def cluster_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _series_rows(spark, base_dir, noise=True).select("account_id", "posting_id", "party_group", "series")


def _payment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _series_rows(spark, base_dir).select("account_id", "posting_id", "party_group", "series", "date")
    return rec.payment_gaps(rows, FEED_ORDER)


def payment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _payment_gaps(spark, base_dir).select("account_id", "posting_id", "party_group", "series", "date", "gap_days")


def gap_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    gaps = rec.gap_outliers(_payment_gaps(spark, base_dir))
    return gaps.select("account_id", "posting_id", "series", "gap_days", "lof", "outlier")


def regular_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.regular_series(rec.score_gaps(rec.gap_counts(_series_rows(spark, base_dir))))


def detected_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.detect_recurring(_ledger(spark, base_dir), FEED_ORDER)


def detect_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the detected schedules as a table and returns it."""
    path = new_output_dir(spark, "detected_schedules")
    detected_from_feed(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def detect_recurring_from_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.detect_recurring(exports_ledger(spark, base_dir), EXPORT_ORDER)


def household_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring payments of accounts looked after together, read as one book."""
    return households.household_recurring(feed_ledger(spark, base_dir), read_table(spark, base_dir, "account_settings"), FEED_ORDER)


def recurring_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When a recurring payment changed its amount, and by how much."""
    return rec.price_changes(*rec.find_series(_ledger(spark, base_dir, *SERIES_COLUMNS, "amount")), FEED_ORDER)


def suggest_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """A category for each uncategorised party, from how all accounts categorise the merchant."""
    ledger = _ledger(spark, base_dir)
    return reports.suggest_categories(ledger, rec.cluster_parties(ledger, keys=[]))


def describe_detected_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.describe_detected(detected_from_feed(spark, base_dir))


# The calendar year the forecast covers.
FORECAST_FROM = datetime.date(2025, 1, 1)
FORECAST_TO = datetime.date(2025, 12, 31)


def forecast_detected_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of each detected schedule inside the forecast year."""
    return outlook.project(detected_from_feed(spark, base_dir), FORECAST_FROM, FORECAST_TO)


# The last day that the feed covers.
FEED_END = FORECAST_FROM - datetime.timedelta(days=1)


def _detected_with_last_dates(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The detected schedules and the latest date of each series, both written, since detection is costly."""
    ensure_checkpoint_dir(ledger.sparkSession)
    series_rows, verdicts = rec.find_series(ledger)
    return rec.detected_schedules(series_rows, verdicts, FEED_ORDER).checkpoint(), outlook.last_dates(series_rows).checkpoint()


def balance_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end balances of the forecast year, from the last known balance and the recurring payments still running."""
    ledger = _ledger(spark, base_dir)
    running = outlook.still_running(*_detected_with_last_dates(ledger), FORECAST_FROM)
    balances = outlook.last_known_balances(ledger, read_table(spark, base_dir, "stated_balances"), FEED_END)
    return outlook.forecast_balances(balances, outlook.project(running, FORECAST_FROM, FORECAST_TO), FORECAST_FROM, FORECAST_TO)


def overdue_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring payments that have stopped or are late at the end of the feed."""
    return outlook.overdue(*_detected_with_last_dates(_ledger(spark, base_dir)), FEED_END)


def recurring_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring payments that nobody declared, and declared ones that never came."""
    ensure_checkpoint_dir(spark)
    ledger = _ledger(spark, base_dir)
    groups = rec.cluster_parties(ledger).checkpoint()
    detected = rec.detected_schedules(*rec.find_series(ledger, groups), FEED_ORDER).checkpoint()
    return outlook.coverage(ledger, groups, detected, read_table(spark, base_dir, "schedules"))
