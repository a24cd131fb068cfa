"""Jobs over declared schedules: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the Parquet tables ``schedules`` and, where a job needs
them, ``report_periods`` and the bank feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import reports, schedules as sched
from tallybook.plans.feed import feed_ledger
from tallybook.sources.tables import new_output_dir, read_table


def schedule_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.schedule_rejects(read_table(spark, base_dir, "schedules"))


def describe_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.describe_schedules(read_table(spark, base_dir, "schedules"))


def occurrence_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.occurrence_dates(read_table(spark, base_dir, "schedules"))


def occurrence_dates_anchored(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.occurrence_dates(read_table(spark, base_dir, "schedules"), anchored=True)


def expand_schedule_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes rejected schedules to a side table and expanded entries to a
    table, and returns the expanded entries."""
    schedules = read_table(spark, base_dir, "schedules")
    out = new_output_dir(spark, "schedule_book")
    sched.schedule_rejects(schedules).write.parquet(f"{out}/rejects")
    sched.expand_schedule_book(schedules).write.parquet(f"{out}/entries")
    return spark.read.parquet(f"{out}/entries")


def schedule_book_monthly_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    expanded = sched.expand_schedule_book(read_table(spark, base_dir, "schedules"))
    return reports.monthly_totals(sched.scheduled_payments(expanded))


def full_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.full_period(feed_ledger(spark, base_dir), read_table(spark, base_dir, "schedules"))


def combined_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.combined_book(feed_ledger(spark, base_dir), read_table(spark, base_dir, "schedules"))


def expand_schedules_for_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.expand_for_periods(
        read_table(spark, base_dir, "schedules"), read_table(spark, base_dir, "report_periods")
    )


def schedule_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, month and category: the expanded schedule book against the
    feed ledger, showing where spending departs from what was declared."""
    expanded = sched.expand_schedule_book(read_table(spark, base_dir, "schedules"))
    return sched.plan_vs_actual(expanded, feed_ledger(spark, base_dir))
