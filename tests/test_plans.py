"""Plan shape and invariance: no Python on rows, no all-pairs joins,
results independent of partitioning and of other accounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallybook.operators import reports
from tallybook.plans import detection, exports, feed, schedule_book

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    feed.monthly_summary,
    feed.running_balance,
    feed.category_report,
    feed.period_summary,
    feed.page_ledger,
    feed.rule_hits,
    exports.statement_overlap,
    exports.exports_monthly_report,
    schedule_book.combined_book,
    schedule_book.expand_schedules_for_periods,
    detection.similar_pairs,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioning_does_not_change_results(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (_rows(feed.monthly_summary(spark, odd_dir)), _rows(feed.running_balance(spark, odd_dir)), _rows(feed.sort_ledger(spark, odd_dir)))
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_accounts_do_not_affect_each_other(spark, odd_dir):
    ledger = feed.feed_ledger(spark, odd_dir).persist()
    busiest = ledger.groupBy("account_id").count().orderBy(F.desc("count"), "account_id").first().account_id
    alone = ledger.filter(F.col("account_id") == busiest)
    for report in (reports.category_report, reports.category_distribution, reports.monthly_totals):
        together = report(ledger).filter(F.col("account_id") == busiest)
        assert _rows(report(alone)) == _rows(together)
