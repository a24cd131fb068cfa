"""Streaming feed operators: restart in the middle, late rows and corrections."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from tallybook.operators import reports
from tallybook.operators.ledger import ledger_from_postings
from tallybook.sources.postings import current_postings
from tallybook.sources.tables import shared_dir
from tallybook.streaming import postings as feed_stream

RULES = "rule_set_id long, position int, category string, rule string"

D, T = dt.date, dt.datetime

# Made-up feed: a replay, a correction arriving in the second batch and a
# posting booked a year before it arrives.
BATCH_1 = [
    (1, 10, D(2022, 1, 3), "Corner Market", Decimal("-5.00"), None, "Card", None, T(2022, 1, 3, 9)),
    (1, 10, D(2022, 1, 3), "Corner Market", Decimal("-5.00"), None, "Card", None, T(2022, 1, 3, 9)),
    (2, 10, D(2022, 1, 9), "Employer", Decimal("100.00"), "pay", "Credit", "Pay", T(2022, 1, 9, 9)),
]
BATCH_2 = [
    (1, 10, D(2022, 1, 3), "Corner Market", Decimal("-6.50"), "fixed", "Card", "Groceries", T(2022, 2, 1, 9)),
    (3, 10, D(2021, 2, 1), "Old Shop", Decimal("-1.00"), None, "Card", None, T(2022, 2, 2, 9)),
    (2, 10, D(2022, 1, 9), "Employer", Decimal("100.00"), "pay", "Credit", "Pay", T(2022, 1, 9, 9)),
]


def _write(spark, rows, folder, name):
    df = spark.createDataFrame(rows, feed_stream.POSTING_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_results_equal_batch_results(spark):
    root = os.path.join(shared_dir(spark), "stream-test", uuid.uuid4().hex)
    inbox = os.path.join(root, "inbox")
    accounts = spark.createDataFrame([(10, 1)], "account_id long, rule_set_id long")
    rules = spark.createDataFrame([(1, 1, "Food", '{"payment_party": ["market"]}')], RULES)
    for step, rows in enumerate([BATCH_1, BATCH_2]):
        _write(spark, rows, inbox, f"batch{step}")
        stream = feed_stream.read_posting_stream(spark, os.path.join(inbox, "*"))
        feed_stream.start_posting_upsert(stream, f"{root}/table", f"{root}/ck1").awaitTermination()
        stream = feed_stream.read_posting_stream(spark, os.path.join(inbox, "*"))
        feed_stream.start_monthly_category_net(stream, accounts, rules, f"{root}/net", f"{root}/ck2").awaitTermination()
    all_rows = spark.createDataFrame(BATCH_1 + BATCH_2, feed_stream.POSTING_SCHEMA)
    want = current_postings(all_rows)
    got = feed_stream.current_posting_table(spark, f"{root}/table")
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    net = {(r.month, r.category): r.net for r in feed_stream.monthly_category_net_table(spark, f"{root}/net").collect()}
    batch = reports.monthly_category(ledger_from_postings(all_rows, accounts, rules), "net")
    assert net == {(r.month, r.category): r.net for r in batch.collect()}
    assert net[(D(2022, 1, 1), "Groceries")] == Decimal("-6.50")
    assert (D(2022, 1, 1), "Food") not in net
