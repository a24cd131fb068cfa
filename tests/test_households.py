"""Household books, stated balances and raw CSV uploads, on rows made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from tallybook.functions.csv_records import csv_lines
from tallybook.operators.balances import reconcile_balances
from tallybook.operators.households import household_monthly_summary, household_recurring
from tallybook.operators.recurring import find_series, price_changes
from tallybook.operators.reports import suggest_categories
from tallybook.plans import exports
from tallybook.sources.tables import read_table

D, M = dt.date, Decimal
LEDGER = "account_id long, date date, amount decimal(18,2), category string"


def test_household_months(spark):
    ledger = [
        (1, D(2024, 1, 5), M("100.00"), "Pay"), (1, D(2024, 1, 6), M("-30.00"), "Savings"), (2, D(2024, 1, 7), M("-5.00"), "Savings"),
        (2, D(2024, 3, 1), M("-7.00"), "Cash"), (2, D(2024, 3, 2), M("0.00"), "Food"), (3, D(2024, 1, 1), M("1.00"), "Pay"),
    ]
    settings = [(1, 9, ["Savings", "Savings"]), (2, 9, ["Cash"]), (3, None, []), (4, 8, [])]
    got = household_monthly_summary(spark.createDataFrame(ledger, LEDGER), spark.createDataFrame(settings, "account_id long, household_id long, internal_categories array<string>"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (9, D(2024, 1, 1), M("100.00"), M("5.00"), M("-30.00"), M("65.00"), 3),
        (9, D(2024, 2, 1), M(0), M(0), M(0), M(0), 0),
        (9, D(2024, 3, 1), M(0), M(0), M("-7.00"), M("-7.00"), 2),
    ]


def _subscription(spark):
    """A monthly payment that moves from account 1 to account 2 and becomes dearer, and one of an account on its own."""
    rows = [(i, 1 + (i > 4), D(2024, i, 3), "Film Club", "member fee", M("-8.00") if i < 7 else M("-10.00"), "Fun") for i in range(1, 10)]
    rows += [(20 + i, 3, D(2024, i, 9), "Gym", "fee", M("-20.00"), "Sport") for i in range(1, 6)]
    return spark.createDataFrame(rows, "posting_id long, account_id long, date date, payment_party string, description string, amount decimal(18,2), category string")


def test_household_series_spans_accounts(spark):
    settings = spark.createDataFrame([(1, 9), (2, 9), (3, None)], "account_id long, household_id long")
    got = household_recurring(_subscription(spark), settings, ["posting_id"]).collect()
    assert [(r.household_id, r.payment_party, r.first_date, r.amount, r.interval_months, r.samples, r.accounts) for r in got] == [
        (9, "Film Club", D(2024, 1, 3), M("-8.00"), 1, 9, 2)
    ]


def test_price_changes(spark):
    got = price_changes(*find_series(_subscription(spark)), ["posting_id"]).collect()
    assert [(r.account_id, r.posting_id, r.date, r.previous_amount, r.amount, r.change_percent) for r in got] == [
        (2, 7, D(2024, 7, 3), M("-8.00"), M("-10.00"), 25.0)
    ]


def test_category_suggestions(spark):
    parties = [(1, "Bakery 1", "Food"), (1, "Bakery 2", "Treats"), (2, "Bakery 2", "Food"), (2, "Bakery 3", ""), (3, "Bakery 3", "Unknown Payment"), (3, "Kiosk", "Unknown Payment"),
               (4, "Tie", "b"), (4, "Tie", "a"), (5, "Tie", "Unknown Income")]
    ledger = spark.createDataFrame([(a, p, c, D(2024, 1, 1), M("-1.00")) for a, p, c in parties], "account_id long, payment_party string, category string, date date, amount decimal(18,2)")
    merchants = spark.createDataFrame([("Bakery 1", "Bakery 1"), ("Bakery 2", "Bakery 1"), ("Bakery 3", "Bakery 1"), ("Kiosk", "Kiosk"), ("Tie", "Tie")], "payment_party string, group_label string")
    assert {tuple(r) for r in suggest_categories(ledger, merchants).collect()} == {
        (3, "Bakery 3", "Bakery 1", "Food", 2, 3), (3, "Kiosk", "Kiosk", None, 0, 0), (5, "Tie", "Tie", "a", 1, 2)
    }


def test_reconciled_balances(spark):
    ledger = [(1, D(2024, 1, 31), M("9.00"), "x"), (1, D(2024, 2, 1), M("5.00"), "x"), (1, D(2024, 2, 29), M("-1.00"), "x"), (3, D(2024, 1, 1), M("1.00"), "x")]
    stated = [(11, 1, D(2024, 1, 31), M("50.00")), (12, 1, D(2024, 2, 29), M("54.00")), (13, 1, D(2024, 4, 30), M("44.00")), (14, 1, D(2024, 5, 31), M("44.00")), (20, 2, D(2024, 1, 31), M("7.00"))]
    got = reconcile_balances(spark.createDataFrame(ledger, LEDGER), spark.createDataFrame(stated, "balance_id long, account_id long, as_of date, balance decimal(18,2)"))
    assert {r.balance_id: (r.expected, r.difference, r.new_difference) for r in got.collect()} == {
        11: (M("50.00"), M(0), None), 12: (M("54.00"), M(0), M(0)), 13: (M("54.00"), M("-10.00"), M("-10.00")), 14: (M("54.00"), M("-10.00"), M(0)), 20: (M("7.00"), M(0), None)
    }


def test_csv_text(spark):
    files = {
        1: '\ufeffa;b\r\n1;2\r\n\r\n"x;""y""\n z";w"q"\r\n',
        2: "a;b\r1;\r;2", 3: 'a\n"open; to\nthe end', 4: "", 5: None, 6: "a;b\n", 7: 'a\n""\n\n"b"c\n', 8: '\n\na;b\n1;"2";',
    }
    got = {}
    for r in csv_lines(spark.createDataFrame(list(files.items()), "file_id long, content string")).collect():
        got.setdefault(r.file_id, [r.header]).append(r.cells)
        assert r.line_no == len(got[r.file_id]) - 1
    assert got == {
        1: [["a", "b"], ["1", "2"], ['x;"y"\n z', 'w"q"']], 2: [["a", "b"], ["1", ""], ["", "2"]], 3: [["a"], ["open; to\nthe end"]],
        7: [["a"], [""], ["bc"]], 8: [["a", "b"], ["1", "2", ""]],
    }


def test_uploads_read_as_a_csv_reader_does(spark, small_dir):
    uploads = read_table(spark, small_dir, "csv_uploads")
    got = {(r.upload_id, r.line_no): (r.header, r.cells) for r in csv_lines(uploads).collect()}
    want = {}
    for u in uploads.collect():
        header, *lines = [r for r in csv.reader(io.StringIO(u.content.removeprefix("\ufeff"), newline=""), delimiter=";") if r]
        want |= {(u.upload_id, i): (header, cells) for i, cells in enumerate(lines, 1)}
    assert got == want and got
    ledger = exports.ingest_csv_uploads(spark, small_dir)
    assert 0 < ledger.count() == ledger.select(*ledger.columns[:-1]).distinct().count() < len(got)


def test_household_detection_leaves_nothing_in_storage(spark):
    settings = spark.createDataFrame([(1, 7, ["Savings"]), (2, 7, ["Savings"])], "account_id long, household_id long, internal_categories array<string>")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    household_recurring(_subscription(spark), settings, ["posting_id"]).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached
