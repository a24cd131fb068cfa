"""The feed ledger and its reports against plain pandas models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tallybook.operators import balances, ledger as ledger_ops, ordering, reports
from tallybook.plans import feed
from tallybook.sources.tables import read_table

RULES = "rule_set_id long, position int, category string, rule string"

POSTINGS = (
    "posting_id long, account_id long, booked_on date, payment_party string, amount decimal(18,2), "
    "description string, type_of_transfer string, category string, arrived_at timestamp"
)
D = dt.date
T = dt.datetime


def test_current_version_and_categories(spark):
    # Made-up feed rows: a replay, a correction, a null party and a bank label.
    rows = [
        (1, 10, D(2022, 1, 3), "Corner Market", Decimal("-5"), None, "Card", None, T(2022, 1, 3)),
        (1, 10, D(2022, 1, 3), "Corner Market", Decimal("-5"), None, "Card", None, T(2022, 1, 3)),
        (1, 10, D(2022, 1, 3), "Corner Market", Decimal("-6"), "fixed", "Card", None, T(2022, 2, 1)),
        (2, 10, D(2022, 1, 4), None, Decimal("7"), "", "Transfer", "", T(2022, 1, 4)),
        (3, 11, D(2022, 1, 5), "Corner Market", Decimal("0"), None, "Card", None, T(2022, 1, 5)),
        (4, 10, D(2022, 1, 6), "Savings plan", Decimal("-100"), None, "Card", "Savings", T(2022, 1, 6)),
    ]
    postings = spark.createDataFrame(rows, POSTINGS)
    accounts = spark.createDataFrame([(10, 1), (11, 2)], "account_id long, rule_set_id long")
    rules = spark.createDataFrame([(1, 1, "Food", '{"payment_party": ["market"]}')], RULES)
    got = {r.posting_id: r for r in ledger_ops.ledger_from_postings(postings, accounts, rules).collect()}
    assert len(got) == 4
    assert (got[1].amount, got[1].description, got[1].category) == (Decimal("-6.00"), "fixed", "Food")
    assert (got[2].payment_party, got[2].category) == ("", "")
    assert got[3].category == "Unknown Payment"
    assert got[4].category == "Savings"


def _pandas_ledger(spark, odd_dir) -> pd.DataFrame:
    return feed.feed_ledger(spark, odd_dir).toPandas()


def test_ledger_on_odd_tables(spark, odd_dir):
    ledger = _pandas_ledger(spark, odd_dir)
    postings = read_table(spark, odd_dir, "postings").toPandas()
    latest = postings.sort_values("arrived_at").groupby("posting_id").tail(1)
    assert len(ledger) == latest["posting_id"].nunique() == ledger["posting_id"].nunique()
    merged = latest.set_index("posting_id").join(ledger.set_index("posting_id"), rsuffix="_l")
    assert (merged["amount"] == merged["amount_l"]).all()
    kept = merged["category"].notna()
    assert (merged.loc[kept, "category"] == merged.loc[kept, "category_l"]).all()
    assert ledger["payment_party"].notna().all() and ledger["description"].notna().all()


def test_reports_on_odd_tables(spark, odd_dir):
    ledger_df = feed.feed_ledger(spark, odd_dir).persist()
    pdf = ledger_df.toPandas()
    pdf["month"] = pdf["date"].map(lambda d: d.replace(day=1))
    internal = pdf["category"] == "Savings"

    want = pdf.groupby(["account_id", "month", "category"])["amount"].sum()
    got = reports.monthly_category(ledger_df, "net").toPandas().set_index(["account_id", "month", "category"])["net"]
    assert got.sort_index().equals(want.sort_index().astype(object)) or dict(got) == dict(want)

    spend = pdf[pdf["amount"] < 0].groupby(["account_id", "category"])["amount"].sum().abs()
    got_spend = reports.category_spend(ledger_df).toPandas().set_index(["account_id", "category"])["spend"]
    assert dict(got_spend) == dict(spend)

    pay = pdf[(pdf["amount"] < 0) & ~internal]
    totals = reports.monthly_totals(ledger_ops.payments(ledger_df)).toPandas()
    for account, rows in totals.groupby("account_id"):
        acc = pay[pay["account_id"] == account]
        months = sorted(rows["month"])
        assert months[0] == min(acc["month"]) and months[-1] == max(acc["month"])
        assert len(months) == len(set(months))
        expect = (-acc.groupby("month")["amount"].sum()).to_dict()
        for m, t in zip(rows["month"], rows["total"]):
            assert t == expect.get(m, Decimal("0.00"))

    summary = balances.monthly_summary(ledger_df).toPandas()
    for account, rows in summary.groupby("account_id"):
        rows = rows.sort_values("month")
        acc = pdf[pdf["account_id"] == account]
        assert rows["closing_balance"].iloc[-1] == acc["amount"].sum()
        assert rows["rows"].sum() == len(acc)


def test_running_balance_and_sort(spark, odd_dir):
    ledger_df = feed.feed_ledger(spark, odd_dir).persist()
    pdf = ledger_df.toPandas().sort_values(["account_id", "date", "posting_id"])
    running: dict[int, Decimal] = {}
    want = []
    for account, amount in zip(pdf["account_id"], pdf["amount"]):
        running[account] = running.get(account, Decimal("0")) + amount
        want.append(running[account])
    pdf["want"] = want
    got = balances.running_balance(ledger_df).toPandas().set_index("posting_id")["balance"]
    assert (pdf.set_index("posting_id")["want"] == got.reindex(pdf["posting_id"])).all()

    ordered = ordering.sort_ledger(ledger_df, ["date", "amount", "posting_id"], ["posting_id", "date", "amount"]).toPandas()
    expect = pdf.sort_values(["date", "amount", "posting_id"])["posting_id"].tolist()
    assert ordered.sort_values("position")["posting_id"].tolist() == expect
    assert ordered["position"].tolist() and sorted(ordered["position"]) == list(range(1, len(expect) + 1))

    page = ordering.page_ledger(ledger_df, 0, 20).toPandas()
    for account, rows in pdf.groupby("account_id"):
        first = rows.sort_values(["date", "posting_id"])["posting_id"].head(20).tolist()
        got_page = page[page["account_id"] == account].sort_values("position")
        assert got_page["posting_id"].tolist() == first
        assert got_page["position"].tolist() == list(range(1, len(first) + 1))


def test_stored_pages_are_found_without_ranking(spark, tmp_path):
    rows = [(a, 1000 * a + i, D(2022, 1, 1 + i % 9)) for a, n in ((1, 45), (2, 20), (3, 1)) for i in range(n)]
    ordering.write_pages(spark.createDataFrame(rows, "account_id long, posting_id long, date date"), f"{tmp_path}/pages")
    stored = spark.read.parquet(f"{tmp_path}/pages")
    for account in (1, 2, 3, 4):
        ids = [p for a, p, d in sorted(rows, key=lambda r: (r[2], r[1])) if a == account]
        for page, want in ((0, ids[:20]), (2, ids[40:60]), (-1, ids[(len(ids) - 1) // 20 * 20 :])):
            found = ordering.read_page(stored, account, page)
            assert [r.posting_id for r in found.orderBy("position").collect()] == want
    plan = ordering.read_page(stored, 1, 2)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,2)" in plan and "Exchange" not in plan


def test_months_spanned_rule(spark):
    df = spark.createDataFrame(
        [(1, D(2022, 1, 1)), (1, D(2022, 1, 16)), (2, D(2022, 1, 1)), (2, D(2022, 1, 17)), (3, D(2022, 1, 1)), (3, D(2022, 12, 1))],
        "account_id long, date date",
    )
    got = {r.account_id: r.months for r in reports.months_in_ledger(df).collect()}
    assert got == {1: 0, 2: 1, 3: 11}


def test_box_statistics(spark):
    rows = [(1, D(2022, m, 1), Decimal(v), "c") for m, v in zip(range(1, 5), (1, 2, 3, 4))]
    rows += [(2, D(2022, m, 1), Decimal(v), "c") for m, v in zip(range(1, 8), (1, 2, 3, 4, 5, 6, 100))]
    df = spark.createDataFrame(rows, "account_id long, date date, amount decimal(18,2), category string")
    got = {r.account_id: r for r in reports.category_distribution(df).collect()}
    assert (got[1].q1, got[1].median, got[1].q3) == (1.5, 2.5, 3.5)
    assert (got[1].lower_whisker, got[1].upper_whisker, got[1].outliers) == (1.0, 4.0, 0)
    assert got[2].outliers == 1 and got[2].upper_whisker == 6.0 and got[2].max == 100.0


def test_periods(spark):
    ledger_rows = [(1, i, D(2022, 1, 1) + dt.timedelta(days=10 * i), Decimal(v), c) for i, (v, c) in enumerate(
        [("100", "Pay"), ("-10", "Food"), ("-50", "Savings"), ("-5", "Food"), ("20", "Pay")])]
    ledger_df = spark.createDataFrame(ledger_rows, "account_id long, posting_id long, date date, amount decimal(18,2), category string")
    periods = spark.createDataFrame(
        [(1, 1, D(2022, 1, 1), D(2022, 1, 21)), (2, 1, D(2022, 1, 11), D(2022, 1, 11)), (3, 1, D(2022, 2, 1), D(2022, 1, 1)), (4, 1, D(2023, 1, 1), D(2023, 2, 1))],
        "period_id long, account_id long, from_date date, to_date date",
    )
    got = {r.period_id: r for r in balances.period_summary(ledger_df, periods).collect()}
    assert (got[1].rows, got[1].income, got[1].payments, got[1].internal, got[1].net) == (3, Decimal("100.00"), Decimal("10.00"), Decimal("-50.00"), Decimal("40.00"))
    assert got[2].rows == 1 and got[3].rows == 0 and got[4].net == Decimal("0.00")
    inside = sorted((r.period_id, r.posting_id) for r in balances.filter_period(ledger_df, periods).collect())
    assert inside == [(1, 0), (1, 1), (1, 2), (2, 1)]


def test_savings_rate(spark):
    month = D(2024, 1, 1)
    rows = [(1, month, Decimal("2000.00"), Decimal("-300.00")), (2, month, Decimal("0.00"), Decimal("50.00")), (3, month, Decimal("100.00"), Decimal("25.00"))]
    summary = spark.createDataFrame(rows, "account_id long, month date, income decimal(18,2), internal decimal(18,2)")
    got = {r.account_id: (r.saved, r.rate) for r in balances.savings_rate(summary).collect()}
    assert got == {1: (Decimal("300.00"), 15.0), 2: (Decimal("-50.00"), None), 3: (Decimal("-25.00"), -25.0)}


def test_running_totals_do_not_depend_on_slices(spark):
    """One made-up account-day of many rows, dealt over several tasks, with a null key beside it."""
    from tallybook.operators.running import numbered, running_totals

    rows = [(None if i % 5 == 0 else 1, i * 7919 % 2003, i) for i in range(2003)]
    frame = spark.createDataFrame(rows, "key long, place long, value long").repartition(3)
    totals, want = {None: 0, 1: 0}, set()
    for key, place, value in sorted(rows, key=lambda r: r[1]):
        totals[key] += value
        want.add((key, place, totals[key]))
    placed = running_totals(frame, ["key"], ["place"], {"total": (F.sum, "value")})
    assert {(r.key, r.place, r.total) for r in placed.collect()} == want
    assert {r.n for r in numbered(frame, [], ["place"], "n").collect()} == set(range(1, 2004))
