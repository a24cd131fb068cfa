"""Reading folders of CSV files by line gives what reading whole texts gives."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from tallybook.functions.csv_records import csv_lines
from tallybook.operators.ledger import complete_ledger
from tallybook.plans import exports
from tallybook.sources.statement_files import read_csv_folder
from tallybook.sources.tables import new_output_dir, read_table


def _write(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)


def _rows(df):
    return sorted((r.file_name, r.line_no, tuple(r.header), tuple(r.cells)) for r in df.collect())


def test_files_read_as_whole_texts_do(spark):
    # Made-up texts of the characters that matter to the syntax, in every kind of disorder.
    rng = random.Random(11)
    files = {f"f{n} (ü+50%).csv": "".join(rng.choice('"";;\n\r\na') for _ in range(rng.randrange(60))) + '"\nz' for n in range(400)}
    files |= {"empty.csv": "", "mark.csv": '\ufeff"a";b\r\n"1\r\n;""2""";3\r\n\r\n', "long.csv": 'a;b\n"' + "x;\n" * 50_000 + '";2\n3;4'}
    folder = new_output_dir(spark, "csv-test").removeprefix("file:")
    _write(folder, files | {"other.CSV": "a\n1\n", "other.txt": "a\n1\n"})
    want = csv_lines(spark.createDataFrame(list(files.items()), "file_name string, content string"))
    assert _rows(read_csv_folder(spark, folder)) == _rows(want)


def test_large_files_are_split(spark):
    folder = new_output_dir(spark, "csv-test").removeprefix("file:")
    files = {"a.csv": 'n;text\n' + "".join(f'{n};"line\n{n}"\n' for n in range(2_000)), "b.csv": "text;n\nx;1\n"}
    _write(folder, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = _rows(read_csv_folder(spark, folder))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = [("a.csv", n + 1, ("n", "text"), (str(n), f"line\n{n}")) for n in range(2_000)]
    assert got == lines + [("b.csv", 1, ("text", "n"), ("x", "1"))]


def test_statement_folder_equals_uploaded_texts(spark, odd_dir):
    uploads = read_table(spark, odd_dir, "csv_uploads")
    folder = new_output_dir(spark, "csv-test").removeprefix("file:")
    _write(folder, {r.file_name: r.content for r in uploads.collect()})
    typed = exports.read_statements(spark, folder, uploads, read_table(spark, odd_dir, "statement_profiles"))
    assert {r.reason for r in typed.select("reason").distinct().collect()} >= {None, "bad_date", "bad_amount"}
    assert typed.filter("reason IS NOT NULL AND amount IS NOT NULL").count() == 0
    ledger = exports.ingest_csv_uploads(spark, odd_dir).drop("category")
    accepted = typed.filter("reason IS NULL").select(*ledger.columns).distinct()
    assert accepted.exceptAll(ledger).count() == 0 and ledger.exceptAll(accepted).count() == 0


def test_complete_ledger_counts_shared_bookings_once(spark):
    day = dt.date(2024, 5, 2)
    # Made-up bookings: two equal ones in the feed, of which an export shows one, and texts that differ a little.
    twins = [(1, n, day, "Kiosk", Decimal("-2.00"), "", "Card", "Food") for n in (10, 11)]
    feed = spark.createDataFrame(
        twins + [(2, 12, day, "Kiosk", Decimal("-3.00"), "", "Card", "Food")],
        "account_id long, posting_id long, date date, payment_party string, amount decimal(18,2), description string, type_of_transfer string, category string",
    )
    files = spark.createDataFrame(
        [(a, day, party, "Card", "", Decimal(amount), "Other") for a, party, amount in [(1, "Kiosk", "-2.00"), (1, "kiosk", "-2.00"), (1, "Kiosk", "-3.00")]],
        "account_id long, date date, payment_party string, type_of_transfer string, description string, amount decimal(18,2), category string",
    )
    got = {(r.account_id, r.source, r.posting_id, r.payment_party, str(r.amount), r.category) for r in complete_ledger(feed, files).collect()}
    assert got == {
        (1, "feed", 10, "Kiosk", "-2.00", "Food"),
        (1, "feed", 11, "Kiosk", "-2.00", "Food"),
        (2, "feed", 12, "Kiosk", "-3.00", "Food"),
        (1, "file", None, "kiosk", "-2.00", "Other"),
        (1, "file", None, "Kiosk", "-3.00", "Other"),
    }


def test_complete_ledger_of_all_sources(spark, small_dir):
    counts = dict(exports.complete_ledger(spark, small_dir).groupBy("source").count().collect())
    key = exports.st.LEDGER_KEY
    files = exports.ingest_statement_exports(spark, small_dir).unionByName(exports.ingest_csv_uploads(spark, small_dir)).select(*key)
    feed = exports.ledger_from_postings(spark, small_dir)
    assert counts == {"feed": feed.count(), "file": files.subtract(feed.select(*key)).count()}
