"""The stored table with one row per key, and the feed merged into it."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.sources.keyed_table import KeyedTable
from tallybook.sources.postings import current_postings, merge_daily_batches, posting_table
from tallybook.sources.tables import new_output_dir, read_table
from tallybook.streaming.postings import LABELLED_SCHEMA, merge_monthly_net, monthly_category_net_table

T = dt.datetime


def _sums(spark, path, part_by="k div 10"):
    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, path, "k long, n long", part_by, add)


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{path}/rows") for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_parts(spark):
    path = new_output_dir(spark, "keyed-test")
    table = _sums(spark, path)
    assert table.read().count() == 0
    table.merge(spark.range(30).selectExpr("id AS k", "1L AS n"), "a")
    before = _files(path)
    table.merge(spark.createDataFrame([(5, 10), (5, 1), (31, 7)], "k long, n long"), "b")
    assert {name.split("part=")[1].split("/")[0] for name in _files(path) - before} == {"0", "3"}
    want = {k: 1 for k in range(30)} | {5: 12, 31: 7}
    assert dict(table.read().collect()) == {k: n for k, n in want.items()}
    table.merge(spark.createDataFrame([(5, 10)], "k long, n long"), "b")  # the same batch again
    table.merge(spark.createDataFrame([], "k long, n long"), "c")
    assert dict(table.read().collect()) == want
    changed = table.changes("b").groupBy("k").agg(F.sum(F.col("n") * F.col("change")).alias("n")).filter("n <> 0")
    assert dict(changed.collect()) == {5: 11, 31: 7}
    assert table.changes("c").count() == 0
    assert [r.folder.split("part=")[1] for r in table.replaced_folders().collect()] == ["0"]
    with pytest.raises(ValueError, match="parted by"):
        _sums(spark, path, "k div 5").read()


def test_rows_without_a_log_entry_are_not_seen(spark):
    path = new_output_dir(spark, "keyed-test")
    table = _sums(spark, path)
    table.merge(spark.createDataFrame([(1, 1)], "k long, n long"), "a")
    # What a run leaves that stopped after writing its rows.
    spark.createDataFrame([(1, 99)], "k long, n long").write.parquet(f"{path}/rows/unfinished/part=0")
    assert dict(table.read().collect()) == {1: 1}


def test_daily_batches_in_any_order_and_again(spark, small_dir):
    postings = read_table(spark, small_dir, "postings")
    want = current_postings(postings)
    table = posting_table(spark, new_output_dir(spark, "keyed-test"), parts=3)
    recent = postings.filter("arrived_at >= '2024-12-01'")
    merge_daily_batches(table, recent, days_per_merge=20)
    merge_daily_batches(table, postings.filter("arrived_at < '2024-12-01'"), days_per_merge=400)
    for _ in range(2):
        got = table.read()
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
        table.merge(recent)


def test_monthly_net_survives_a_stop_between_its_merges(spark, monkeypatch):
    # Made-up versions of eight postings, corrected and replayed at random.
    rng = random.Random(4)
    path = new_output_dir(spark, "keyed-test")
    latest, seen = {}, []
    for batch in range(4):
        rows = rng.sample(seen, min(len(seen), 3))
        for _ in range(6):
            posting, at = rng.randrange(8), T(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(10**6))
            month = dt.date(2024, rng.randrange(1, 4), 1)
            rows.append((posting, posting % 2, month, rng.choice("xy"), Decimal(rng.randrange(-500, 500)) / 100, at))
        seen += rows
        for row in rows:
            if row[0] not in latest or row[5] > latest[row[0]][5]:
                latest[row[0]] = row
        labelled = spark.createDataFrame(rows, LABELLED_SCHEMA)
        with monkeypatch.context() as stopped:
            stopped.setattr(KeyedTable, "changes", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                merge_monthly_net(spark, path, labelled, f"b{batch}")
        for _ in range(2):
            merge_monthly_net(spark, path, labelled, f"b{batch}")
    want = {}
    for _, account, month, category, amount, _ in latest.values():
        want[(account, month, category)] = want.get((account, month, category), 0) + amount
    got = monthly_category_net_table(spark, path).collect()
    assert {(r.account_id, r.month, r.category): r.net for r in got} == want and len(got) == len(want)


def test_merged_rows_are_shuffled_once(spark, small_dir, capsys):
    table = posting_table(spark, new_output_dir(spark, "keyed-test"))
    postings = read_table(spark, small_dir, "postings")
    table.merge(postings)
    table._merged(table._folders(table._log()), postings).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
