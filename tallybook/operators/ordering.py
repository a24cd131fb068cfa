"""Sorting and paging the ledger without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.running import numbered
from tallybook.sources.tables import ensure_checkpoint_dir


def sort_ledger(ledger: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Globally numbers rows 1..n in the order of ``order`` (a total order).

    A range-partitioned sort puts ordered slices in ordered partitions.  The
    sorted data is checkpointed to the shared folder so partition ids and
    in-partition offsets are fixed; a tiny per-partition count table (one row
    per partition) then gives each partition its starting offset.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    sorted_rows = (
        ledger.select(*columns)
        .orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long").alias("position")
    )


def page_ledger(ledger: DataFrame, page: int = 0, size: int = 20, order_col: str = "posting_id") -> DataFrame:
    """Rows of one page of each account's statement table in (date, ``order_col``) order.

    The bound on the row number lets Spark cut every account to its first
    ``(page + 1) * size`` rows before the shuffle, so a large account is no
    heavier than a small one.
    """
    own = Window.partitionBy("account_id").orderBy("date", order_col)
    ranked = ledger.withColumn("position", F.row_number().over(own))
    return ranked.filter((F.col("position") <= (page + 1) * size) & (F.col("position") > page * size))


def write_pages(ledger: DataFrame, path: str, size: int = 20, order_col: str = "posting_id") -> None:
    """Stores the ledger below ``path`` with each row's ``position`` and ``page`` in its account.

    Rows are numbered once, in (date, ``order_col``) order from 1; pages count
    from 0.  Files are sorted by account and position, so reading one page
    skips all row groups but those that hold it, however deep the page lies.
    An account of any size spreads over several files.  ``ledger`` is read
    twice.
    """
    placed = numbered(ledger, ["account_id"], ["date", order_col], "position")
    paged = placed.withColumn("page", F.floor((F.col("position") - 1) / size))
    paged.repartitionByRange("account_id", "position").sortWithinPartitions("account_id", "position").write.parquet(path)


def read_page(stored: DataFrame, account_id: int, page: int) -> DataFrame:
    """One page of one account from a table of :func:`write_pages`; a negative page counts from the account's last."""
    own = stored.filter(F.col("account_id") == account_id)
    if page < 0:
        page += 1 + (own.agg(F.max("page")).first()[0] or 0)
    return own.filter(F.col("page") == page)


def last_pages(stored: DataFrame) -> DataFrame:
    """The last page of every account, which may hold fewer rows than the others."""
    last = stored.groupBy("account_id").agg(F.max("page").alias("page"))
    return stored.join(last, ["account_id", "page"])
