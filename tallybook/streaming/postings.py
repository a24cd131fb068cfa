"""Streaming the bank feed: current postings and a self-correcting monthly report.

Postings arrive in arrival order, with exact replays and later corrections
of the same ``posting_id``, some hundreds of days after booking.  No
watermark is used: no late row may be dropped.  Each micro-batch is merged
into stored tables that hold one row per key at any time:

* ``start_posting_upsert`` keeps the latest version of every posting;
* ``start_monthly_category_net`` keeps the net per account, month and
  category.  A correction takes its old version's amount out again and a
  replay adds nothing.

A query that stopped anywhere, also between a merge and Spark's own record of
the batch, resumes from its checkpoint and merges each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.columns import MONEY
from tallybook.functions.dates import month_start
from tallybook.operators.categorize import categorize
from tallybook.sources.keyed_table import KeyedTable
from tallybook.sources.postings import POSTING_SCHEMA, current_postings, posting_table

LABELLED_SCHEMA = "posting_id long, account_id long, month date, category string, amount decimal(18,2), arrived_at timestamp"
NET_SCHEMA = "account_id long, month date, category string, net decimal(18,2), rows long"


def read_posting_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Parquet files of postings dropped into ``input_dir``, oldest first."""
    return (
        spark.readStream.schema(POSTING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )


def start_posting_upsert(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Merges each micro-batch into the posting table at ``table_dir``."""

    def merge(rows: DataFrame, batch_id: int) -> None:
        posting_table(rows.sparkSession, table_dir).merge(rows)

    return _start(stream, merge, checkpoint_dir)


def current_posting_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per posting_id: its latest version so far."""
    return posting_table(spark, table_dir).read()


def start_monthly_category_net(
    stream: DataFrame, accounts: DataFrame, rules: DataFrame, table_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Keeps the net per account, month and category at ``table_dir`` current.

    Each version is categorised as the ledger does (bank category kept, else
    the account's rules, else the fallback by sign) when it arrives, and
    stored with its category, so that a correction takes out what was added
    even if the rules have changed since.
    """
    with_sets = stream.join(accounts.select("account_id", "rule_set_id"), "account_id", "left")
    texts = {c: F.coalesce(c, F.lit("")) for c in ("payment_party", "description")}
    labelled = categorize(with_sets.withColumns(texts), rules, keep_existing="category", out_col="_label").select(
        "posting_id", "account_id", month_start(F.col("booked_on")).alias("month"), F.col("_label").alias("category"), "amount", "arrived_at"
    )

    def merge(rows: DataFrame, batch_id: int) -> None:
        merge_monthly_net(rows.sparkSession, table_dir, rows, f"{checkpoint_dir}#{batch_id}")

    return _start(labelled, merge, checkpoint_dir)


def merge_monthly_net(spark: SparkSession, table_dir: str, labelled: DataFrame, batch: str) -> None:
    """Merges one batch of categorised posting versions, then what it changed in the sums.

    If the run stops between the two merges, running the batch again skips the
    first and finishes the second.
    """
    versions = KeyedTable(spark, f"{table_dir}/versions", LABELLED_SCHEMA, "pmod(xxhash64(posting_id), 16)", current_postings)
    versions.merge(labelled, batch)
    signed = versions.changes(batch).withColumn("net", F.col("amount") * F.col("change")).withColumnRenamed("change", "rows")
    changed = _sum_by_category(signed).filter((F.col("net") != 0) | (F.col("rows") != 0))
    _net_table(spark, table_dir).merge(changed, batch)


def monthly_category_net_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current net per account, month and category that has postings."""
    return _net_table(spark, table_dir).read().filter(F.col("rows") > 0).drop("rows")


def _net_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    # Most postings arrive soon after booking, so a batch rewrites few months.
    return KeyedTable(spark, f"{table_dir}/net", NET_SCHEMA, "date_format(month, 'yyyy-MM')", _sum_by_category)


def _sum_by_category(rows: DataFrame) -> DataFrame:
    return rows.groupBy("account_id", "month", "category").agg(F.sum("net").cast(MONEY).alias("net"), F.sum("rows").alias("rows"))


def _start(rows: DataFrame, merge, checkpoint_dir: str) -> StreamingQuery:
    return rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
