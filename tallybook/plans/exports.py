"""Jobs over raw statement exports: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the Parquet tables ``statement_lines``,
``statement_files``, ``statement_profiles`` and, for categorising,
``accounts`` and ``category_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.csv_records import csv_lines
from tallybook.operators import statements as st
from tallybook.operators.ledger import complete_ledger as merge_ledgers
from tallybook.plans.feed import ledger_from_postings
from tallybook.sources.statement_files import read_csv_folder
from tallybook.sources.tables import new_output_dir, read_table


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every statement line with its parsed fields and reject reason."""
    lines = st.attach_files(read_table(spark, base_dir, "statement_lines"), read_table(spark, base_dir, "statement_files"))
    return st.parse_lines(lines, read_table(spark, base_dir, "statement_profiles"))


def exports_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated, categorised ledger of all exports (not written)."""
    rules = read_table(spark, base_dir, "category_rules")
    return st.statement_ledger(parsed_lines(spark, base_dir), read_table(spark, base_dir, "accounts"), rules)


def statement_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.statement_rejects(parsed_lines(spark, base_dir))


def ingest_statement_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantines rejected lines, writes the ledger partitioned by booking
    month, and returns the written ledger."""
    return _write_ledger(spark, base_dir, parsed_lines(spark, base_dir))


def parsed_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of ``csv_uploads``, whose rows hold whole CSV files as text, parsed like statement lines."""
    uploads = read_table(spark, base_dir, "csv_uploads").withColumnRenamed("upload_id", "file_id")
    return st.parse_lines(csv_lines(uploads), read_table(spark, base_dir, "statement_profiles"))


def ingest_csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same from ``csv_uploads``."""
    return _write_ledger(spark, base_dir, parsed_uploads(spark, base_dir))


def complete_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ledger of the bank feed, the statement exports and the CSV uploads, shared bookings counted once."""
    lines = parsed_lines(spark, base_dir).unionByName(parsed_uploads(spark, base_dir), allowMissingColumns=True)
    files = st.statement_ledger(lines, read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "category_rules"))
    return merge_ledgers(ledger_from_postings(spark, base_dir), files)


def read_statements(spark: SparkSession, folder: str, uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Typed lines of the ``.csv`` files in ``folder``, rejected ones with their reason.

    ``uploads`` gives each file's ``upload_id``, ``account_id`` and
    ``profile_id`` by its ``file_name``; other files are left out.
    """
    known = uploads.select("file_name", F.col("upload_id").alias("file_id"), "account_id", "profile_id")
    lines = read_csv_folder(spark, folder).join(known, "file_name")
    return st.typed_lines(st.parse_lines(lines, profiles)).withColumnRenamed("file_id", "upload_id")


def _write_ledger(spark: SparkSession, base_dir: str, parsed: DataFrame) -> DataFrame:
    parsed = parsed.persist()
    out = new_output_dir(spark, "statement_ledger")
    st.statement_rejects(parsed).write.parquet(f"{out}/rejects")
    ledger = st.statement_ledger(parsed, read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "category_rules"))
    # Rebalancing gathers a month's rows in few files, but splits a month too large for one task.
    st.with_booking_month(ledger).hint("rebalance", "booking_month").write.partitionBy("booking_month").parquet(f"{out}/ledger")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/ledger").select(*st.LEDGER_KEY, "category")


def upload_date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.upload_date_bounds(parsed_lines(spark, base_dir), read_table(spark, base_dir, "statement_files"))


def statement_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.statement_overlap(parsed_lines(spark, base_dir), read_table(spark, base_dir, "statement_files"))


def exports_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.monthly_category_net(exports_ledger(spark, base_dir))


def statement_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.coverage_gaps(read_table(spark, base_dir, "statement_files"))
