"""The bank feed: current version of each posting, and keyed merges.

A posting may arrive several times: exact replays and later corrections
share its ``posting_id``.  Its current state is the row with the latest
``arrived_at``; rows tied there are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.sources.keyed_table import KeyedTable

SECONDS_A_DAY = 86_400

POSTING_SCHEMA = (
    "posting_id long, account_id long, booked_on date, payment_party string, amount decimal(18,2), "
    "description string, type_of_transfer string, category string, arrived_at timestamp"
)

POSTING_COLUMNS = (
    "posting_id",
    "account_id",
    "booked_on",
    "payment_party",
    "amount",
    "description",
    "type_of_transfer",
    "category",
    "arrived_at",
)


def current_postings(postings: DataFrame) -> DataFrame:
    """One row per posting_id: its latest version.

    ``row_number() = 1`` over ``posting_id`` lets Spark insert a window group
    limit on the map side, so replays and stale versions are cut before the
    shuffle.
    """
    w = Window.partitionBy("posting_id").orderBy(F.col("arrived_at").desc())
    return postings.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def posting_history(postings: DataFrame) -> DataFrame:
    """Every version of every posting with the time in which it was current.

    ``valid_from`` is its arrival and ``valid_to`` that of the next version,
    null for the latest; ``version`` counts from 1.  Replays add nothing.
    """
    w = Window.partitionBy("posting_id").orderBy("arrived_at")
    before = postings.withColumn("_before", F.lag("arrived_at").over(w))
    versions = before.filter(F.col("_before").isNull() | (F.col("_before") != F.col("arrived_at")))
    return versions.select(
        "posting_id",
        F.row_number().over(w).alias("version"),
        *POSTING_COLUMNS[1:-1],
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(w).alias("valid_to"),
    )


def posting_table(spark: SparkSession, path: str, parts: int = 16) -> KeyedTable:
    """The stored posting table at ``path``: one row per posting_id, its latest version.

    A new posting_id is inserted; a present one is replaced only by a row with
    a later ``arrived_at``.  Merging a batch again, or batches out of order,
    gives the same table.  ``parts`` is fixed once the table exists; choose it
    so that a part is some gigabytes.
    """
    return KeyedTable(spark, path, POSTING_SCHEMA, f"pmod(xxhash64(posting_id), {parts})", current_postings)


def merge_daily_batches(table: KeyedTable, postings: DataFrame, days_per_merge: int = 1) -> None:
    """Merges ``postings`` by the UTC day of ``arrived_at``, oldest first.

    A backlog of years can take many days in one merge: each merge reads the
    parts it touches, so fewer merges rewrite the table less often.
    """
    day = F.floor(F.unix_seconds("arrived_at") / SECONDS_A_DAY)
    days = sorted(r.day for r in postings.select(day.alias("day")).distinct().collect())
    for first in range(0, len(days), days_per_merge):
        span = days[first : first + days_per_merge]
        # Bounds on the column itself reach the Parquet scan.
        start, end = (F.timestamp_seconds(F.lit(d * SECONDS_A_DAY)) for d in (span[0], span[-1] + 1))
        table.merge(postings.filter((F.col("arrived_at") >= start) & (F.col("arrived_at") < end)))
