"""Streaming statement ingest: exports parsed as they arrive.

Each arriving row is one export line with its file's name, header, profile
and arrival time.  Lines are parsed and checked exactly as in the batch
ingest; rejected lines go to a quarantine table, accepted ones are
de-duplicated on the ledger key by the state store (no watermark, so an
export received hundreds of days late still counts and a line repeated by
an overlapping export is kept once), categorised, and appended to a ledger
table partitioned by booking month.  File sinks with checkpoints make a
restart resume exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import statements as st
from tallybook.operators.categorize import categorize

UPLOAD_SCHEMA = (
    "file_id long, line_no int, account_id long, cells array<string>, profile_id long, "
    "file_name string, header array<string>, received_at timestamp"
)


def read_upload_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Parquet files of uploaded export lines dropped into ``input_dir``, oldest first."""
    return (
        spark.readStream.schema(UPLOAD_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )


def start_statement_ingest(
    uploads: DataFrame,
    profiles: DataFrame,
    accounts: DataFrame,
    rules: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
) -> list[StreamingQuery]:
    """Starts the quarantine and ledger queries; both stop when the input is drained."""
    parsed = st.parse_lines(uploads, profiles)
    rejects = (
        st.statement_rejects(parsed)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/rejects")
        .trigger(availableNow=True)
        .start(f"{out_dir}/rejects")
    )
    fresh = st.accepted_lines(parsed).select(*st.LEDGER_KEY).dropDuplicates(st.LEDGER_KEY)
    with_sets = fresh.join(accounts.select("account_id", "rule_set_id"), "account_id", "left")
    ledger = st.with_booking_month(categorize(with_sets, rules).select(*st.LEDGER_KEY, "category"))
    ledger_query = (
        ledger.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/ledger")
        .partitionBy("booking_month")
        .trigger(availableNow=True)
        .start(f"{out_dir}/ledger")
    )
    return [rejects, ledger_query]


def statement_ledger_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/ledger").select(*st.LEDGER_KEY, "category")
