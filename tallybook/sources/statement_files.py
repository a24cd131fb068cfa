"""Reading a folder of bank exports: CSV files with differing headers.

Spark reads the files by physical line, so no row ever holds a whole file.  A
quoted cell may run over several lines; whether a line starts inside one
follows from the lines before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.functions.csv_records import with_records

QUOTED = r'[^"]*+(?:""[^"]*+)*+'  # the inside of a quoted cell
CELLS = rf'(?:(?:"{QUOTED}"|(?!"))[^;\r]*+[;\r])*+'  # whole cells with what ends them
OPENS = rf'^{CELLS}"{QUOTED}\z'
STAYS_OPEN = rf'^{QUOTED}(?:\z|"[^;\r]*+[;\r]{CELLS}"{QUOTED}\z)'


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data record of each ``.csv`` file in ``folder``.

    Columns: ``file_name``, ``header`` (the file's first record), ``line_no``
    (from 1) and ``cells``, by the syntax of ``csv_lines``.  Names are told
    apart by case, and Spark skips names that start with a dot or underscore.
    If a quote is never closed, its cell runs to the end of the file, but for
    a line break there.  One task puts a file's lines in order, on disk if need be.
    """
    # Spark gives names as in a URL, but leaves plus signs as they are.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder).select(
        name.alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("_at"),
        "value",
        F.rlike("value", F.lit(OPENS)).cast("int").alias("_opens"),
        F.rlike("value", F.lit(STAYS_OPEN)).cast("int").alias("_stays"),
    )
    in_order = Window.partitionBy("file_name").orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A line either settles whether a quote is open after it, keeps that as it was, or turns it round.
    turned = lines.withColumn("_turns", F.sum(F.when(F.col("_opens") > F.col("_stays"), 1).otherwise(0)).over(so_far))
    settled = F.last(F.when(F.col("_opens") == F.col("_stays"), F.col("_opens") + F.col("_turns")), ignorenulls=True).over(so_far)
    is_open = turned.withColumn("_open", (F.coalesce(settled, F.lit(0)) + F.col("_turns")) % 2)
    starts = is_open.withColumn("_starts", 1 - F.lag("_open", 1, 0).over(in_order))
    pieces = starts.withColumn("_piece", F.sum("_starts").over(so_far)).groupBy("file_name", "_piece").agg(
        F.array_sort(F.collect_list(F.struct("_at", "value"))).alias("_lines")
    )
    texts = pieces.select("file_name", "_piece", F.array_join("_lines.value", "\n").alias("_text"))
    records = with_records(texts, "_text").select("file_name", "_piece", F.posexplode("_records").alias("_pos", "cells"))
    by_record = Window.partitionBy("file_name").orderBy("_piece", "_pos")
    numbered = records.select(
        "file_name", F.first("cells").over(by_record).alias("header"), (F.row_number().over(by_record) - 1).alias("line_no"), "cells"
    )
    return numbered.filter("line_no > 0")
