"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallybook.sources.tables import new_output_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a Parquet table below the shared folder: read often, computed once, safe from lost executors."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
