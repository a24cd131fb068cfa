"""Reading the bank tables and locating shared output folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables, stream checkpoints and lineage cuts all go below it, so
    they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or None
    if path is None:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def new_output_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared folder for one run's written table."""
    return os.path.join(shared_dir(spark), "tallybook", *parts, uuid.uuid4().hex)


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once as a table below the shared folder, for jobs that read them several times."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points the SparkContext's checkpoint directory at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
