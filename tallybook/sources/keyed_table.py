"""A Parquet table with one row per key, into which batches are merged.

The table is cut into parts by an expression over its key.  A batch rewrites
only the parts it touches, into a new folder, and then appends one small file
to the table's log; until that file is there, readers see the table as it was.
A run that stops halfway leaves a folder that no log entry names.

There must be one writer at a time.  Folders that were replaced stay on disk:
readers may still use them, and ``changes`` compares against them.
``replaced_folders`` lists them for a clean-up job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "commit long, batch string, part string, folder string, part_by string"


@dataclass(frozen=True)
class KeyedTable:
    """A table below ``path``, created by its first merge.

    ``part_by`` is a SQL expression over key columns that gives a row's part,
    in letters, digits and dashes.  The list of parts passes through the
    driver, so choose it to have thousands of values at most; a part may hold
    any number of rows.  ``combine`` takes stored and new rows together and
    returns one row for each key among them.
    """

    spark: SparkSession
    path: str
    schema: str
    part_by: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """The current rows, one per key."""
        return self._rows(self._folders(self._log()))

    def merge(self, rows: DataFrame, batch: str | None = None) -> None:
        """Merges ``rows``; a named ``batch`` that was merged before is skipped.

        The name is only needed where merging rows twice would change the
        table, as with sums.  ``rows`` is read twice, once to find its parts.
        """
        log = self._log()
        if batch is not None and not log.filter(F.col("batch") == batch).isEmpty():
            return
        touched = [r.part for r in rows.select(self._part()).distinct().collect()]
        if not touched:
            return
        stored = {p: folder for p, folder in self._folders(log).items() if p in set(touched)}
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        self._merged(stored, rows).write.partitionBy("part").parquet(folder)
        last = log.agg(F.max("commit")).first()[0] or 0
        entries = [(last + 1, batch, p, f"{folder}/part={p}", self.part_by) for p in touched]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def changes(self, batch: str) -> DataFrame:
        """What a named batch did: the touched parts' rows before it with
        ``change`` -1 and after it with 1, so that sums of both give the difference."""
        log = self._log()
        written = log.filter(F.col("batch") == batch)
        after = self._folders(written)
        commit = written.agg(F.max("commit")).first()[0]
        earlier = self._folders(log.filter(F.col("commit") < F.lit(commit)))
        before = {p: folder for p, folder in earlier.items() if p in after}
        return self._rows(before).withColumn("change", F.lit(-1)).unionByName(self._rows(after).withColumn("change", F.lit(1)))

    def replaced_folders(self) -> DataFrame:
        """Folders of parts that a later merge wrote anew."""
        log = self._log()
        latest = log.groupBy("part").agg(F.max("commit").alias("latest"))
        return log.join(latest, "part").filter(F.col("commit") < F.col("latest")).select("folder")

    def _part(self) -> Column:
        return F.expr(self.part_by).cast("string").alias("part")

    def _merged(self, stored: dict[str, str], rows: DataFrame) -> DataFrame:
        """The new rows of the ``stored`` folders, with their part.

        They are written where ``combine`` leaves them: a part spreads over
        some files, but its rows are not shuffled a second time.
        """
        return self.combine(self._rows(stored).unionByName(rows.select(*self._columns()))).select("*", self._part())

    def _columns(self) -> Sequence[str]:
        return self.spark.createDataFrame([], self.schema).columns

    def _log(self) -> DataFrame:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)
        other = log.filter(F.col("part_by") != self.part_by).select("part_by").first()
        if other is not None:
            raise ValueError(f"the table is parted by {other.part_by}, not by {self.part_by}")
        return log

    def _folders(self, log: DataFrame) -> dict[str, str]:
        return {r.part: r.folder for r in log.groupBy("part").agg(F.max_by("folder", "commit").alias("folder")).collect()}

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())
