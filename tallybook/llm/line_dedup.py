"""Removing lines that many documents repeat, against levelled runs of line hashes.

A :class:`LineRuns` index remembers every long line seen so far as sorted
runs in the shared folder: line hash, number of documents, and the largest
document id holding the line.  Each batch of documents adds one run of its
own; once a level holds ``fan_in`` runs, they are merged into one run of the
next level, so an index of n batches has about log(n) runs to read.  A batch
is cleaned by joining its line hashes with the runs and dropping the lines
that are repeated and kept elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.text import BLANK_CHARACTERS, let, lower_ascii
from tallybook.sources.tables import new_output_dir

HASHES = ["h1", "h2"]


def _keys(text: Column, min_chars: int) -> Column:
    """Per line of the text: two 64-bit hashes of its key, or null if the key is short."""

    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(BLANK_CHARACTERS))
        pair = let(key, lambda k: F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit("line"), k).alias("h2")))
        return F.when(F.length(key) >= min_chars, pair)

    return F.transform(F.split(lower_ascii(text), "\n", -1), hashed)


def _merged(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*HASHES).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


class LineRuns:
    """Levelled sorted runs of line hashes below the shared folder.

    A line's key is the line without blanks at both ends, A-Z lower-cased;
    keys under ``min_chars`` characters are never repeated lines.  Every row
    counts as a document, repeated rows too; a null id is smaller than any
    other.
    """

    def __init__(self, spark: SparkSession, min_chars: int = 20, fan_in: int = 4):
        self.spark, self.min_chars, self.fan_in = spark, min_chars, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def _written(self, entries: DataFrame) -> DataFrame:
        path = new_output_dir(self.spark, "line-runs")
        entries.sortWithinPartitions(*HASHES).write.parquet(path)
        return self.spark.read.schema("h1 long, h2 long, n_docs long, keeper long").parquet(path)

    def add(self, documents: DataFrame) -> None:
        """Adds one run with the lines of ``documents`` (``doc_id, text``), then merges full levels."""
        keys = F.array_distinct(F.filter(_keys(F.col("text"), self.min_chars), lambda k: k.isNotNull()))
        lines = documents.select("doc_id", F.explode(keys).alias("k"))
        self.levels[0].append(self._written(_merged(lines.select("k.*", F.lit(1).alias("n_docs"), F.col("doc_id").alias("keeper")))))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._written(_merged(self._union(runs))))
                runs.clear()

    @staticmethod
    def _union(runs: list[DataFrame]) -> DataFrame:
        whole = runs[0]
        for run in runs[1:]:
            whole = whole.unionByName(run)
        return whole

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines in at least ``min_docs`` of the documents added so far, with their keeper."""
        runs = [run for level in self.levels for run in level]
        entries = runs[0] if len(runs) == 1 else _merged(self._union(runs))
        return entries.filter(F.col("n_docs") >= min_docs).select(*HASHES, "keeper")

    def clean(self, documents: DataFrame, min_docs: int = 3) -> DataFrame:
        """``documents`` with repeated lines cut from ``text``, and two counts added.

        A line in at least ``min_docs`` documents stays only in the largest id
        holding it, there as often as it stands.  ``_n_lines`` counts the lines
        before, ``_n_dropped`` those cut.  A null or empty text is one empty
        line.  Documents may hold any further columns.
        """
        # Positions and hashes are shuffled to the runs, whole texts only once, to their own dropped positions.
        row = [F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("_id"), F.xxhash64("text").alias("_copy")]
        lines = documents.select(*row, F.posexplode(_keys(F.col("text"), self.min_chars)).alias("pos", "k")).filter("k IS NOT NULL")
        repeats = self.repeated(min_docs)
        elsewhere = (F.col("k.h1") == F.col("h1")) & (F.col("k.h2") == F.col("h2")) & (F.col("keeper") > F.col("_id"))
        dropped = lines.join(repeats, elsewhere).groupBy("_id", "_copy").agg(F.sort_array(F.collect_set("pos")).alias("_dropped"))
        packed = documents.select(*row, F.struct("*").alias("_row")).join(dropped, ["_id", "_copy"], "left")
        lines_of = F.split(F.coalesce(F.col("_row.text"), F.lit("")), "\n", -1)

        def rest(all_lines: Column) -> Column:
            # The stretches between one dropped line and the next, put together.
            ends = F.concat(F.col("_dropped"), F.array(F.size(all_lines)))
            starts = F.concat(F.array(F.lit(0)), F.transform(F.col("_dropped"), lambda p: p + 1))
            stretches = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice(all_lines, s["a"] + 1, s["b"] - s["a"]))
            kept = F.when(F.col("_dropped").isNull(), F.col("_row.text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
            return F.struct(kept.alias("text"), F.size(all_lines).cast("long").alias("n"))

        cut = packed.withColumn("_rest", let(lines_of, rest))
        return cut.select(
            *[F.col("_rest.text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns],
            F.col("_rest.n").alias("_n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("_n_dropped"),
        )


def drop_repeated_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Indexes all of ``documents`` in batches of rising ids, then cleans them; see :meth:`LineRuns.clean`."""
    runs = LineRuns(documents.sparkSession, min_chars, fan_in=batches)
    bounds = sorted(set(documents.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    rank = sum((F.coalesce(F.col("doc_id") > bound, F.lit(False)).cast("int") for bound in bounds), F.lit(0))
    for batch in range(len(bounds) + 1):
        runs.add(documents.filter(rank == batch))
    return runs.clean(documents, min_docs)
