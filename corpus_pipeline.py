"""Corpus preparation: from raw documents to token ids.

Each stage takes ``(spark, docs, base_dir)`` and returns what the next one
reads; ``base_dir`` holds the other tables (labels, benchmark).  ``run``
applies them to the documents table, writing each stage's result to the
shared checkpoint folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import decontamination, line_dedup, near_duplicates, quality, sentencepieces
from tallybook.sources.tables import ensure_checkpoint_dir, new_output_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, with cutoffs proven on the labels."""
    ensure_checkpoint_dir(spark)
    measured = quality.measure(docs).checkpoint()  # measuring costs far more than reading the measures back
    cutoffs = quality.fit_cutoffs(measured, read_table(spark, base_dir, "labels"))
    return quality.judge(measured, cutoffs).filter("_kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts long lines that three or more documents share from all but one of them."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return _counted(cleaned.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return found.filter(F.size("_found.hits") == 0).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, by the model file in the folder TOKENIZER_DIR."""
    return sentencepieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _counted(docs: DataFrame) -> DataFrame:
    """Keeps ``n_chars`` true where a stage changed the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("token ids", encode_texts),
]


def report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each stage removes, per source and language, to spot one that hits a source too hard.

    One row per stage, source and language that reach the stage, with the
    documents and characters before it and those it removed.  Encoding
    removes nothing and is left out.  Null sources and languages are groups of
    their own.
    """
    docs, parts = read_table(spark, base_dir, "documents"), []
    filters = STAGES[:-1]
    for step in range(len(filters) + 1):
        sizes = docs.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars"))
        # What one stage leaves is what the next one reads.
        if step > 0:
            parts.append(sizes.select(F.lit(step).alias("step"), "source", "lang", F.lit(0).alias("docs"), F.lit(0).alias("chars"), F.col("docs").alias("left"), F.col("chars").alias("chars_left")))
        if step < len(filters):
            parts.append(sizes.select(F.lit(step + 1).alias("step"), "source", "lang", "docs", "chars", F.lit(0).alias("left"), F.lit(0).alias("chars_left")))
            name, stage = filters[step]
            path = new_output_dir(spark, "corpus-report", name.replace(" ", "-"))
            stage(spark, docs, base_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    sums = reduce(DataFrame.unionByName, parts).groupBy("step", "source", "lang").agg(*[F.sum(c).alias(c) for c in ("docs", "chars", "left", "chars_left")])
    return sums.select(
        "step", F.get(F.lit([name for name, _ in filters]), F.col("step") - 1).alias("stage"), "source", "lang",
        "docs", (F.col("docs") - F.col("left")).alias("docs_removed"), "chars", (F.col("chars") - F.col("chars_left")).alias("chars_removed"),
    )


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
