"""Corpus jobs: each takes ``(spark, base_dir)`` and covers its whole table.

They run the operators of this package with production parameters and
return one row per document or page, with texts replaced by counts, spans
and digests so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import (
    decontamination,
    embedding_duplicates,
    language_model,
    licenses,
    line_dedup,
    near_duplicates,
    quality,
    repeated_passages,
    secrets,
    sentencepieces,
    web_archives,
)
from tallybook.sources.tables import ensure_checkpoint_dir, new_output_dir, read_table


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def rate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    ensure_checkpoint_dir(spark)
    # Only the measures are written: one scan of the texts serves both the cutoffs and the verdicts.
    measured = quality.measure(read_table(spark, base_dir, "documents")).select("doc_id", "lang", "_measures").checkpoint()
    cutoffs = quality.fit_cutoffs(measured, read_table(spark, base_dir, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id",
        *[f"_measures.{name}" for name in ("n_words", "word_chars", "n_symbols")],
        F.col("_measures.lines.again").cast("long").alias("n_dup_lines"),
        "_measures.n_repeat_words",
        quality.fails_base_rules().alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def drop_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the long lines that three or more documents share, as digests."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), _digest(F.col("text")).alias("kept_sha256")
    )


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten in a row."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, read_table(spark, base_dir, "benchmark"))
    counts = found.select("doc_id", "_found")
    return counts.select(
        "doc_id",
        "_found.n_words",
        F.size("_found.hits").cast("long").alias("n_hit"),
        F.size("_found.items").cast("long").alias("n_items"),
        _digest(F.array_join(F.array_sort(F.col("_found.items").cast("array<string>")), ",")).alias("items_sha256"),
        (F.size("_found.hits") > 0).alias("contaminated"),
        F.col("_found.spans").alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest document it is linked to."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def encode_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and the digest of the text decoded from them.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepieces.encode(read_table(spark, base_dir, "documents"), model_file)
    return sentencepieces.decode(encoded, model_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", _digest(F.col("text")).alias("decoded_sha256")
    )


def find_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the best notice's score."""
    found = licenses.find_licences(read_table(spark, base_dir, "documents")).select("doc_id", "_licences")
    places = F.col("_licences.places")
    phrases = F.filter(places, lambda p: p["is_phrase"])
    starts = F.transform(phrases, lambda p: p["start"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "_licences.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials of every document: counts by pattern, and all findings as ``kind:start:end``."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "_secrets")
    names = F.lit(list(secrets.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("_secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{secrets.KINDS[kind]}") for kind in range(3)],
        _digest(listed(F.filter("_secrets", lambda s: s["kind"] < 3))).alias("base_sha256"),
        listed(F.col("_secrets")).alias("spans"),
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to WARC archives, repeated payloads once, and lists the records read back."""
    path = new_output_dir(spark, "warc")
    web_archives.write_archives(read_table(spark, base_dir, "pages"), path)
    return web_archives.read_archives(spark, path)


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of 400 bytes that stand elsewhere too, as counts and digests."""
    cut = repeated_passages.cut_repeats(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean log score of every document's words under a bigram model of all documents."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"))


def group_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings that nearly equal others of their label, and the one to keep of each group."""
    groups = embedding_duplicates.group_embeddings(read_table(spark, base_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
