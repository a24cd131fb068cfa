"""Near-duplicate documents by SimHash fingerprints in vantage-point shards.

Distinct 64-bit fingerprints are dealt to shards by a vantage-point tree:
each node compares a fingerprint's Hamming distance to a vantage point with
a radius.  By the triangle inequality, two fingerprints that differ in at
most ``bits`` bits can be parted by a node only if the nearer one lies
within ``bits`` of the radius, so those few enter both sides and every close
pair meets in some shard.  Shards return spanning links, never all pairs,
and connected components join them to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.llm.text import BLANKS, let, lower_ascii, split_words
from tallybook.operators.similarity import connected_components
from tallybook.sources.tables import ensure_checkpoint_dir

#: Fingerprints that the tree is fitted on; all fingerprints are routed through it.
TREE_SAMPLE = 20_000
#: Fingerprints a shard should hold; larger ones that no vantage point can part are compared block by block.
SHARD_ROWS = 2_000
BLOCK_ROWS = 20_000


def _shingle_hashes(text: Column, words_each: int) -> Column:
    """XXH64 (seed 42) of every shingle; a shorter text is one shingle, an empty one has none."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (words_each - 1), F.lit(1)))
        each = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, words_each), " ")))
        return F.when(F.size(words) > 0, each).otherwise(F.array().cast("array<long>"))

    return let(split_words(lower_ascii(text), BLANKS), hashes)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in over half of ``hashes``, as a signed 64-bit integer."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):  # bounds memory for very long texts
        part = np.ascontiguousarray(hashes[start : start + (1 << 15)], dtype="<i8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_each: int = 3, *carried: str) -> DataFrame:
    """``doc_id, print``: the SimHash of each whole text; 0 for a text without words.  ``carried`` names further whole numbers to keep."""
    ship_by_value(__name__)
    kept = ["doc_id", *carried]

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ends = batch.column(len(kept)).values.to_numpy(), batch.column(len(kept)).offsets.to_numpy()
            prints = [majority_bits(hashes[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(prints, pa.int64())], [*kept, "print"])

    hashes = documents.select(*[F.col(name).cast("long") for name in kept], _shingle_hashes(F.col("text"), words_each).alias("hashes"))
    return hashes.mapInArrow(simhash, ", ".join(f"{name} long" for name in [*kept, "print"]))


def distances(prints: np.ndarray, one: np.int64) -> np.ndarray:
    """Number of bits in which each of ``prints`` differs from ``one``."""
    return np.bitwise_count((prints ^ one).view(np.uint64))  # of a signed number, numpy would count the magnitude


def split(prints: np.ndarray, bits: int) -> tuple[np.int64, int] | None:
    """Vantage point and radius that part ``prints`` best, or None if none takes a fifth off the larger side."""
    best, found = 0.8 * len(prints), None
    for vantage in prints[:: max(1, len(prints) // 5)]:
        within = np.cumsum(np.bincount(distances(prints, vantage), minlength=65))
        beyond = len(prints) - np.concatenate([np.zeros(bits, np.int64), within])[:65]
        larger = np.maximum(within, beyond)
        radius = int(larger.argmin())
        if larger[radius] < best:
            best, found = larger[radius], (vantage, radius)
    return found


def build_tree(sample: np.ndarray, bits: int, leaf: int) -> tuple | None:
    """Nested ``(vantage, radius, near, far)``; None is a shard."""
    node = split(sample, bits) if len(sample) > leaf else None
    if node is None:
        return None
    distance = distances(sample, node[0])
    near, far = sample[distance <= node[1]], sample[distance > node[1] - bits]
    return (*node, build_tree(near, bits, leaf), build_tree(far, bits, leaf))


def route(prints: np.ndarray, tree: tuple | None, bits: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that ``prints`` enter, numbered by their path."""
    if tree is None or not len(prints):
        yield shard, prints
        return
    vantage, radius, near, far = tree
    distance = distances(prints, vantage)
    yield from route(prints[distance <= radius], near, bits, 2 * shard)
    yield from route(prints[distance > radius - bits], far, bits, 2 * shard + 1)


def spanning_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links (a, b) between prints at most ``bits`` apart that connect all that are linked."""
    node = split(prints, bits) if len(prints) > SHARD_ROWS else None
    if node is not None:
        return [link for _, part in route(prints, (*node, None, None), bits) for link in spanning_links(part, bits)]
    links, rest = [], np.unique(prints)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            close = distances(rest, one) <= bits
            if close.any():
                links += [(int(one), int(other)) for other in rest[close]]
                reached.extend(rest[close])
                rest = rest[~close]
    return links


def _links(distinct: DataFrame, bits: int) -> DataFrame:
    """Spanning links ``a, b`` between the distinct fingerprints ``v``."""
    total = distinct.count()
    sample = distinct.sample(min(1.0, TREE_SAMPLE / max(total, 1)), seed=7).limit(2 * TREE_SAMPLE)
    fitted = np.array([row[0] for row in sample.collect()], np.int64)
    tree = build_tree(fitted, bits, max(8, int(len(fitted) * SHARD_ROWS / max(total, 1))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, prints in route(batch["v"].to_numpy(), tree, bits):
                # The path may be longer than 64 bits; its text names the shard.
                yield pd.DataFrame({"shard": f"{shard:x}", "v": prints})

    dealt = distinct.select("v").mapInPandas(deal, "shard string, v long")
    # A shard beyond BLOCK_ROWS is cut into blocks, and every two blocks meet in a group of their own.
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    large = {row.shard: row.blocks for row in blocks.filter("blocks > 1").collect()}  # at most one per leaf of the tree
    parts = F.coalesce(F.create_map(*[F.lit(x) for item in large.items() for x in item])[F.col("shard")], F.lit(1)) if large else F.lit(1)
    block = F.pmod(F.xxhash64("v"), parts).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j")))
    met = dealt.select("shard", "v", F.explode(meetings).alias("m")).select("shard", "m.i", "m.j", "v")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(group["v"].to_numpy(), bits), columns=["a", "b"], dtype="int64")

    return met.groupBy("shard", "i", "j").applyInPandas(compare, "a long, b long")


def _groups(documents: DataFrame, words_each: int, bits: int, *carried: str) -> DataFrame:
    """``doc_id, print, component_id``, the group's own ``label`` and what is ``carried``."""
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, words_each, *carried).checkpoint()
    distinct = prints.groupBy(F.col("print").alias("v")).agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(distinct, _links(distinct, bits), []).join(distinct, "v")
    smallest = labels.groupBy("label").agg(F.min("first").alias("component_id"))
    return prints.join(labels.join(smallest, "label").select(F.col("v").alias("print"), "component_id", "label"), "print")


def group_near_duplicates(documents: DataFrame, words_each: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``documents`` (``doc_id, text``).

    Texts are lower-cased (A-Z) and cut into shingles of ``words_each`` words
    between blanks.  Fingerprints that differ in at most ``bits`` bits are
    linked; ``component_id`` is the smallest id among all documents reachable
    over links.  Null, empty and blank texts have fingerprint 0 and are linked
    like any other.  Repeated rows stay repeated.  Null ids are never the
    smallest; a group of null ids only has a null ``component_id``.
    """
    return _groups(documents, words_each, bits).select("doc_id", "print", "component_id")


def drop_near_duplicates(documents: DataFrame, words_each: int = 3, bits: int = 2) -> DataFrame:
    """Keeps one row of each group, one with the smallest id; rows without id stay.

    Rows are told apart by ``doc_id`` and a 64-bit hash of the text, so texts
    that share an id are judged each by its own group.
    """
    row = ["doc_id", "_text_hash"]
    hashed = documents.withColumn("_text_hash", F.xxhash64("text"))
    groups = _groups(hashed, words_each, bits, "_text_hash").select(*row, "component_id", "label").checkpoint()
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(*row)
    # Only a repeated id leaves a group with several rows of its smallest id.
    place = F.row_number().over(Window.partitionBy("doc_id", "label").orderBy("_text_hash"))
    firsts = groups.filter(F.col("doc_id") == F.col("component_id")).groupBy("label", *row).agg(F.count(F.lit(1)).alias("n"))
    repeated = firsts.withColumn("place", place).filter("place > 1 OR n > 1").select(*row, "place").checkpoint()
    kept = hashed.join(copies.unionByName(repeated.select(*row)), row, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(hashed.join(repeated.filter("place = 1"), row, "left_semi").dropDuplicates(row))
    return kept.select(*documents.columns)
