"""Cutting passages of 400 bytes or more that occur anywhere else in the corpus.

A passage repeats if the 400 bytes from some position on also start
elsewhere.  Comparing every position of a corpus would shuffle many times
its size, so positions are compared in runs:

1. Each window of 400 bytes elects an anchor, the 250-byte string inside it
   with the smallest hash.  Equal windows elect equal anchors at equal
   places.  Neighbouring windows mostly share their anchor and form a run.
   A window whose anchor stands nowhere else cannot repeat, which settles
   nearly all unique text.
2. Two runs that are equal as a whole repeat at every position, which
   settles the inside of long copies.
3. What is left are runs at the ends of copies.  Their windows are compared
   one by one, against one example of each different run with that anchor.

Strings are compared by 64-bit polynomial hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.llm.storage import written

ANCHOR_SHARE = 0.625
#: Bytes hashed at once; longer texts are hashed in overlapping segments.
SEGMENT = 1 << 20
ROW = ["id", "copy"]


class Hasher:
    """Hashes of all substrings of one length, from running sums of a polynomial over the bytes."""

    def __init__(self, limit: int):
        base = 0x9E3779B97F4A7C15
        self.values = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
        self.up, self.down = self._powers(base, limit), self._powers(pow(base, -1, 1 << 64), limit)

    @staticmethod
    def _powers(base: int, limit: int) -> np.ndarray:
        factors = np.full(limit + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.up[: len(data)])])

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def segments(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(data) - length + 1, SEGMENT):
        yield start, data[start : start + SEGMENT + length - 1]


def runs(data: np.ndarray, length: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, anchor hash and whole hash of each run of windows with one anchor."""
    anchor = int(length * ANCHOR_SHARE)
    for offset, part in segments(data, length):
        sums, at = hasher.sums(part), np.arange(len(part) - anchor + 1)
        hashes = hasher.hashes(sums, at, at + anchor)
        # The place in the low bits breaks ties to the left and names the anchor.
        low = np.uint64((1 << 21) - 1)
        elected = sliding_minimum((hashes & ~low) | at.astype(np.uint64), length - anchor + 1) & low
        starts = np.flatnonzero(np.concatenate([[True], elected[1:] != elected[:-1]]))
        ends = np.concatenate([starts[1:], [len(elected)]])
        yield starts + offset, ends - starts, hashes[elected[starts].astype(np.int64)], hasher.hashes(sums, starts, ends - 1 + length)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).astype(np.uint64).view(np.int64))


def _repeated(rows: DataFrame, key: str, weight: Column) -> DataFrame:
    """Values of ``key`` seen more than once.  Written first, so that Spark may split a frequent one when it is joined."""
    return written(rows.groupBy(key).agg(F.sum(weight).alias("times")).filter("times > 1").select(key), f"repeated-{key}")


def find_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Rows ``id, copy, lo, n``: windows lo to lo + n - 1 of a text start elsewhere too.

    ``documents`` has ``id, copy, text``; see :func:`cut_repeats`.
    """

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SEGMENT + length)
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                for found in runs(_bytes(text.as_py()), length, hasher):
                    same = [pa.repeat(batch.column(c)[i], len(found[0])) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*same, *map(_signed, found)], [*ROW, "lo", "n", "anchor", "whole"])

    every = documents.filter(F.octet_length("text") >= length).mapInArrow(list_runs, "id long, copy long, lo long, n long, anchor long, whole long")
    shared = written(every.join(_repeated(every, "anchor", F.lit(1)), "anchor"), "shared-runs")
    # Equal runs: all their windows repeat, and one of them stands for all in the comparison that follows.
    kinds = shared.groupBy("anchor", "n", "whole").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*ROW, "lo")).alias("example"))
    kinds = written(kinds, "kinds-of-runs")
    whole = shared.join(kinds.filter("times > 1").select("anchor", "n", "whole"), ["anchor", "n", "whole"]).select(*ROW, "lo", "n")
    # An anchor whose runs are all equal leaves nothing open.
    open_anchors = kinds.groupBy("anchor").agg(F.min("times").alias("fewest")).filter("fewest = 1").select("anchor")
    compared = kinds.join(open_anchors, "anchor").select("example.*", "n", F.least("times", F.lit(2)).alias("weight"))
    wanted = compared.groupBy(*ROW).agg(F.collect_list(F.struct("lo", "n", "weight")).alias("runs"))

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SEGMENT + length)
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                data = _bytes(text.as_py())
                for run in batch.column(3)[i].as_py():
                    at = np.arange(run["n"])
                    sums = hasher.sums(data[run["lo"] : run["lo"] + run["n"] + length - 1])
                    same = [pa.repeat(batch.column(c)[i], len(at)) for c in (0, 1)]
                    weight = pa.repeat(pa.scalar(run["weight"], pa.int64()), len(at))
                    yield pa.RecordBatch.from_arrays([*same, _signed(at + run["lo"]), weight, _signed(hasher.hashes(sums, at, at + length))], [*ROW, "lo", "weight", "hash"])

    examples = documents.join(wanted, ROW).select(*ROW, "text", "runs")
    windows = written(examples.mapInArrow(list_windows, "id long, copy long, lo long, weight long, hash long"), "windows")
    single = windows.filter("weight = 1").join(_repeated(windows, "hash", F.col("weight")), "hash").select(*ROW, "lo", F.lit(1).cast("long").alias("n"))
    return whole.unionByName(single)


def cut_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents`` (``doc_id, text``).

    Removes each UTF-8 byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same text or another one; strings are judged
    on the input.  ``kept`` holds the remaining bytes, ``n_spans`` counts the
    stretches removed.  A null text is empty.  Repeated rows repeat each
    other's text.
    """
    ship_by_value(__name__)
    texts = documents.select(F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("copy"), "text", "doc_id")
    covered = find_repeats(texts.select(*ROW, "text"), length).groupBy(*ROW).agg(F.collect_set(F.struct("lo", "n")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                data = _bytes(text.as_py())
                edges = np.zeros(len(data) + 1, np.int32)
                for repeat in repeats.as_py() or []:
                    edges[repeat["lo"]] += 1
                    edges[repeat["lo"] + repeat["n"] + length - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()), data[~gone].tobytes()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(covered, ROW, "left").select(F.col("doc_id").cast("long"), "text", "repeats")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
