"""Finding passages of benchmark items in documents.

All windows of ten consecutive words of the items form one Aho-Corasick
automaton, which reads each normalised text once.  Matches are mapped back
to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value

#: Texts are normalised as UTF-8 bytes: A-Z lower-cased, ASCII punctuation and blanks one separator; other bytes stay.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Items per automaton.  A larger benchmark is scanned with several, one after the other.
ITEMS_PER_AUTOMATON = 50_000
RESULT = "n_words long, hits array<int>, items array<long>, spans array<struct<start: int, end: int>>"


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)


def item_windows(items: list[tuple[int | None, str | None]], size: int) -> dict[str, tuple[int, list[int]]]:
    """Each window as `` word word ... `` with its number of words and the ids of its items."""
    windows: dict[str, tuple[int, list[int]]] = {}
    for item_id, text in items:
        words = normalised(text).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - size + 1) if words else 0):
            part = words[i : i + size]
            ids = windows.setdefault(f" {' '.join(part)} ", (len(part), []))[1]
            if item_id is not None and item_id not in ids:
                ids.append(item_id)
    return windows


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[int], list[int], list[dict]]:
    """Number of words, positions of hit words, ids of found items, and hit spans in characters."""
    flat = normalised(text)
    words = flat.split()
    if not words or not len(automaton):
        return len(words), [], [], []
    ends, items = defaultdict(int), set()
    line = f" {b' '.join(words).decode('latin-1')} "
    for end, (size, ids) in automaton.iter(line):
        ends[end] = max(ends[end], size)
        items.update(ids)
    if not ends:
        return len(words), [], [], []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
    hit = np.zeros(len(words) + 1, np.int64)
    last = np.searchsorted(spaces, list(ends))  # the word before the space that ends a match has this number, from 1
    np.add.at(hit, last - np.array(list(ends.values())), 1)
    np.add.at(hit, last, -1)
    hits = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
    # Bytes map one to one onto the original; characters are counted by their first bytes.
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    places = np.array([m.span() for m in re.finditer(rb"[^ ]+", flat)])
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    spans = [{"start": int(chars[places[r[0]][0]]), "end": int(chars[places[r[-1]][1]])} for r in runs]
    return len(words), hits.tolist(), sorted(items), spans


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds ``_found``: ``n_words``, ``hits`` (word positions), ``items`` and ``spans``.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  A window is ``window`` consecutive words of an item
    (``item_id, text``), or the whole item if it is shorter; every word
    inside an occurrence is hit.  Null and empty texts have no words and
    match nothing.  An item without id still hits words but is not listed.
    ``spans`` are stretches of hit words as character offsets, end exclusive.

    Benchmarks are fixed test sets; their items are read to the driver in
    portions of ``ITEMS_PER_AUTOMATON``, and each portion scans the texts.
    """
    ship_by_value(__name__)
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator()
    found, portion = [], []
    for row in items:
        portion.append((row[0], row[1]))
        if len(portion) == ITEMS_PER_AUTOMATON:
            found.append(_scanner(item_windows(portion, window))(F.col("text")))
            portion = []
    if portion or not found:
        found.append(_scanner(item_windows(portion, window))(F.col("text")))
    if len(found) == 1:
        return documents.withColumn("_found", found[0])
    parts = documents.withColumn("_parts", F.array(*found))
    merge = lambda name: F.array_sort(F.array_distinct(F.flatten(F.col(f"_parts.{name}"))))
    return parts.withColumn("_found", F.struct(F.col("_parts")[0]["n_words"].alias("n_words"), *[merge(n).alias(n) for n in ("hits", "items", "spans")])).drop("_parts")


def _scanner(windows: dict[str, tuple[int, list[int]]]):
    @F.pandas_udf(RESULT)
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for words, value in windows.items():
            automaton.add_word(words, value)
        automaton.make_automaton()
        for texts in batches:
            yield pd.DataFrame([scan(t, automaton) for t in texts], columns=["n_words", "hits", "items", "spans"])

    return passages
