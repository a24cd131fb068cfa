"""Scoring texts with a bigram model counted over the corpus.

The model is stupid backoff (Brants et al., 2007): a word scores
c(before, word) / c(before) if that pair was seen often enough, else a fixed
factor times the word's own share of the corpus.

The counts are a table of n-gram hashes, split by hash value.  Texts are
packed into blocks of about a million words, and a block sends each of its
different n-grams there once, with its count.  So frequent n-grams make no
hot group, and far fewer bytes are shuffled than with a row for each word.
The corpus-wide counts come back to the block, which sums the scores of each
document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.llm.decontamination import normalised
from tallybook.llm.storage import written

ship_by_value(__name__)

#: Most words of a block, unless one text has more, and about as many different n-grams in a part of the count table.
BLOCK_WORDS = 1_000_000
BLOCK = "block string, doc_ids array<string>, lengths array<int>, n_words long, words binary, vocabulary binary"
SLICE = "block string, part long, steps binary, counts binary"
#: Odd factors that tell a word, a word as the first of a pair, and a pair apart when hashes are combined.
AS_CONTEXT, AS_FIRST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Stands before the first word of each text.
OPENING = np.uint64(xxhash.xxh3_64_intdigest(b""))


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, with bytes of equal weight side by side, since the high ones compress well."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _block(doc_ids: list[str | None], lengths: list[int], words: list[bytes]) -> pd.DataFrame:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    vocabulary = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    row = (uuid.uuid4().hex, doc_ids, lengths, len(words), pack(coded.indices.to_numpy()), pack(vocabulary))
    return pd.DataFrame([row], columns=["block", "doc_ids", "lengths", "n_words", "words", "vocabulary"])


def pack_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of whole texts: each word as its number in the block's own vocabulary of hashes."""
    doc_ids, lengths, words = [], [], []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            own = normalised(text).split()
            if words and len(words) + len(own) > BLOCK_WORDS:
                yield _block(doc_ids, lengths, words)
                doc_ids, lengths, words = [], [], []
            doc_ids.append(doc_id)
            lengths.append(len(own))
            words += own
    if doc_ids:
        yield _block(doc_ids, lengths, words)


def ngrams(lengths: np.ndarray, words: bytes, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's n-grams in order of their hashes, with their counts, and where each word finds its own three.

    The three are the word, the word before it as a context, and the pair.
    """
    hashes = np.append(unpack(vocabulary, np.uint64), OPENING)
    word = unpack(words, np.int32)
    before = np.roll(word, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = len(hashes) - 1
    pairs, pair, n_pairs = np.unique(hashes[before] * AS_FIRST + hashes[word], return_inverse=True, return_counts=True)
    found = np.concatenate([hashes, hashes * AS_CONTEXT, pairs])
    counts = np.concatenate([np.bincount(word, minlength=len(hashes)), np.bincount(before, minlength=len(hashes)), n_pairs])
    order = np.argsort(found)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return found[order], counts[order], place[np.stack([word, before + len(hashes), pair + 2 * len(hashes)])]


def count_blocks(n_parts: int):
    """Counts each block's n-grams and cuts them by hash value into ``n_parts`` parts, each hash as its step from the last."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found, counts, _ = ngrams(np.asarray(row.lengths), row.words, row.vocabulary)
                part = (found >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
                parts, starts = np.unique(part, return_index=True)
                slices = zip(parts.astype(np.int64), np.split(found, starts[1:]), np.split(counts.astype(np.int32), starts[1:]))
                yield pd.DataFrame([(row.block, p, pack(np.diff(f, prepend=np.uint64(0))), pack(c)) for p, f, c in slices], columns=["block", "part", "steps", "counts"])

    return count


def add_counts(slices: pd.DataFrame) -> pd.DataFrame:
    """One part of the count table: every block's slice of it, with counts over all blocks."""
    found = [np.cumsum(unpack(steps, np.uint64)) for steps in slices["steps"]]
    distinct, places = np.unique(np.concatenate(found), return_inverse=True)
    totals = np.bincount(places, np.concatenate([unpack(c, np.int32) for c in slices["counts"]])).astype(np.int64)
    ends = np.cumsum([len(n) for n in found])[:-1]
    return slices[["block", "part"]].assign(counts=[pack(t) for t in np.split(totals[places], ends)])


def score_blocks(n_total: int, backoff: float, min_pair_count: int):
    """Sums the scores of each document of a block, given the corpus-wide counts of the block's n-grams."""

    def score(blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = next(blocks.itertuples(index=False))
        lengths = np.asarray(row.lengths)
        if not row.n_words:
            return pd.DataFrame({"doc_id": row.doc_ids, "n_words": lengths, "total": 0.0})
        places = ngrams(lengths, row.words, row.vocabulary)[2]
        totals = np.concatenate([unpack(c, np.int64) for c in counts.sort_values("part")["counts"]])
        word, context, pair = totals[places]
        logs = np.log(np.where(pair >= min_pair_count, pair / context, backoff * word / n_total))
        document = np.repeat(np.arange(len(lengths)), lengths)
        return pd.DataFrame({"doc_id": row.doc_ids, "n_words": lengths, "total": np.bincount(document, logs, len(lengths))})

    return score


def score_texts(documents: DataFrame, backoff: float = 0.4, min_pair_count: int = 2) -> DataFrame:
    """``doc_id, n_words, log_score`` for every row of ``documents`` (``doc_id, text``).

    ``log_score`` is the mean natural logarithm of the words' scores under
    counts over all of ``documents``; null for a text without words, null
    texts included.  Repeated rows count repeatedly and score alike.
    N-grams are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col("doc_id").cast("string"), "text")
    blocks = written(texts.mapInPandas(pack_texts, BLOCK), "text-blocks")
    n_total = blocks.agg(F.sum("n_words")).first()[0] or 0
    slices = blocks.select("block", "lengths", "words", "vocabulary").mapInPandas(count_blocks(n_total // BLOCK_WORDS + 1), SLICE)
    counts = slices.groupBy("part").applyInPandas(add_counts, "block string, part long, counts binary")
    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        score_blocks(n_total, backoff, min_pair_count), "doc_id string, n_words long, total double"
    )
    mean = F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words"))
    return scored.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "n_words", mean.alias("log_score"))
