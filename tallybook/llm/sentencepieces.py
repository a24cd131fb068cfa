"""Encoding texts to SentencePiece ids and back.

Texts are cut into words that carry their leading blanks as marks.  The
distinct words are sorted, which puts them in the order of a depth-first
walk through their trie, and each word continues the forward pass of the
previous one from their common prefix.  The forward pass is a Viterbi pass
over the pieces ending at each character.  The model is a byte-pair model,
so a step from one piece to the next is open only if merging would leave
the two apart; exactly one path is then open to each prefix, and it is the
segmentation that merging produces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallybook.functions.tasks import ship_by_value

MARK = "▁"
NEVER = float("-inf")
#: Characters handled at once, and words remembered between portions; both bound memory, not results.
PORTION_CHARS = 2_000_000
REMEMBERED_WORDS = 300_000


class Pieces:
    """Pieces of a byte-pair model file and the forward pass over them."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) for i in range(size)]
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.tails = {piece[i:] for piece in self.ids for i in range(len(piece))}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.coded = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        # No piece goes on after a mark, and none holds a line feed, so words end there.
        self.words = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")
        raw = [b""] * size
        for piece, i in self.ids.items():
            raw[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            raw[i] = bytes([b])
        self.raw = pa.array(raw, pa.binary())

    def merge(self, text: str) -> list[str]:
        """Merges the best-scored neighbours, the leftmost first, until none form a piece."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def open_step(self, before: str, piece: str) -> bool:
        step = self.apart[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return step

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each of the sorted, distinct ``words``, as 32-bit integers."""
        last, previous = [""], ""  # the last piece on the open path to each prefix
        ids, tails, apart = self.ids, self.tails, self.apart
        for word in words:
            shared = 0
            for one, other in zip(previous, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece in ids:
                        step = apart.get((last[start], piece))
                        if step or step is None and self.open_step(last[start], piece):
                            last.append(piece)
                            break
                    elif piece not in tails:
                        last.append(word[end - 1])  # a character outside the vocabulary
                        break
            path, end = [], len(word)
            while end:
                path.append(last[end])
                end -= len(last[end])
            yield word, b"".join([self.coded.get(piece) or self.spell(piece) for piece in reversed(path)])
            previous = word

    def spell(self, piece: str) -> bytes:
        """The ids of a character outside the vocabulary, one for each of its bytes."""
        return array("i", [self.bytes[b] for b in piece.encode()]).tobytes()

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each stretch of ``ids`` that ``ends`` marks."""
        pieces = self.raw.take(pa.array(ids))
        places, data = (pieces.buffers()[i] for i in (1, 2))
        cuts = np.frombuffer(places, np.int32)[ends].tolist()
        data = memoryview(data or b"")
        return [str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:])]


def _portions(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > PORTION_CHARS:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def _on_executors(documents: DataFrame, model_file: str) -> str:
    """Ships the model file to every executor; returns the name it has there."""
    ship_by_value(__name__)
    documents.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``documents`` (``doc_id long, text``).

    The ids are those of the model's own byte-pair segmentation, without
    start and end tokens.  Characters outside the vocabulary become byte
    pieces.  A null or empty text has no ids.
    """
    name = _on_executors(documents, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = Pieces(SparkFiles.get(name)), {}
        for batch in batches:
            for part in _portions(batch, [len(t or "") for t in batch.column(1).to_pylist()]):
                texts = [pieces.words.findall(pieces.model.normalize(t)) if t else [] for t in part.column(1).to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known.update(pieces.encode_words(sorted({w for words in texts for w in words if w not in known})))
                coded = [b"".join(map(known.__getitem__, words)) for words in texts]
                flat = pa.Array.from_buffers(pa.int32(), sum(map(len, coded)) // 4, [None, pa.py_buffer(b"".join(coded))])
                ends = np.cumsum([0, *map(len, coded)]) // 4
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``token_ids``; blanks and bytes come back as they were.

    No ids, or null, give an empty text.  The mark character itself comes back
    as a blank, since the model writes blanks with it.
    """
    name = _on_executors(encoded, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(SparkFiles.get(name))
        for batch in batches:
            for part in _portions(batch, np.diff(batch.column(1).offsets.to_numpy()).tolist()):
                ends = part.column(1).offsets.to_numpy()
                texts = pieces.decode(part.column(1).values.to_numpy()[ends[0] : ends[-1]], ends - ends[0])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, text string")
