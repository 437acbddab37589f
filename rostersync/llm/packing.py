"""Packing examples into token sequences of a fixed length.

Placing an example uses up three things at once: tokens, segments and tokens that bear
loss. The next example for a sequence is the one whose needs point the same way as what is
left of the three (the largest dot product). If none fits any more, one is cut to fill up.

Each task packs the documents that it reads, with a bounded number waiting at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm.text import documents
from rostersync.llm.tokens import VOCABULARY, encoding, token_ids

MAX_TOKENS = 1024
MAX_SEGMENTS = 64
MAX_LOSS_TOKENS = 1024
SEPARATOR = 0
#: Examples that wait to be placed; packing starts once there are so many.
WAITING = 512

_PIECES = "doc_id long, start long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places examples in sequences, each within three limits.

    ``add`` takes an example's key, token ids and, for each id, whether it bears loss. It and
    ``finish`` yield pieces: key, start in the example, ids, loss tokens, sequence and offset.
    """

    def __init__(self, limits: tuple[int, int, int], waiting: int = WAITING):
        if min(limits) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.array(limits, float)
        self.needs = np.zeros((2 * waiting, 3))  # of the examples that wait; zero where none does
        self.examples: list = [None] * len(self.needs)
        self.free = list(range(len(self.needs)))
        self.waiting = waiting
        self.sequence = 0

    def _put(self, at: int, key, start: int, ids: np.ndarray, loss: np.ndarray) -> None:
        self.examples[at] = (key, start, ids, loss)
        self.needs[at] = len(ids), 1, loss.sum()

    def _cut(self, ids: np.ndarray, loss: np.ndarray, left: np.ndarray) -> int:
        """How many of the ids still fit."""
        return int(min(len(ids), left[0], np.searchsorted(np.cumsum(loss), left[2], side="right")))

    def add(self, key, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple]:
        start = 0
        while len(ids) - start > self.limits[0]:
            # What is longer than a sequence has sequences of its own, but for the rest.
            n = self._cut(ids[start:], loss[start:], self.limits)
            yield key, start, ids[start : start + n], int(loss[start : start + n].sum()), self.sequence, 0
            self.sequence += 1
            start += n
        self._put(self.free.pop(), key, start, ids[start:], loss[start:])
        while len(self.free) < self.waiting:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while len(self.free) < len(self.needs):
            yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        """One sequence."""
        left, offset = self.limits.copy(), 0
        while left[0] and left[1]:
            there = self.needs[:, 0] > 0
            fits = there & (self.needs <= left).all(axis=1)
            scores = (self.needs / self.limits) @ (left / self.limits)
            if fits.any():
                at = int(np.argmax(np.where(fits, scores, -1)))
            elif there.any():
                at = int(np.argmax(np.where(there, scores, -1)))
            else:
                break
            key, start, ids, loss = self.examples[at]
            n = self._cut(ids, loss, left)
            if not n:
                break
            taken = int(loss[:n].sum())
            yield key, start, ids[:n], taken, self.sequence, offset
            left -= n, 1, taken
            offset += n
            if n < len(ids):
                self._put(at, key, start + n, ids[n:], loss[n:])
            else:
                self.examples[at] = None
                self.needs[at] = 0
                self.free.append(at)
        self.sequence += 1


def pack(
    examples: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int = MAX_LOSS_TOKENS,
    tokenizer_dir: str | None = None,
    vocabulary: str = VOCABULARY,
) -> DataFrame:
    """Token sequences made of pieces of the examples.

    ``examples`` has ``doc_id`` and ``parts``, an array of (``text``, ``loss``): for instruction data the
    turns in order, with ``loss`` true for what the model shall learn to write. An example's
    ids are those of its parts and a separator, which bears loss if the last part does. Per
    piece: ``doc_id``, ``start`` (ids of the example before it), ``ids`` (little-endian 32-bit),
    ``loss_tokens``, ``doc_tokens`` (ids of the whole example), ``sequence_id`` and ``offset`` in the
    sequence. Every id lies in exactly one piece. A NULL text or part is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(tokenizer_dir, vocabulary)
        packer = Packer((max_tokens, max_segments, max_loss_tokens))
        first = TaskContext.get().partitionId() << 40

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            names = [column.split()[0] for column in _PIECES.split(", ")]
            rows = [
                (doc_id, start, ids.astype("<u4").tobytes(), loss, tokens, first + sequence, offset)
                for (doc_id, tokens), start, ids, loss, sequence, offset in pieces
            ]
            types = [pa.binary() if name == "ids" else pa.int64() for name in names]
            columns = zip(*rows) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            pieces: list[tuple] = []
            for i in range(batch.num_rows):
                doc_id, parts = batch.column("doc_id")[i].as_py(), batch.column("parts")[i].as_py()
                parts = [part or {"text": None, "loss": False} for part in parts or []]
                texts = [token_ids(part["text"], coder) for part in parts] + [np.array([SEPARATOR], np.uint32)]
                bears = [bool(part["loss"]) for part in parts] or [False]
                ids = np.concatenate(texts)
                loss = np.repeat([*bears[: len(parts)], bears[-1]], [len(t) for t in texts])
                pieces += packer.add((doc_id, len(ids)), ids, loss)
                if len(pieces) >= WAITING:
                    yield table(pieces)
                    pieces = []
            yield table(pieces)
        yield table([*packer.finish()])

    return examples.select("doc_id", "parts").mapInArrow(run, _PIECES)


def whole_text(text: Column) -> Column:
    """A plain document as an example: one part, which bears loss."""
    return F.array(F.struct(text.alias("text"), F.lit(True).alias("loss")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens; one row per piece."""
    return piece_list(documents(spark, data_dir))


def piece_list(docs: DataFrame) -> DataFrame:
    """The pieces of packed documents, with a checksum in place of the ids."""
    pieces = pack(docs.select("doc_id", whole_text(F.col("text")).alias("parts")))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
