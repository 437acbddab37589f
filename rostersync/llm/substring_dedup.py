"""Removing passages that an earlier document already holds.

Windows are compared level by level, each up to twice as long as the one before. At the
first level only the least of the hashes in each stretch stands for it, so that equal
stretches choose equal windows. Only windows whose parts were found elsewhere are built
and compared at the next level, until the full length is reached or none are left.

Each batch of documents first settles its windows by itself and sends on one open question
per window, so a passage that a third of all documents share doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rostersync.llm.text import SPACED, documents, window_hashes, word_hashes

WINDOW_WORDS = 13
#: Windows shorter than this repeat by chance too often to narrow anything down.
SHORTEST_LEVEL = 6
#: Settled rows of one window are spread over this many groups.
SPREAD = 1024

_ROWS = "hash long, doc_id long, part int, settled boolean"


def levels(window: int) -> list[int]:
    """Window lengths from short to full; each is at most twice the one before."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= SHORTEST_LEVEL:
        lengths.insert(0, half)
    return lengths


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of arrays, and for each the number of its row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    return values, np.repeat(np.arange(len(column)), sizes)


def _least(hashes: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive hashes."""
    n = max(0, len(hashes) - span + 1)
    least = hashes[:n]
    for i in range(1, span):
        least = np.minimum(least, hashes[i : i + n])
    return least


def _of_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values made distinct between rows, to look up all rows at once."""
    return values ^ (rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _settle(hashes: np.ndarray, ids: np.ndarray, last: bool) -> pa.RecordBatch:
    """One row per window and document. ``settled`` if the batch itself answers the question:
    whether another document (at the last level: one with a smaller id) holds the window."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new_hash = np.ones(len(hashes), bool)
    new_hash[1:] = hashes[1:] != hashes[:-1]
    distinct = new_hash.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    hashes, ids, first = hashes[distinct], ids[distinct], new_hash[distinct]
    settled = ~first
    if not last:
        settled[:-1] |= ~first[1:]
    part = np.where(first, 0, 1 + ids % SPREAD).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(part), pa.array(settled)],
        ["hash", "doc_id", "part", "settled"],
    )


def _level(lengths: list[int], k: int):
    """The function that builds the windows of level ``k`` from word hashes and, from the
    second level on, from the windows of the level before that were found elsewhere."""
    length, last = lengths[k], k == len(lengths) - 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = _flat(batch.column("words"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            reach = length if k or last else lengths[1]
            n = max(0, len(words) - reach + 1)
            whole = rows[:n] == rows[len(rows) - n :]
            if k == 0:
                hashes = _least(window_hashes(words, length), reach - length + 1)
                whole[1:] &= (hashes[1:] != hashes[:-1]) | (rows[1:n] != rows[: n - 1])
            else:
                before, found_rows = _flat(batch.column("found"))
                found = _of_row(before, found_rows)
                shorter = window_hashes(words, lengths[k - 1])
                if k == 1:
                    shorter = _least(shorter, length - lengths[0] + 1)
                    whole &= np.isin(_of_row(shorter, rows[:n]), found)
                else:
                    held = np.isin(_of_row(shorter, rows[: len(shorter)]), found)
                    whole &= held[:n] & held[len(held) - n :]
                hashes = window_hashes(words, length)
            yield _settle(hashes[whole], ids[rows[:n][whole]], last)

    return build


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows that a document with a smaller id holds too: ``doc_id`` and ``found``
    (hashes of its windows). ``docs`` has ``doc_id`` (never NULL) and ``text``.

    Windows are told apart by 64-bit hashes.
    """
    lengths = levels(window)
    hashed = word_hashes(F.col("text"), SPACED).alias("words")
    same = Window.partitionBy("hash", "part")
    found = None
    for k, length in enumerate(lengths):
        if found is None:
            built = docs.select("doc_id", hashed)
        else:
            built = docs.join(found, "doc_id").select("doc_id", hashed, "found")
        windows = built.mapInArrow(_level(lengths, k), _ROWS)
        least = F.min("doc_id").over(same)
        if length == window:
            elsewhere = F.col("doc_id") > least
        else:
            elsewhere = F.max("doc_id").over(same) > least
        found = (
            windows.select("hash", "doc_id", (F.col("settled") | elsewhere).alias("elsewhere"))
            .where("elsewhere")
            .groupBy("doc_id")
            .agg(F.collect_set("hash").alias("found"))
        )
    return found


def _cut(window: int):
    def cut(texts: pd.Series, words: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, hashes, repeated in zip(texts, words, found):
            kept = (text or "").encode("utf-8", "surrogatepass").split()
            total = len(kept)
            if repeated is not None and len(repeated):
                starts = np.isin(window_hashes(np.asarray(hashes, np.int64).view(np.uint64), window).view(np.int64), repeated)
                covered = np.zeros(total, bool)
                for i in range(window):
                    covered[i : i + len(starts)] |= starts
                kept = [kept[i] for i in np.flatnonzero(~covered)]
            rows.append((total, total - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return pandas_udf(cut, "n_words long, n_removed long, text string")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds too.

    Every word goes that lies in a run of ``window`` words which also stands in a document
    with a smaller ``doc_id``, as the documents came in. Per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space). Rows with
    the same id aren't compared with each other; a row without an id neither loses words
    nor costs others theirs.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where(F.col("doc_id").isNotNull())
    found = repeated_windows(named, window)
    nothing = F.lit(None).cast("array<long>").alias("found")
    rows = named.join(found, "doc_id", "left").unionByName(docs.where(F.col("doc_id").isNull()).select("*", nothing))
    cut = _cut(window)(F.col("text"), word_hashes(F.col("text"), SPACED), F.col("found"))
    return rows.select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated, and a digest of what is left."""
    cut = remove_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
