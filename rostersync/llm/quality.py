"""Rejecting documents by how well they compress.

Repetitive text compresses far better than prose of its length, random characters far
worse. The ratio of compressed to plain size also falls with length, so every limit is
for a range of lengths. Chunks of a fixed size catch documents that are prose in part.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rostersync.llm.text import documents

#: From this many bytes on: the least ratio of prose, the least of text full of symbols, and the
#: greatest of both. Prose in scripts of two or three bytes a letter has about half the ratio of
#: English; the limits for prose leave room for it.
BANDS = [
    (0, 0.00, 0.000, 9.99),
    (250, 0.35, 0.500, 0.82),
    (500, 0.27, 0.475, 0.76),
    (1_000, 0.22, 0.460, 0.70),
    (2_000, 0.19, 0.440, 0.66),
    (4_000, 0.17, 0.420, 0.62),
    (8_000, 0.15, 0.405, 0.60),
    (16_000, 0.14, 0.385, 0.60),
    (64_000, 0.12, 0.365, 0.60),
]
#: Symbols per word above which a text is full of them, as tables and debris are.
MANY_SYMBOLS = 0.4
CHUNK_BYTES = 4_096
#: Share of a document's chunks outside their band from which on it is rejected.
BAD_CHUNKS = 0.5

MIN_WORDS = 50
#: Share of words in repeated three-word windows above which a text is rejected.
MAX_REPEATED = 0.5

_BLANK = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_bad_chunks long, base_failed boolean, kept boolean"
)


@lru_cache(1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def _ratio(data: bytes) -> float:
    return len(_compressor().compress(data)) / len(data)


def in_band(size: int, ratio: float, symbols: bool = False) -> bool:
    """Whether prose of ``size`` bytes, or text full of ``symbols``, may have this ratio."""
    _, prose, symbolic, most = BANDS[bisect_right(BANDS, size, key=lambda band: band[0]) - 1]
    return (symbolic if symbols else prose) <= ratio <= most


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    windows = numbers[:n]
    for i in range(1, window):
        # Renumbered at each step, so that the pair of numbers fits 64 bits at any length.
        windows = np.unique(windows * len(ids) + numbers[i : i + n], return_inverse=True)[1]
    repeated = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + n] |= repeated
    return int(covered.sum())


def assess(text: str | None) -> tuple:
    """The figures of one text and the verdict, in the order of the report's columns."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    n_symbols = sum(map(text.count, _SYMBOLS))
    symbols = n_symbols > MANY_SYMBOLS * len(words)
    ratio = _ratio(data) if data else None
    # What is left after the last full chunk is judged with the bytes before it.
    starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES]
    chunks = [data[i : i + CHUNK_BYTES] for i in starts if i >= 0]
    bad = sum(not in_band(CHUNK_BYTES, _ratio(chunk), symbols) for chunk in chunks)
    in_bands = bool(data) and in_band(len(data), ratio, symbols) and (not chunks or bad < BAD_CHUNKS * len(chunks))
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANK)),
        n_symbols,
        len(lines) - len(set(lines)),
        repeated,
        ratio,
        len(chunks),
        bad,
        base_failed,
        not base_failed and in_bands,
    )


def _report(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([assess(t) for t in texts], columns=[c.split()[0] for c in _REPORT.split(", ")])


def quality(text: Column) -> Column:
    """The report on a text as a struct.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words`` (in repeated three-word windows),
    ``ratio`` (NULL for an empty text), ``n_chunks`` and ``n_bad_chunks`` (chunks, the last
    of which ends with the text, and those outside their band), ``base_failed`` (too short or
    too repetitive by words) and ``kept``. A NULL text is judged as an empty one, which is
    never kept.
    """
    return pandas_udf(_report, _REPORT)(text)


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents whose ``text`` is rejected."""
    return docs.where(quality(F.col("text")).kept)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures and the verdict for every document."""
    judged = documents(spark, data_dir).select("doc_id", quality(F.col("text")).alias("report"))
    return judged.select("doc_id", "report.*")
