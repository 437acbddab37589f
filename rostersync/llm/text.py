"""Words, word windows and their hashes, as columns and as numpy arrays."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.sources import read_table

#: Runs of ASCII letters and digits and any non-ASCII character.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Runs of anything but ASCII white space.
SPACED = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and every other character unchanged.

    ``translate`` does that, but is slow; most words have nothing to change.
    """
    changed = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(word == F.lower(word), word).otherwise(changed)


def words(text: Column, pattern: str) -> Column:
    """The words of a text in order; none for NULL."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def word_hashes(text: Column, pattern: str, lower: bool = False) -> Column:
    """One 64-bit hash per word, in order; with ``lower``, of the word with A-Z in lower case."""
    return F.transform(words(text, pattern), lambda word: F.xxhash64(ascii_lower(word) if lower else word))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive word hashes (uint64)."""
    n = max(0, len(hashes) - length + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(length):
        mixed ^= hashes[i : i + n]
        mixed *= _MULTIPLIER
        mixed ^= mixed >> _SHIFT
    return mixed
