"""Dividing a corpus into shards of nearly equal bytes.

Documents are ordered by a hash of their text. A sample of those keys, drawn in proportion
to size, gives the boundaries of many narrow ranges; ranges that one key overfills are
subdivided. Runs of neighbouring ranges then make up the shards, by their exact sizes.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersync.llm.text import documents
from rostersync.sources.store import shared_work_dir

SHARDS = 40
#: What a stored document takes besides its text.
OVERHEAD_BYTES = 16
RANGES_PER_SHARD = 100
#: Expected sample keys per range. The whole sample has at most shards x 100 x 40 keys on average.
SAMPLE_PER_RANGE = 40


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Ascending keys that cut ``rows`` (``row``, ``key``, ``size``) into about ``ranges`` equal parts by size."""
    steps = 1 << 40
    chance = F.col("size") / F.lit(total) * F.lit(float(ranges * SAMPLE_PER_RANGE * steps))
    drawn = rows.where(F.pmod(F.xxhash64("row"), F.lit(steps)) < chance).select("key").collect()
    keys = sorted(r.key for r in drawn)
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    sorted_keys = F.lit(np.array(splitters, np.int64))
    steps = F.lit(np.array([1 << i for i in reversed(range(len(splitters).bit_length()))], np.int32))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(sorted_keys, at + step - 1) <= key, at + step).otherwise(at),
    )


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The place of every document: ``shard`` from 0 and ``slot``, gapless from 0 in it.

    ``docs`` has ``doc_id`` and ``text``; the result also has ``size`` (bytes of the text
    plus an overhead; a NULL text has none). Shards differ by about a hundredth of their
    size, or by one document where documents are larger than that. Equal texts stand
    together unless they alone overfill a range. Repeated rows and rows without an id have
    places of their own.
    """
    shared_work_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD_BYTES
    rows = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    splitters = sampled_splitters(rows, total, ranges)
    in_range = rows.withColumn("range", range_of(F.col("key"), splitters))

    # There are at most as many ranges as splitters and one, and at most as many parts more.
    pieces = in_range.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(math.ceil(2 * total / ranges))).alias("pieces"))
    placed = in_range.join(F.broadcast(pieces), "range").withColumn("piece", F.pmod(F.xxhash64("row"), "pieces"))
    parts = placed.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range", "piece")
    middle = F.sum("bytes").over(before) - F.col("bytes") / 2
    parts = parts.withColumn("shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "piece")) - F.col("rows")
    parts = parts.select("range", "piece", "shard", first.alias("first"))

    place = F.row_number().over(Window.partitionBy("range", "piece").orderBy("row")) - 1
    return placed.join(F.broadcast(parts), ["range", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + place).alias("slot")
    )


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return shard(documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
