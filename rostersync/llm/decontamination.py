"""Finding and removing benchmark passages in training documents.

The word windows of the benchmark items are broadcast as a hash table, in blocks of a
bounded size, and every window of every document is looked up in it. A hash that is
found is verified on the words themselves.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm.text import ALPHANUMERIC, ascii_lower, documents, words
from rostersync.operators.sizing import bounded_broadcast
from rostersync.sources import read_table
from rostersync.sources.store import shared_work_dir

WINDOW_WORDS = 10
#: Bytes of benchmark windows that one broadcast holds; a larger benchmark takes several scans.
BLOCK_BYTES = 64 << 20


def _words(text: Column) -> Column:
    return F.transform(words(text, ALPHANUMERIC), ascii_lower)


def _slices(found: Column, length: Column | int, value) -> Column:
    """``value`` of each run of ``length`` consecutive words, by start."""
    last = F.size(found) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: value(F.slice(found, i + 1, length))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The word windows of each item: ``item_id``, ``window`` (its words), ``length``, ``hash``.

    An item of fewer than ``window`` words is one window of its own length; an item
    without words has none.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    windows = items.select("item_id", F.explode(_slices(F.col("words"), length, lambda w: w)).alias("window"))
    return windows.distinct().select("*", F.size("window").alias("length"), F.xxhash64("window").alias("hash"))


def _key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart even where an id is missing or repeated; equal rows share it."""
    return F.xxhash64(doc_id, text)


def find_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark window: ``key`` of the document's
    row, ``start`` (in words), ``length`` and ``hash`` of the window."""
    distinct = windows.select("hash", "length", "window").distinct()
    sizes = (
        distinct.groupBy("length").agg(F.sum(F.octet_length(F.array_join("window", " ")) + 64).alias("bytes")).collect()
    )
    hits = []
    for length, size in sizes:
        hashes = _slices(F.col("words"), length, lambda w: F.xxhash64(w))
        scanned = (
            docs.select(_key().alias("key"), _words(F.col("text")).alias("words"))
            .select("key", "words", hashes.alias("hashes"))
            # An outer explode: a plain one makes Spark look for empty arrays first, at the cost of all hashes.
            .select("key", "words", F.posexplode_outer("hashes").alias("start", "hash"))
        )
        blocks = math.ceil(size / BLOCK_BYTES)
        for block in range(blocks):
            part = distinct.where((F.col("length") == length) & (F.pmod("hash", F.lit(blocks)) == block))
            found = scanned.join(F.broadcast(part), "hash").where(
                F.slice("words", F.col("start") + 1, length) == F.col("window")
            )
            hits.append(found.select("key", "start", "length", "hash"))
    if not hits:
        return docs.sparkSession.createDataFrame([], "key long, start int, length int, hash long")
    return reduce(DataFrame.unionByName, hits)


def _covered(spans: Column) -> Column:
    """Words inside any of the spans (start, end), which are sorted."""

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span.end - F.greatest(seen.end, span.start))
        return F.struct((seen.n + new).alias("n"), F.greatest(seen.end, span.end).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen.n)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with a benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared window),
    ``item_ids`` (as strings, sorted) and ``spans`` (start and end in words, sorted).
    Texts without words share nothing; items without an id count under no name.
    """
    shared_work_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window)
    hits = find_hits(docs, windows).checkpoint()
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans = hits.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    items = (
        hits.select("key", "hash")
        .distinct()
        .join(windows.select("hash", F.col("item_id").cast("string").alias("item")), "hash")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    )
    rows = docs.select("doc_id", _key().alias("key"), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(spans.join(items, "key", "left"), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs``, all columns, without the documents that hold a benchmark window."""
    shared_work_dir(docs.sparkSession)
    hits = find_hits(docs, benchmark_windows(benchmark, window)).select("key").distinct().checkpoint()
    return docs.join(bounded_broadcast(hits), _key() == hits.key, "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs``, all columns, with the words of benchmark windows cut out of ``text``.

    A word is cut with the separators before it; texts without a hit stay as they are.
    """
    shared_work_dir(docs.sparkSession)
    hits = find_hits(docs, benchmark_windows(benchmark, window))
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    cut = hits.groupBy("key").agg(F.flatten(F.collect_set(covered)).alias("cut")).checkpoint()
    # Each piece is a word with what stands before it; the last is what follows the last word.
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
    other = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]*"
    pieces = F.regexp_extract_all("text", F.lit(f"{other}{word}|{other}$"), F.lit(0))
    own = [F.col(c).alias(f"own_{c}") for c in docs.columns]
    joined = docs.select(*own, _key().alias("key"), "text").join(cut, "key", "left")
    # A column of its own: inside the function below the text would be split again for every piece.
    joined = joined.withColumn("pieces", F.when(F.col("cut").isNotNull(), pieces))
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "cut")
    left = F.array_join(F.transform(kept, lambda i: F.get("pieces", i)), "")
    text = F.when(F.col("cut").isNull(), F.col("own_text")).otherwise(left)
    return joined.select(*((text if c == "text" else F.col(f"own_{c}")).alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words shared with the benchmark, and a digest of the items shared."""
    found = contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
