"""Removing boilerplate lines: lines that many sites share.

The spread of a line is the number of distinct sites it occurs on. It is estimated for
every line with a HyperLogLog sketch, which merges like a sum; only where the estimate
lies close to the limit are the sites counted exactly.

In a large corpus the same few words stand alone on a line on many sites by chance ("And.").
A line is therefore boilerplate only if it is far more frequent than its words explain. Lines
without a letter or digit, such as brackets and rules in code and markup, are content.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm.text import documents
from rostersync.operators.sizing import bounded_broadcast
from rostersync.sources.store import written

MIN_SITES = 10
#: A sketch has 2**12 registers: a standard error of 1.04 / 64. Estimates within four of them are checked.
SKETCH_LOG2_REGISTERS = 12
MARGIN = 4 * 1.04 / math.sqrt(2**SKETCH_LOG2_REGISTERS)

#: So many times its share in the whole corpus may a word have where a line is written, by language and subject.
LOCAL_FACTOR = 10
#: Added to the number of words seen, so that a word counts as rare until there is much text without it.
UNSEEN_WORDS = 1_000
#: Lines of more words than this are running text, which tells how frequent a word is.
RUNNING_WORDS = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """The hash that stands for a line; NULL for one without a letter or digit. White space around it doesn't count."""
    return F.when(F.regexp_like(line, F.lit(r"[\p{L}\p{N}]")), F.xxhash64(F.btrim(line, F.lit(" \t\r"))))


def _occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``line`` (hash) of each distinct line of each document."""
    hashes = F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))
    return docs.select("doc_id", "source", F.explode_outer(hashes).alias("line")).where(F.col("line").isNotNull())


def _words(line: Column) -> Column:
    """Hashes, from 0, of the words in a line, in lower case."""
    found = F.split(F.lower(line), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(found, lambda word: word != ""), lambda word: F.shiftrightunsigned(F.xxhash64(word), 1))


def _frequencies(docs: DataFrame) -> DataFrame:
    """How often (``n``) each word stands in running text, and how many lines there are of each length.

    ``of`` is the hash of a word, or below zero the number of words in a line and one.
    """
    lines = docs.select(F.transform(_lines(F.col("text")), _words).alias("lines"))
    running = F.flatten(F.filter("lines", lambda line: F.size(line) > RUNNING_WORDS))
    lengths = F.transform("lines", lambda line: -F.size(line).cast("long") - 1)
    return lines.select(F.explode_outer(F.concat(running, lengths)).alias("of")).groupBy("of").agg(F.count("*").alias("n"))


def _by_chance(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of ``lines`` (``line``, ``first_doc``, ``n_docs``) that are common by chance.

    As many lines of a length are expected to read like this one as its words are frequent.
    """
    counts = written(_frequencies(docs))
    total = (counts.where("of >= 0").agg(F.sum("n")).first()[0] or 0) + UNSEEN_WORDS
    first = bounded_broadcast(lines.select(F.col("first_doc").alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(first, "doc_id", "left_semi").select(F.explode(_lines(F.col("text"))).alias("text"))
    texts = texts.select(_line_hash(F.col("text")).alias("line"), _words(F.col("text")).alias("words"))
    worded = texts.join(bounded_broadcast(lines), "line").dropDuplicates(["line"])
    worded = worded.select("line", "n_docs", (-F.size("words").cast("long") - 1).alias("of"), "words")
    worded = worded.join(counts.withColumnRenamed("n", "n_lines"), "of").drop("of")
    share = LOCAL_FACTOR * (F.coalesce("n", F.lit(0)) + 1) / total
    return (
        worded.select("line", "n_docs", "n_lines", F.explode("words").alias("of"))
        .join(counts, "of", "left")
        .groupBy("line", "n_docs", "n_lines")
        .agg(F.exp(F.sum(F.log(F.least(share, F.lit(1.0))))).alias("chance"))
        .where(F.col("n_docs") <= F.col("n_lines") * F.col("chance"))
        .select("line")
    )


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: ``line`` (hash) and ``first_doc``,
    the smallest id of a document that holds it. A NULL site counts for nothing, and
    lines that are common by chance are left out."""
    seen = _occurrences(docs)
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_LOG2_REGISTERS)))
    likely = written(
        seen.where(F.col("source").isNotNull())
        .groupBy("line")
        .agg(spread.alias("sites"), F.min("doc_id").alias("first_doc"), F.count("*").alias("n_docs"))
        .where(F.col("sites") >= math.floor(min_sites * (1 - MARGIN)))
    )
    unsure = F.col("sites") <= math.ceil(min_sites * (1 + MARGIN))
    exact = (
        seen.join(bounded_broadcast(likely.where(unsure).select("line")), "line")
        .groupBy("line")
        .agg(F.count_distinct("source").alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    confirmed = likely.where(unsure).join(exact, "line", "left_semi")
    spread_out = written(likely.where(~unsure).unionByName(confirmed).select("line", "first_doc", "n_docs"))
    return spread_out.join(_by_chance(docs, spread_out), "line", "left_anti").select("line", "first_doc")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, most: float = 1.0) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and two more columns.

    ``docs`` has ``doc_id``, ``source`` (the site) and ``text``. A boilerplate line stays
    in the document with the smallest id that holds it and goes from all others, so no
    content is lost. Blank lines always stay. Added are ``n_lines`` and ``n_removed``. A
    text without such lines, a NULL one included, stays exactly as it is; no row is dropped.

    With ``most``, a text also stays as it is if more than this share of its characters is in
    lines to be removed that one other document holds first: it is a copy of that document.
    """
    key = F.xxhash64("doc_id", "text")
    common = written(boilerplate_lines(docs, min_sites))
    line = F.transform(_lines(F.col("text")), lambda x: F.struct(_line_hash(x).alias("hash"), F.length(x).alias("chars")))
    # The key first, or Spark would hash the text again for every line.
    keyed = docs.select("doc_id", "text", key.alias("key"), F.length("text").alias("length"))
    lines = keyed.select("doc_id", "key", "length", F.posexplode_outer(line).alias("pos", "found"))
    removed = (
        # Lines stay where they are: the most common ones would all go to one task.
        lines.join(bounded_broadcast(common), F.col("found.hash") == common.line)
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy("key", "length", "first_doc")
        .agg(F.collect_set("pos").alias("removed"), F.sum("found.chars").alias("chars"))
        .groupBy("key", "length")
        .agg(F.flatten(F.collect_list("removed")).alias("removed"), F.max("chars").alias("shared"))
        .where(F.col("shared") <= most * F.col("length"))
        .select("key", "removed")
    )
    own = [F.col(c).alias(f"own_{c}") for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(*own, key.alias("key")).join(removed, "key", "left")
    # A column of its own: inside the function below the text would be split again for every line.
    joined = joined.withColumn("lines", _lines(F.col("own_text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    cut = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("own_text")).otherwise(cut)
    return joined.select(
        *((text if c == "text" else F.col(f"own_{c}")).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(F.col("own_text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that ten sites or more share."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "source", "n_lines", "n_removed", "text")
