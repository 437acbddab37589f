"""From raw documents to packed token sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``. All but the last return documents with the
columns that they came with. ``run`` writes what a stage returns as Parquet in the shared
work folder and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm.decontamination import remove_contaminated
from rostersync.llm.line_dedup import remove_boilerplate
from rostersync.llm.near_dedup import distinct_documents
from rostersync.llm.packing import piece_list
from rostersync.llm.quality import good_documents
from rostersync.sources import read_table
from rostersync.sources.store import new_job_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and compress like prose."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text.

    A document that consists mostly of such lines is a copy rather than a page with
    boilerplate. It stays whole, so that near dedup can recognise it.
    """
    cleaned = remove_boilerplate(docs, most=0.5)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the documents in token sequences."""
    return piece_list(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = new_job_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
