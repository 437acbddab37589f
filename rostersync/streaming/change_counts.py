"""Per-batch arrival counts of the export feed, computed as a stream.

Each micro-batch is reduced to partial counts per (batch, account) and written
once under its epoch id; a replayed epoch finds its partials complete and
writes nothing, so nothing is counted twice after a restart. The per-batch result is the aggregate of all
partials, which does not depend on how the feed was split into triggers and
keeps the account count exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersync.functions import account_key
from rostersync.operators.entries import reject_reason
from rostersync.schema import ENTRY_SCHEMA
from rostersync.sources.store import read_once, write_once

PARTIALS_SCHEMA = "batch_id bigint, batch_kind string, username string, rows bigint, valid bigint"


def partial_counts(entries: DataFrame) -> DataFrame:
    """Rows and valid rows per (batch, batch kind, account key)."""
    return entries.groupBy("batch_id", "batch_kind", account_key().alias("username")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(reject_reason().isNull()).alias("valid")
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    """Per batch: rows, distinct accounts among valid rows, rejected rows."""
    per_key = partials.groupBy("batch_id", "batch_kind", "username").agg(
        F.sum("rows").alias("rows"), F.sum("valid").alias("valid")
    )
    return per_key.groupBy("batch_id", "batch_kind").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_if(F.col("valid") > 0).alias("accounts"),
        F.sum(F.col("rows") - F.col("valid")).cast("bigint").alias("rejected"),
    )


def change_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream writing partial counts of each micro-batch under ``target``."""

    def write(micro: DataFrame, epoch_id: int) -> None:
        write_once(partial_counts(micro), f"{target}/epoch={epoch_id:012d}")

    reader = spark.readStream.schema(ENTRY_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.load(source)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_change_counts(spark: SparkSession, target: str) -> DataFrame:
    """The per-batch counts of everything the stream has committed so far."""
    return combine_partials(read_once(spark, target, PARTIALS_SCHEMA))
