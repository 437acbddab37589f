"""The daily tracker metrics job: one dated wide row per day in a date-partitioned table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersync.operators.tracker import METRIC_SPECS, daily_stats, tracker_metrics
from rostersync.schema import STATS_METRICS, conform

ALL_METRICS = sorted(name for name, _, _ in METRIC_SPECS)

# The stored layout: one column per known metric, and the run that wrote the row.
STORED_STATS_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType(), False)]
    + [T.StructField(name, T.LongType()) for name in ALL_METRICS]
    + [T.StructField("run_id", T.StringType())]
)


def _run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def read_daily_stats(spark: SparkSession, target: str) -> DataFrame:
    """The stats table: per date, the row of the newest run that wrote that date."""
    stored = spark.read.schema(STORED_STATS_SCHEMA).parquet(target)
    newest = Window.partitionBy("date").orderBy(F.desc("run_id"))
    return (
        stored.withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") == 1)
        .select("date", *ALL_METRICS)
    )


def write_daily_stats(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    as_of: dt.date | str,
    metrics: list[str] | None = None,
) -> DataFrame:
    """Compute the tracker metrics for ``as_of`` and store them as that date's row.

    The table is partitioned by ``date``. Each run appends its row, tagged with a
    sortable run id, to the partition of ``as_of`` only; readers take the newest
    run per date, so a rerun replaces that date's row and every other day stays,
    while no earlier file is ever deleted. ``metrics`` may name any known metric; one that is
    not named, or cannot be computed from ``tables``, is NULL. Returns the stored row of
    ``as_of`` with the named metrics.
    """
    names = metrics or STATS_METRICS
    if unknown := set(names) - set(ALL_METRICS):
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    row = conform(daily_stats(tracker_metrics(tables), as_of, names), STORED_STATS_SCHEMA).withColumn(
        "run_id", F.lit(_run_id())
    )
    row.coalesce(1).write.mode("append").partitionBy("date").parquet(target)
    day = F.to_date(F.lit(str(as_of)))
    return read_daily_stats(spark, target).where(F.col("date") == day).select("date", *names)
