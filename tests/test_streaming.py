"""The feed applied as a stream equals the batches applied in order; replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from rostersync import jobs
from rostersync.sources.tables import read_entries, table_path
from rostersync.streaming.change_counts import change_counts_stream, read_change_counts


def _feed(spark, small_dir, folder):
    """A few export batches around the first full export, two Parquet files per batch."""
    entries = read_entries(spark, table_path(small_dir, "directory_entries"))
    full = entries.where(F.col("batch_kind") == "full").agg(F.min("batch_id")).collect()[0][0]
    ids = [r[0] for r in entries.select("batch_id").distinct().orderBy("batch_id").collect()]
    i = ids.index(full)
    chosen = ids[:2] + ids[max(i - 1, 2) : i + 2]
    for b in chosen:
        entries.where(F.col("batch_id") == b).repartition(2).write.parquet(f"{folder}/feed/batch={b}.parquet")
    return chosen


def test_change_counts_do_not_depend_on_trigger_size(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="counts-test-")
    _feed(spark, small_dir, folder)
    results = []
    for n in (1, 3):
        run = os.path.join(folder, f"run{n}")
        q = change_counts_stream(
            spark, f"{folder}/feed", f"{run}/partials", f"{run}/ckpt", max_files_per_trigger=n
        )
        q.awaitTermination()
        results.append(sorted(tuple(r) for r in read_change_counts(spark, f"{run}/partials").collect()))
    assert results[0] == results[1]
    assert len(results[0]) == len({r[0] for r in results[0]})

    # Restarting on a finished checkpoint, or replaying an epoch, adds no rows.
    run = os.path.join(folder, "run1")
    change_counts_stream(spark, f"{folder}/feed", f"{run}/partials", f"{run}/ckpt").awaitTermination()
    from rostersync.sources.store import write_once
    from rostersync.streaming.change_counts import partial_counts

    replayed = spark.read.schema(read_entries(spark, f"{folder}/feed").schema).parquet(f"{folder}/feed")
    assert write_once(partial_counts(replayed), f"{run}/partials/epoch={0:012d}") is False
    assert sorted(tuple(r) for r in read_change_counts(spark, f"{run}/partials").collect()) == results[0]


def test_stream_reads_only_its_own_table(spark, small_dir, tmp_path):
    entries = spark.read.parquet(table_path(small_dir, "directory_entries"))
    for name in ("directory_entries.parquet", "directory_entries.parquet_old"):
        entries.write.parquet(f"{tmp_path}/{name}")
    for folder in (small_dir, str(tmp_path)):
        assert jobs.daily_change_counts(spark, folder).agg(F.sum("rows")).first()[0] == entries.count()
