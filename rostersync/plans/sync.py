"""Directory sync runs: initial load, incremental run and full run.

Each run is one lazy plan from the entry scan to the new mirror version:
validate -> select -> map -> fold (map-side combined) -> merge with the mirror
on ``username`` (broadcast when the fold is checked to be small, else a full
outer join) -> tombstone against the full listing -> resolve managers -> write. Only scalars reach the driver (the watermark, batch ids and
counts); no account row does. The tombstoned mirror is checkpointed to the
shared checkpoint folder before manager resolution, which reads it twice; it
carries change flags, so the run summary is one aggregate over the checkpoint
rather than a join of the old and new versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators.entries import (
    FULL,
    changed_since,
    delta_entries,
    fold_accounts,
    listing_keys,
    map_entries,
    rejected_entries,
    valid_entries,
)
from rostersync.operators.merge import EmptyListingError, flagged_summary, resolve_managers, tombstone, upsert
from rostersync.operators.sizing import MERGE_BROADCAST_MAX_ROWS, fits
from rostersync.schema import MIRROR_COLUMNS
from rostersync.sources.store import MirrorStore, shared_work_dir


@dataclass
class SyncResult:
    """The outcome of a run: the written mirror version read back, and its side outputs."""

    version: str
    mirror: DataFrame
    rejects: DataFrame
    summary: DataFrame


@dataclass
class FeedBounds:
    newest_batch: int | None
    newest_full: int | None
    oldest_full: int | None

    @property
    def newest_day(self) -> dt.date | None:
        if self.newest_batch is None:
            return None
        return dt.datetime.strptime(str(self.newest_batch // 10), "%Y%m%d").date()


def feed_bounds(entries: DataFrame) -> FeedBounds:
    """Newest batch, newest and oldest full batch of a feed, in one aggregate pass."""
    full = F.col("batch_kind") == FULL
    row = entries.agg(
        F.max("batch_id").alias("newest"),
        F.max(F.when(full, F.col("batch_id"))).alias("newest_full"),
        F.min(F.when(full, F.col("batch_id"))).alias("oldest_full"),
    ).collect()[0]
    return FeedBounds(row["newest"], row["newest_full"], row["oldest_full"])


def mirror_watermark(mirror: DataFrame) -> dt.date | None:
    """The newest stored change day, tombstones included; NULL for an empty mirror."""
    return mirror.agg(F.max("changed").alias("w")).collect()[0]["w"]


def _fold(entries: DataFrame) -> DataFrame:
    return fold_accounts(map_entries(entries, keep=["whenChanged"]))


def _merge(before: DataFrame, entries: DataFrame) -> DataFrame:
    """Fold ``entries`` and merge them, flagging changed rows; a fold of at most
    ``MERGE_BROADCAST_MAX_ROWS`` accounts (checked with a bounded count) is broadcast
    instead of shuffling the mirror."""
    shared_work_dir(before.sparkSession)
    folded = _fold(entries).checkpoint()
    return upsert(before, folded, small=fits(folded, MERGE_BROADCAST_MAX_ROWS), flag=True)


def _listing(entries: DataFrame, bounds: FeedBounds) -> DataFrame:
    """The newest full export's account keys. Its id was found among the feed's
    rows, so the listing has at least one key; no full export at all is refused
    here rather than by counting the listing."""
    if bounds.newest_full is None:
        raise EmptyListingError("the feed holds no full export; refusing to tombstone every account")
    return listing_keys(entries, bounds.newest_full)


def _finish(
    spark: SparkSession,
    store: MirrorStore,
    before: DataFrame,
    merged: DataFrame,
    rejects: DataFrame,
    run: str,
    as_of: dt.date | None,
    label: str | None = None,
) -> SyncResult:
    shared_work_dir(spark)
    staged = merged.checkpoint(eager=True)
    version = store.write(resolve_managers(staged.select(*MIRROR_COLUMNS)), label)
    store.write_rejects(rejects, version)
    after = store.read(version)
    stored_rejects = spark.read.parquet(f"{store.root}/rejects/{version}")
    n_rejected = stored_rejects.count()
    summary = flagged_summary(staged).select(
        F.lit(version).alias("version"),
        F.lit(run).alias("run"),
        F.lit(as_of).cast("date").alias("as_of"),
        "inserted",
        "updated",
        "deleted",
        F.lit(n_rejected).cast("bigint").alias("rejected"),
    )
    store.append_summary(summary)
    return SyncResult(version, after, stored_rejects, store.read_summaries().where(F.col("version") == version))


def incremental_sync(
    spark: SparkSession,
    entries: DataFrame,
    store: MirrorStore,
    mirror: DataFrame | None = None,
    as_of: dt.date | None = None,
    max_deleted_fraction: float | None = None,
    revive: bool = False,
) -> SyncResult:
    """The regular run: merge delta entries changed since the newest stored day,
    tombstone accounts missing from the newest full listing, resolve managers and
    write the next mirror version.

    ``entries`` is the feed to apply. In production, pass the exports received
    since the last run (a folder per batch): entries older than the watermark
    day are skipped anyway, but every delta row given is validated and its
    rejects quarantined, so handing over the whole history would rescan it each
    run. ``mirror`` defaults to the store's newest version. ``as_of`` (the
    tombstone date) defaults to the day of the newest export batch. Rejected
    delta entries are quarantined with their reason, and one summary row is
    appended. With ``revive``, tombstoned accounts that have entries again and are
    in the listing become live; by default they stay tombstoned.
    """
    before = mirror if mirror is not None else store.read()
    bounds = feed_bounds(entries)
    as_of = as_of or bounds.newest_day
    listing = _listing(entries, bounds)
    watermark = mirror_watermark(before)
    delta = changed_since(valid_entries(entries), watermark)
    merged = _merge(before, delta)
    tomb = tombstone(merged, listing, as_of, max_deleted_fraction, check_empty=False, flag=True, revive=revive)
    rejects = rejected_entries(delta_entries(entries))
    return _finish(spark, store, before, tomb, rejects, "incremental", as_of)


def full_sync(
    spark: SparkSession,
    entries: DataFrame,
    store: MirrorStore,
    mirror: DataFrame | None = None,
    as_of: dt.date | None = None,
    max_deleted_fraction: float | None = None,
    revive: bool = False,
) -> SyncResult:
    """The full run: merge every valid entry of the newest full export whatever its
    date, tombstone against that export's listing, resolve managers, write. ``revive``
    is as for ``incremental_sync``."""
    before = mirror if mirror is not None else store.read()
    bounds = feed_bounds(entries)
    as_of = as_of or bounds.newest_day
    listing = _listing(entries, bounds)
    batch = entries.where(F.col("batch_id") == F.lit(bounds.newest_full))
    merged = _merge(before, valid_entries(batch))
    tomb = tombstone(merged, listing, as_of, max_deleted_fraction, check_empty=False, flag=True, revive=revive)
    return _finish(spark, store, before, tomb, rejected_entries(batch), "full", as_of)


def initial_load(spark: SparkSession, entries: DataFrame, store: MirrorStore) -> SyncResult:
    """Build the first mirror version from the oldest full export.

    Creates the store's empty typed target first and merges into it, so every
    account is new: ``counter`` is
    its number of entries less one and nothing is tombstoned. Managers are
    resolved among the loaded rows.
    """
    bounds = feed_bounds(entries)
    if bounds.oldest_full is None:
        raise ValueError("the feed holds no full export to load")
    batch = entries.where(F.col("batch_id") == F.lit(bounds.oldest_full))
    before = store.create()
    merged = _merge(before, valid_entries(batch))
    as_of = dt.datetime.strptime(str(bounds.oldest_full // 10), "%Y%m%d").date()
    merged = merged.withColumn("_tombstoned", F.lit(False))
    return _finish(spark, store, before, merged, rejected_entries(batch), "initial", as_of)
