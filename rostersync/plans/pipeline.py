"""The nightly run: directory sync, then avatar flags, then the tracker metrics row."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rostersync.plans.avatars import refresh_avatars
from rostersync.plans.stats import write_daily_stats
from rostersync.plans.sync import SyncResult, full_sync, incremental_sync
from rostersync.sources.store import MirrorStore


@dataclass
class NightlyResult:
    sync: SyncResult
    mirror: DataFrame
    stats: DataFrame | None


def nightly_run(
    spark: SparkSession,
    entries: DataFrame,
    store: MirrorStore,
    mirror: DataFrame | None = None,
    as_of: dt.date | None = None,
    full: bool = False,
    payloads: DataFrame | None = None,
    placeholder_url: str | None = None,
    avatar_base_url: str | None = None,
    tracker_tables: dict[str, DataFrame] | None = None,
    stats_target: str | None = None,
) -> NightlyResult:
    """Run the jobs of one night in order, each writing its own output.

    1. The incremental (or ``full``) directory sync writes the next mirror version.
    2. With ``payloads``, live accounts get their avatar flags in a further
       version; tombstones of this night are therefore not checked.
    3. With ``tracker_tables`` and ``stats_target``, the day's metrics row is stored.

    ``as_of`` defaults to the day of the newest export batch for all three.
    """
    run = full_sync if full else incremental_sync
    synced = run(spark, entries, store, mirror=mirror, as_of=as_of)
    day = synced.summary.select("as_of").first()["as_of"]
    current = synced.mirror
    if payloads is not None:
        if not placeholder_url or not avatar_base_url:
            raise ValueError("avatar flags need the placeholder URL and the avatar base URL")
        current = refresh_avatars(store, payloads, placeholder_url, avatar_base_url, day)
    stats = None
    if tracker_tables is not None and stats_target is not None:
        stats = write_daily_stats(spark, tracker_tables, stats_target, day)
    return NightlyResult(synced, current, stats)
