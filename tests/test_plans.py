"""Jobs that write: the daily stats table and the sync runs against a mirror store."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from rostersync import jobs
from rostersync.plans.stats import write_daily_stats
from rostersync.plans.sync import incremental_sync, initial_load
from rostersync.schema import MIRROR_COLUMNS
from rostersync.sources.store import MirrorStore


def test_daily_stats_rerun_replaces_only_its_date(spark, small_dir):
    tables = {n: jobs._t(spark, small_dir, n) for n in jobs.TRACKER_TABLES}
    target = tempfile.mkdtemp(prefix="stats-") + "/stats"
    first = write_daily_stats(spark, tables, target, "2026-12-30").collect()
    write_daily_stats(spark, tables, target, "2026-12-31")
    less = dict(tables, jiraissue=tables["jiraissue"].limit(5))
    again = write_daily_stats(spark, less, target, "2026-12-31").collect()
    from rostersync.plans.stats import read_daily_stats

    stored = {r["date"]: r for r in read_daily_stats(spark, target).collect()}
    assert set(stored) == {dt.date(2026, 12, 30), dt.date(2026, 12, 31)}
    assert stored[dt.date(2026, 12, 31)]["issues"] == 5 == again[0]["issues"]
    assert stored[dt.date(2026, 12, 30)]["issues"] == first[0]["issues"]


def _by_user(df):
    return {r["username"]: r for r in df.collect()}


def test_incremental_sync_laws(spark, small_dir):
    store = MirrorStore(spark, tempfile.mkdtemp(prefix="sync-"))
    entries = jobs._entries(spark, small_dir)
    base = jobs._mirror(spark, small_dir)
    r1 = incremental_sync(spark, entries, store, mirror=base)
    r2 = incremental_sync(spark, entries, store)
    assert store.versions() == [r1.version, r2.version]
    before, one, two = _by_user(base), _by_user(r1.mirror), _by_user(r2.mirror)
    assert set(before) <= set(one) == set(two)
    for user, row in one.items():
        other = two[user]
        assert {c: row[c] for c in MIRROR_COLUMNS if c != "counter"} == {
            c: other[c] for c in MIRROR_COLUMNS if c != "counter"
        }
        assert other["counter"] >= row["counter"]
        if user in before and before[user]["is_deleted"]:
            assert row["deleted"] == before[user]["deleted"]
    summaries = {r["version"]: r for r in store.read_summaries().collect()}
    assert set(summaries) == {r1.version, r2.version}
    assert summaries[r1.version]["rejected"] == r1.rejects.count()
    assert summaries[r2.version]["inserted"] == 0 and summaries[r2.version]["deleted"] == 0


def test_initial_load_creates_typed_target_then_first_version(spark, small_dir):
    store = MirrorStore(spark, tempfile.mkdtemp(prefix="load-"))
    result = initial_load(spark, jobs._entries(spark, small_dir), store)
    assert store.versions() == [result.version]
    layout = spark.read.parquet(store.layout_dir)
    assert layout.count() == 0 and layout.columns == MIRROR_COLUMNS
    rows = result.mirror.collect()
    assert rows and all(r["is_deleted"] is False and r["deleted"] is None for r in rows)
    assert len({r["username"] for r in rows}) == len(rows)


def test_nightly_run_writes_sync_avatars_and_stats(spark, small_dir):
    from rostersync.plans.pipeline import nightly_run

    root = tempfile.mkdtemp(prefix="nightly-")
    store = MirrorStore(spark, f"{root}/store")
    result = nightly_run(
        spark,
        jobs._entries(spark, small_dir),
        store,
        mirror=jobs._mirror(spark, small_dir),
        payloads=jobs._t(spark, small_dir, "avatar_payloads"),
        placeholder_url=jobs.PLACEHOLDER_URL,
        avatar_base_url=jobs.AVATAR_BASE_URL,
        tracker_tables={n: jobs._t(spark, small_dir, n) for n in jobs.TRACKER_TABLES},
        stats_target=f"{root}/stats",
    )
    assert len(store.versions()) == 2
    day = result.sync.summary.first()["as_of"]
    live_checked = result.mirror.where("is_deleted = false").select("gravatar_check_date").distinct().collect()
    assert [r[0] for r in live_checked] == [day]
    assert result.stats.first()["date"] == day


def test_any_metric_can_be_stored(spark, tmp_path):
    workflows = spark.createDataFrame([("open",), ("open",), ("review",)], "name string")
    stored = write_daily_stats(spark, {"os_wfentry": workflows}, str(tmp_path / "stats"), "2026-12-31", ["workflows"])
    assert [r.workflows for r in stored.collect()] == [2]
    with pytest.raises(ValueError, match="unknown metrics"):
        write_daily_stats(spark, {"os_wfentry": workflows}, str(tmp_path / "stats"), "2026-12-31", ["workflow"])
