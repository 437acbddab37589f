"""The mirror and its managers after each batch, against the batches applied one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rostersync import jobs
from rostersync.operators.entries import listing_keys
from rostersync.operators.history import manager_history
from rostersync.schema import ENTRY_SCHEMA, MIRROR_COLUMNS, MIRROR_SCHEMA
from rostersync.sources.store import MirrorStore
from rostersync.streaming.sync_stream import apply_staged, make_batch_writer


def _feed(rng: random.Random) -> list[dict]:
    """Made-up exports of a few accounts that swap distinguished names, change managers, vanish and return."""
    rows = []
    for number, kind in enumerate(["delta", "full", "delta", "delta", "full", "full", "delta"], 1):
        day = f"202610{number:02d}"
        for user in rng.sample("abcdefghij", 8 if kind == "full" else 4):
            for _ in range(rng.choice([1, 1, 2])):
                changed = f"202610{max(1, number - rng.choice([0, 0, 0, 2])):02d}{rng.randint(10, 23)}0000.0Z"
                rows.append({
                    "entry_key": user, "batch_id": int(day) * 10 + (kind == "full"), "batch_kind": kind,
                    "distinguishedName": rng.choice([f"CN={user}", "CN=shared", "CN=head", None]),
                    "manager": rng.choice(["CN=head", "CN=shared", f"CN={rng.choice('abcdefghij')}", "CN=nobody", None]),
                    "userAccountControl": rng.choice(["512", "512", "512", "x"]), "whenChanged": changed,
                })
    return rows


def _tables(spark, seed):
    rng = random.Random(seed)
    stored = [
        {"username": user, "distinguishedname": f"CN={user}", "managerdn": "CN=head", "manager": "old", "is_deleted": gone, "counter": 1}
        for user, gone in zip("abcdefxyz", [False, False, True, None, False, False, False, True, None])
    ]
    entries = spark.createDataFrame([{f.name: r.get(f.name) for f in ENTRY_SCHEMA} for r in _feed(rng)], ENTRY_SCHEMA)
    return entries, spark.createDataFrame([{f.name: r.get(f.name) for f in MIRROR_SCHEMA} for r in stored], MIRROR_SCHEMA)


def test_rows_that_no_batch_changes_are_stored_once(spark, tmp_path):
    """2,000 invented accounts, of which each of twelve batches changes one."""
    mirror = spark.range(2_000).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in MIRROR_SCHEMA if f.name not in ("username", "counter")],
        F.concat(F.lit("u"), "id").alias("username"), F.lit(1).cast("long").alias("counter"),
    ).select(*MIRROR_COLUMNS)
    rows = [{"entry_key": f"u{i}", "batch_id": 202610010 + 10 * i, "batch_kind": "delta", "userAccountControl": "512"} for i in range(12)]
    entries = spark.createDataFrame([{f.name: r.get(f.name) for f in ENTRY_SCHEMA} for r in rows], ENTRY_SCHEMA)
    store = MirrorStore(spark, str(tmp_path))
    make_batch_writer(store)(entries, 0)
    assert len(apply_staged(store, mirror)) == 12
    assert [store.read(v).where("counter = 2").count() for v in store.versions()] == [*range(1, 13)]
    stored = spark.read.option("recursiveFileLookup", True).schema("username string, counter long")
    assert sum(stored.parquet(f"{tmp_path}/{d}").count() for d in ("versions", "runs") if (tmp_path / d).exists()) == 2_011


def test_runs_leave_no_gap(spark, small_dir):
    rows = jobs.manager_history(spark, small_dir).orderBy("username", "first_batch").collect()
    batches = [r[0] for r in jobs._entries(spark, small_dir).select("batch_id").distinct().orderBy("batch_id").collect()]
    for row, after in zip(rows, rows[1:] + [None]):
        if after and after.username == row.username:
            assert batches.index(after.first_batch) == batches.index(row.last_batch) + 1
            assert after.manager != row.manager
        else:
            assert row.last_batch == batches[-1]
    assert {r.username for r in jobs._mirror(spark, small_dir).select("username").collect()} <= {r.username for r in rows}


def test_no_batches(spark, small_dir):
    assert manager_history(jobs._entries(spark, small_dir).limit(0), jobs._mirror(spark, small_dir)).count() == 0
