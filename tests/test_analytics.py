"""Reporting tree, estimates, avatars, the risk model and query plans."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from rostersync import jobs
from rostersync.operators import avatars, feed, reports, tracker
from rostersync.operators.risk import full_batches, leaver_risk, with_removals


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values):
        if (i + 1) / n >= q:
            return v


def test_tenure_quantiles_within_five_percent(spark, data_dir):
    mirror = jobs._mirror(spark, data_dir)
    as_of = jobs.report_date(mirror)
    est = {r["department"]: r for r in reports.tenure_quantiles(mirror, as_of).collect()}
    groups = {}
    for r in mirror.where((F.col("is_deleted") == F.lit(False)) & F.col("created").isNotNull()).collect():
        groups.setdefault(r["department"], []).append((as_of - r["created"]).days)
    assert set(est) == set(groups)
    for dept, values in groups.items():
        assert est[dept]["n"] == len(values)
        for col, q in (("median_days", 0.5), ("p90_days", 0.9)):
            exact = _exact_quantile(values, q)
            assert abs(est[dept][col] - exact) <= 0.05 * abs(exact) + 1e-9


def test_resolution_quantiles_within_five_percent(spark, data_dir):
    issues = jobs._t(spark, data_dir, "jiraissue")
    project = jobs._t(spark, data_dir, "project")
    est = {r["project_key"]: r for r in tracker.resolution_time_quantiles(issues, project).collect()}
    keys = {r["id"]: r["pkey"] for r in project.collect()}
    groups = {}
    for r in issues.where(F.col("resolutiondate").isNotNull()).collect():
        hours = (r["resolutiondate"] - r["created"]).total_seconds() / 3600
        groups.setdefault(keys.get(r["project"]), []).append(hours)
    for key, values in groups.items():
        assert est[key]["resolved"] == len(values)
        for col, q in (("median_hours", 0.5), ("p90_hours", 0.9)):
            exact = _exact_quantile(values, q)
            assert abs(est[key][col] - exact) <= 0.05 * abs(exact) + 1e-9


def test_approx_daily_changers_within_five_percent(spark, data_dir):
    entries = jobs._entries(spark, data_dir)
    est = {r["batch_id"]: r["approx_accounts"] for r in feed.approx_daily_changers(entries).collect()}
    valid_key = F.when(feed.reject_reason().isNull(), F.coalesce("sAMAccountName", "entry_key"))
    exact = {
        r["batch_id"]: r["n"]
        for r in feed.delta_entries(entries)
        .groupBy("batch_id")
        .agg(F.count_distinct(valid_key).alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


PLACEHOLDER = "https://avatar.example.org/avatar/00000000000000000000000000000000?s=40"
BASE = "https://avatar.example.org/avatar/"


def _url(mail):
    return BASE + hashlib.md5(mail.lower().encode()).hexdigest() + "?d=https%3A%2F%2Favatar.example.org%2Favatar%2F&s=40"


def test_avatars_with_a_large_placeholder(spark):
    # Made-up image bytes for the test: a placeholder of 1,100 different chunks and a body that shares the last.
    chunks = [i.to_bytes(2, "big") * 2048 for i in range(1100)]
    rows = [(PLACEHOLDER, b"".join(chunks)), ("shares", b"x" * 4096 + chunks[-1]), ("real", b"x" * 4096)]
    payloads = spark.createDataFrame(rows, "url string, content binary").withColumn("fetched_at", F.lit(dt.datetime(2026, 12, 1)))
    found = avatars.chunk_matches(payloads, PLACEHOLDER).collect()
    assert [tuple(r) for r in found] == [("shares", 1, hashlib.md5(chunks[-1]).hexdigest())]
    flags = {r["_url"]: r["_is_real"] for r in avatars.avatar_flags(payloads, PLACEHOLDER).collect()}
    assert flags == {PLACEHOLDER: False, "shares": False, "real": True}


def test_leaver_model_foretells_the_newest_export(spark, data_dir):
    """Accounts missing from the newest full export rank above the others, though the model never reads it."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    entries = jobs._entries(spark, data_dir)
    _, newest = full_batches(entries)
    unseen = entries.where(F.col("batch_id") < newest)
    marker = entries.where(F.col("batch_id") == newest).limit(1)
    scored = leaver_risk(jobs._mirror(spark, data_dir), unseen.unionByName(marker))
    outcome = with_removals(scored, entries, newest)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk").evaluate(outcome)
    print("AUC", auc)
    assert auc > 0.7


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    scan = _plan(jobs.incremental_scan(spark, data_dir))
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", scan)[0]
    assert "EqualTo(batch_kind,delta)" in pushed and "GreaterThanOrEqual(whenChanged," in pushed
    view = _plan(jobs.issues_view(spark, data_dir))
    assert view.count("BroadcastHashJoin") == 4
    for name in ["upsert_accounts", "tombstone_missing", "attribute_change_log", "issues_view", "avatar_urls",
                 "account_version_history", "monthly_headcount", "most_changed_accounts"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name


def test_metrics_of_optional_tracker_tables(spark):
    # Small made-up tracker tables: workflow entries and plugin states.
    tables = {
        "os_wfentry": spark.createDataFrame([("wf1",), ("wf1",), ("wf2",), (None,)], "name string"),
        "pluginstate": spark.createDataFrame([("true",), ("false",), ("TRUE",), ("true",)], "pluginenabled string"),
        "fileattachment": spark.createDataFrame([(None,), (None,)], "filesize bigint"),
        "cwd_user": spark.createDataFrame([(1,), (2,)], "id bigint"),
        "cwd_user_attributes": spark.createDataFrame(
            [(1, "login.previousLoginMillis"), (1, "login.previousLoginMillis"), (3, "login.previousLoginMillis"),
             (2, "login.count")],
            "user_id bigint, attribute_name string",
        ),
    }
    got = {r["metric"]: r["value"] for r in tracker.tracker_metrics(tables).collect()}
    assert got == {
        "workflows": 2, "plugins": 2, "attachments": 2, "attachments_gb": None, "users": 2, "users_active": 2,
    }


def test_neighbours_across_buckets_match_a_sorted_scan(spark):
    import random

    from rostersync.operators.feed import _change_bucket, neighbour_in_sequence

    rng = random.Random(5)
    rows = []
    # Made-up rows for the test: one hot account over many days, some undated rows, a second account.
    for i in range(300):
        wc = None if i % 37 == 0 else f"202610{1 + rng.randrange(20):02d}{rng.randrange(240000):06d}.0Z"
        rows.append(("hot", wc, 202610010 + 10 * rng.randrange(30), rng.choice(["a", "b", None])))
    rows += [("cold", "20261005120000.0Z", 202610050, "x"), ("cold", "20261007120000.0Z", 202610070, "y")]
    df = spark.createDataFrame(rows, "username string, whenChanged string, batch_id bigint, v string").distinct()
    df = df.withColumn("_b", _change_bucket())
    order = ["whenChanged", "batch_id", "v"]
    prev = neighbour_in_sequence(df, ["username"], "_b", order, ["v"], "prev", "_p_").collect()
    nxt = neighbour_in_sequence(df, ["username"], "_b", order, ["v"], "next", "_n_").collect()

    def key(r):
        return tuple((x is not None, x) for x in (r[0], r[1], r[2]))

    expect_prev, expect_next = {}, {}
    for user in {r[0] for r in rows}:
        seq = sorted({(r[1], r[2], r[3]) for r in rows if r[0] == user}, key=key)
        for i, r in enumerate(seq):
            expect_prev[(user, *r)] = (i > 0, seq[i - 1][2] if i > 0 else None)
            expect_next[(user, *r)] = (i + 1 < len(seq), seq[i + 1][2] if i + 1 < len(seq) else None)
    got_prev = {(r["username"], r["whenChanged"], r["batch_id"], r["v"]): (r["_p_has"], r["_p_v"]) for r in prev}
    got_next = {(r["username"], r["whenChanged"], r["batch_id"], r["v"]): (r["_n_has"], r["_n_v"]) for r in nxt}
    assert got_prev == expect_prev
    assert got_next == expect_next


def test_attribute_log_moves_each_entry_at_most_twice(spark, small_dir):
    plan = _plan(jobs.attribute_change_log(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
