"""Ready-to-run jobs over a folder of tables, one function per report or run.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet`` (``directory_entries``, ``account_mirror``, ``avatar_payloads``
and the tracker tables). Run dates come from the data, not the clock:

* reports on the mirror run as of the mirror's last sync, its newest ``changed``;
* sync runs run as of the day of the newest export batch;
* tracker and avatar jobs run as of ``TRACKER_DAY``, unless given a day.

Jobs that write (sync runs, the stream, the stats and avatar jobs) write into a
fresh folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import avatars, entries as ent, feed, graph, history, merge, renames, reports, risk, tracker
from rostersync.plans import sync as sync_plans
from rostersync.plans.avatars import refresh_avatars
from rostersync.plans.stats import write_daily_stats
from rostersync.schema import MIRROR_COLUMNS, MIRROR_SCHEMA, key_violations
from rostersync.sources.store import MirrorStore, new_job_dir
from rostersync.sources.tables import read_entries, read_table, table_path
from rostersync.streaming.change_counts import change_counts_stream, read_change_counts
from rostersync.streaming.sync_stream import apply_staged, sync_stream

# Avatar service of this directory: lookup base URL and the URL of its default image.
AVATAR_BASE_URL = "https://avatar.example.org/avatar/"
PLACEHOLDER_URL = "https://avatar.example.org/avatar/00000000000000000000000000000000?s=40"

# First month end of the reconstructed headcount series.
HEADCOUNT_FROM = "2020-01-31"

# The day of the tracker tables, which reports on them are as of unless another is given.
TRACKER_DAY = dt.date(2026, 12, 31)

TRACKER_TABLES = ["jiraissue", "project", "issuetype", "issuestatus", "cwd_user", "cwd_user_attributes", "fileattachment"]


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entries(spark, table_path(data_dir, "directory_entries"))


def _mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MIRROR_SCHEMA).parquet(table_path(data_dir, "account_mirror")).select(*MIRROR_COLUMNS)


def _feed_files(data_dir: str) -> str:
    """The export files of the feed as a glob, which a file stream source accepts
    whether the table is one file or a folder of files. It matches that path alone."""
    path = table_path(data_dir, "directory_entries")
    return f"{path[:-1]}[{path[-1]}]"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _reader(spark: SparkSession, data_dir: str):
    """A one-argument table reader bound to ``data_dir``."""

    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return read


def report_date(mirror: DataFrame) -> dt.date:
    """The day of the mirror's last sync: its newest ``changed``."""
    d = sync_plans.mirror_watermark(mirror)
    if d is None:
        raise ValueError("the mirror holds no change date to report as of")
    return d


# --- entries -----------------------------------------------------------------


def directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported entries read with the declared 28-column schema."""
    return _entries(spark, data_dir)


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta entries changed on or after the day of the newest stored change."""
    return ent.changed_since(_entries(spark, data_dir), sync_plans.mirror_watermark(_mirror(spark, data_dir)))


def entries_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid entries mapped to account columns, one row per entry."""
    return ent.entries_to_accounts(_entries(spark, data_dir))


def entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that cannot be applied, with the reason."""
    return ent.rejected_entries(_entries(spark, data_dir))


def batch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys repeated or empty within an export batch."""
    return ent.batch_key_violations(_entries(spark, data_dir))


def mirror_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames stored more than once or NULL: the mirror's key rule, checked."""
    return key_violations(_mirror(spark, data_dir), "username")


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored change day and newest avatar check day."""
    return _mirror(spark, data_dir).agg(
        F.max("changed").alias("watermark"), F.max("gravatar_check_date").alias("gravatar_watermark")
    )


# --- merge -------------------------------------------------------------------


def _all_valid_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.valid_entries(ent.delta_entries(_entries(spark, data_dir)))


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid delta entry merged into the stored mirror at once."""
    folded = ent.fold_accounts(ent.map_entries(_all_valid_delta(spark, data_dir), keep=["whenChanged"]))
    return merge.upsert(_mirror(spark, data_dir), folded)


def tombstone_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts missing from the newest full listing tombstoned as of the feed's day."""
    entries = _entries(spark, data_dir)
    bounds = sync_plans.feed_bounds(entries)
    return merge.tombstone(_mirror(spark, data_dir), ent.listing_keys(entries, bounds.newest_full), bounds.newest_day)


def resolve_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager DNs resolved to live usernames."""
    return merge.resolve_managers(_mirror(spark, data_dir))


def manager_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose resolved manager differs from the stored one."""
    return merge.manager_changes(_mirror(spark, data_dir))


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys of the feed without a stored row."""
    return merge.new_accounts(_all_valid_delta(spark, data_dir), _mirror(spark, data_dir))


def live_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows not tombstoned with a non-empty username."""
    return merge.live_accounts(_mirror(spark, data_dir))


# --- sync runs ---------------------------------------------------------------


def _run_incremental(spark: SparkSession, data_dir: str) -> sync_plans.SyncResult:
    store = MirrorStore(spark, new_job_dir(spark, "incremental-sync"))
    return sync_plans.incremental_sync(spark, _entries(spark, data_dir), store, mirror=_mirror(spark, data_dir))


def incremental_directory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular sync run; returns the mirror version it wrote."""
    return _run_incremental(spark, data_dir).mirror


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row of an incremental sync run."""
    return _run_incremental(spark, data_dir).summary.select("inserted", "updated", "deleted", "rejected")


def full_directory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full sync run from the newest full export; returns the version it wrote."""
    store = MirrorStore(spark, new_job_dir(spark, "full-sync"))
    return sync_plans.full_sync(spark, _entries(spark, data_dir), store, mirror=_mirror(spark, data_dir)).mirror


def returning_accounts_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full sync run where removed accounts found in the directory again become live."""
    store = MirrorStore(spark, new_job_dir(spark, "returning-accounts-sync"))
    entries, mirror = _entries(spark, data_dir), _mirror(spark, data_dir)
    return sync_plans.full_sync(spark, entries, store, mirror=mirror, revive=True).mirror


def initial_mirror_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first mirror built from the oldest full export."""
    store = MirrorStore(spark, new_job_dir(spark, "initial-load"))
    return sync_plans.initial_load(spark, _entries(spark, data_dir), store).mirror


def directory_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed applied batch by batch as a stream; returns the final mirror version."""
    root = new_job_dir(spark, "sync-stream")
    store = MirrorStore(spark, f"{root}/store")
    sync_stream(spark, _feed_files(data_dir), store, f"{root}/checkpoint").awaitTermination()
    apply_staged(store, _mirror(spark, data_dir))
    return store.read()


def manager_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's manager after each export batch, in unbroken runs of batches."""
    return history.manager_history(_entries(spark, data_dir), _mirror(spark, data_dir))


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export batch counted as it arrives on a stream: rows, accounts, rejected rows."""
    root = new_job_dir(spark, "change-counts")
    query = change_counts_stream(
        spark, _feed_files(data_dir), f"{root}/partials", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_change_counts(spark, f"{root}/partials").select(
        "batch_id", "batch_kind", "rows", "accounts", "rejected"
    )


# --- feed analytics ----------------------------------------------------------


def superseded_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta entries older than a change of the same account delivered earlier."""
    return feed.superseded_entries(_entries(spark, data_dir))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta entries delivered after the day they changed."""
    return feed.late_entries(_entries(spark, data_dir))


def redelivered_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta entries delivered more than once as exact copies."""
    return feed.redelivered_entries(_entries(spark, data_dir))


def most_changed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with most delivered changes, ties at the cut kept."""
    return feed.most_changed_accounts(_entries(spark, data_dir), 10)


def approx_daily_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts changed per delta batch."""
    return feed.approx_daily_changers(_entries(spark, data_dir))


def disabled_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts the feed disabled while stored as enabled or unknown."""
    return feed.disabled_in_feed(_entries(spark, data_dir), _mirror(spark, data_dir))


def full_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts added or removed between the first and the last full export."""
    entries = _entries(spark, data_dir)
    b = sync_plans.feed_bounds(entries)
    return feed.full_export_diff(entries, b.oldest_full, b.newest_full)


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, missing and returning accounts of the newest full listing."""
    entries = _entries(spark, data_dir)
    listing = ent.listing_keys(entries, sync_plans.feed_bounds(entries).newest_full)
    return feed.listing_reconciliation(listing, _mirror(spark, data_dir))


def renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts missing from the newest full listing, with the new accounts of the same persons."""
    entries = _entries(spark, data_dir)
    listing = entries.where(F.col("batch_id") == F.lit(sync_plans.feed_bounds(entries).newest_full))
    return renames.renamed_accounts(_mirror(spark, data_dir), listing)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose department in the newest full export differs from the stored one."""
    entries = _entries(spark, data_dir)
    return feed.department_transfers(entries, sync_plans.feed_bounds(entries).newest_full, _mirror(spark, data_dir))


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each account from the change feed with their validity interval."""
    return feed.account_version_history(_entries(spark, data_dir))


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute change the feed applies, with old and new value."""
    return feed.attribute_change_log(_entries(spark, data_dir), _mirror(spark, data_dir))


# --- mirror reports ----------------------------------------------------------


def employees_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts per region, largest first."""
    return reports.employees_by_region(_mirror(spark, data_dir))


def employees_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts per office, labelled by the office prefix, largest first."""
    return reports.employees_per_office(_mirror(spark, data_dir))


def reports_by_vp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL VP values per VP, ordered by group size."""
    return reports.reports_by_vp(_mirror(spark, data_dir))


def terminated_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers of the month before the last sync, with tenure."""
    mirror = _mirror(spark, data_dir)
    return reports.terminated_last_month(mirror, report_date(mirror))


def terminated_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers of the month before the last sync per country."""
    mirror = _mirror(spark, data_dir)
    return reports.terminated_by_country(mirror, report_date(mirror))


def former_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known details of removed accounts."""
    return reports.former_accounts(_mirror(spark, data_dir))


def headcount_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, active and removed accounts by department and country."""
    return reports.headcount_by(_mirror(spark, data_dir), "department", "country")


def joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts created and removed per calendar month."""
    return reports.joiners_leavers(_mirror(spark, data_dir))


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts present at each month end up to the last sync."""
    mirror = _mirror(spark, data_dir)
    return reports.monthly_headcount(mirror, HEADCOUNT_FROM, report_date(mirror))


def account_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar age and tenure in days of every account with a creation date."""
    mirror = _mirror(spark, data_dir)
    return reports.account_tenure(mirror, report_date(mirror))


def tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile tenure of live accounts per department."""
    mirror = _mirror(spark, data_dir)
    return reports.tenure_quantiles(mirror, report_date(mirror))


def attrition_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the share of accounts still there after each length of service."""
    mirror = _mirror(spark, data_dir)
    return reports.attrition_survival(mirror, report_date(mirror))


def leavers_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports removed this year per manager, and their share."""
    mirror = _mirror(spark, data_dir)
    return reports.leavers_by_manager(mirror, report_date(mirror))


def status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose removal state, enabled flag and mask disagree."""
    return reports.status_mismatch(_mirror(spark, data_dir))


def orphaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts whose manager DN points at nothing live."""
    return reports.orphaned_reports(_mirror(spark, data_dir))


def duplicate_distinguished_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguished names held by more than one live account."""
    return reports.duplicate_distinguished_names(_mirror(spark, data_dir))


def avatar_coverage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of live accounts per department flagged with a real avatar."""
    return reports.avatar_coverage_by_department(_mirror(spark, data_dir))


# --- reporting tree ----------------------------------------------------------


def org_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's chain of managers with the distance to each."""
    return graph.org_chart(_mirror(spark, data_dir))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports per manager."""
    return graph.span_of_control(_mirror(spark, data_dir))


def management_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on a management loop, with the loop length."""
    return graph.management_cycles(_mirror(spark, data_dir))


def reporting_depth_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of live accounts below the top of the tree, per department."""
    return graph.reporting_depth_by_department(_mirror(spark, data_dir))


def workload_by_organisation(spark: SparkSession, data_dir: str, as_of: dt.date = TRACKER_DAY) -> DataFrame:
    """Open and overdue issues of each manager's whole organisation."""
    return graph.workload_by_organisation(_t(spark, data_dir, "jiraissue"), _mirror(spark, data_dir), as_of.isoformat())


# --- tracker -----------------------------------------------------------------


def issues_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsecured issues with readable key and lookup names."""
    t = _reader(spark, data_dir)
    return tracker.issues_view(t("jiraissue"), t("project"), t("issuetype"), t("issuestatus"), t("resolution"))


def users_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker users ordered by the position of their active directory."""
    return tracker.users_view(_t(spark, data_dir, "cwd_user"), _t(spark, data_dir, "cwd_directory"))


def tracker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracker usage metrics, ordered by metric name."""
    return tracker.tracker_metrics({n: _t(spark, data_dir, n) for n in TRACKER_TABLES})


def daily_tracker_stats(spark: SparkSession, data_dir: str, as_of: dt.date = TRACKER_DAY) -> DataFrame:
    """Today's metrics stored as one dated row in the date-partitioned stats table."""
    tables = {n: _t(spark, data_dir, n) for n in TRACKER_TABLES}
    target = f"{new_job_dir(spark, 'daily-stats')}/stats"
    return write_daily_stats(spark, tables, target, as_of)


def issues_of_departed_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open issues assigned to removed accounts."""
    t = _reader(spark, data_dir)
    return tracker.issues_of_departed_assignees(t("jiraissue"), t("project"), t("issuestatus"), _mirror(spark, data_dir))


def issues_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved issues per department of the assignee."""
    return tracker.issues_by_department(_t(spark, data_dir, "jiraissue"), _mirror(spark, data_dir))


def assignee_workload(spark: SparkSession, data_dir: str, as_of: dt.date = TRACKER_DAY) -> DataFrame:
    """Open and overdue issues per assignee, with liveness and manager."""
    return tracker.assignee_workload(_t(spark, data_dir, "jiraissue"), _mirror(spark, data_dir), as_of.isoformat())


def issue_department_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issue with its assignee's department on the day of its creation."""
    return tracker.issue_department_at_creation(
        _t(spark, data_dir, "jiraissue"), _entries(spark, data_dir), _mirror(spark, data_dir)
    )


def tracker_users_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker users that match no directory account."""
    return tracker.tracker_users_without_account(_t(spark, data_dir, "cwd_user"), _mirror(spark, data_dir))


def accounts_without_tracker_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts without a tracker user of the same name."""
    return tracker.accounts_without_tracker_user(_mirror(spark, data_dir), _t(spark, data_dir, "cwd_user"))


def user_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracker user's last login."""
    return tracker.user_last_login(_t(spark, data_dir, "cwd_user"), _t(spark, data_dir, "cwd_user_attributes"))


def dormant_tracker_users(spark: SparkSession, data_dir: str, as_of: dt.date = TRACKER_DAY) -> DataFrame:
    """Active tracker users without a login in the 90 days before ``as_of``."""
    return tracker.dormant_tracker_users(
        _t(spark, data_dir, "cwd_user"), _t(spark, data_dir, "cwd_user_attributes"), as_of.isoformat()
    )


def issues_with_unknown_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues whose project, type, status or resolution id matches no lookup row."""
    t = _reader(spark, data_dir)
    return tracker.issues_with_unknown_lookups(
        t("jiraissue"), t("project"), t("issuetype"), t("issuestatus"), t("resolution")
    )


def users_by_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker users and active users per directory."""
    return tracker.users_by_directory(_t(spark, data_dir, "cwd_user"), _t(spark, data_dir, "cwd_directory"))


def issues_by_project_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per project key and status name."""
    t = _reader(spark, data_dir)
    return tracker.issues_by_project_status(t("jiraissue"), t("project"), t("issuestatus"))


def issue_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest hours to resolution per project and issue type."""
    t = _reader(spark, data_dir)
    return tracker.issue_resolution_times(t("jiraissue"), t("project"), t("issuetype"))


def resolution_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile hours to resolution per project."""
    return tracker.resolution_time_quantiles(_t(spark, data_dir, "jiraissue"), _t(spark, data_dir, "project"))


def issue_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues created and resolved per month and project."""
    return tracker.issue_activity_by_month(_t(spark, data_dir, "jiraissue"), _t(spark, data_dir, "project"))


def attachment_storage_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachment count and storage per project."""
    t = _reader(spark, data_dir)
    return tracker.attachment_storage_by_project(t("fileattachment"), t("jiraissue"), t("project"))


# --- avatars -----------------------------------------------------------------


def avatar_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's avatar lookup URL."""
    return avatars.avatar_urls(_mirror(spark, data_dir), AVATAR_BASE_URL)


def avatar_chunk_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of fetched bodies identical to a placeholder chunk."""
    return avatars.chunk_matches(_t(spark, data_dir, "avatar_payloads"), PLACEHOLDER_URL)


def avatar_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = TRACKER_DAY) -> DataFrame:
    """The avatar job; returns the mirror version it wrote."""
    store = MirrorStore(spark, new_job_dir(spark, "avatar-refresh"))
    return refresh_avatars(
        store, _t(spark, data_dir, "avatar_payloads"), PLACEHOLDER_URL, AVATAR_BASE_URL, as_of, _mirror(spark, data_dir)
    )


# --- models ------------------------------------------------------------------


def leaver_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts scored by a model of past removals, by what was known before the newest full export."""
    return risk.leaver_risk(_mirror(spark, data_dir), _entries(spark, data_dir))
