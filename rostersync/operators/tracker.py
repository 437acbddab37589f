"""Issue-tracker views, usage metrics and issue analytics.

Lookup tables (project, issue type, status, resolution, user directory) are
small but not fixed in size, so they are broadcast only after a bounded count
proves they fit (``bounded_broadcast``); beyond the bound the join falls back to
a shuffle. Lookups are reduced to one row per id first, so a join never
multiplies issues. Analytics aggregate issues on their raw ids before the
lookups are joined, so the joins see one row per id combination, not per issue.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import (
    account_key,
    bytes_to_gib,
    directory_date,
    epoch_millis,
    hours_between,
    issue_key,
    utc_date,
    utc_instant,
)
from rostersync.operators.entries import delta_entries, valid_entries, valid_entries_sql
from rostersync.operators.sizing import bounded_broadcast

def _lookup(df: DataFrame, key: str, value: str, key_alias: str, value_alias: str) -> DataFrame:
    """One row per id (the smallest name wins should ids repeat), bounded-broadcast."""
    one = df.groupBy(F.col(key).alias(key_alias)).agg(F.min(value).alias(value_alias))
    return bounded_broadcast(one)


def _project_keys(project: DataFrame) -> DataFrame:
    return _lookup(project, "id", "pkey", "_p_id", "_pkey")


def unsecured(jiraissue: DataFrame) -> DataFrame:
    """Issues without a security level."""
    return jiraissue.where(F.col("security").isNull())


def issues_view(
    jiraissue: DataFrame, project: DataFrame, issuetype: DataFrame, issuestatus: DataFrame, resolution: DataFrame
) -> DataFrame:
    """Unsecured issues with their readable key and the names of type, status and resolution.

    Ids are compared as text, exactly; an id without a lookup row gives NULL.
    ``priority`` stays the raw id.
    """
    j = unsecured(jiraissue)
    j = j.join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
    j = j.join(_lookup(issuetype, "id", "pname", "_t_id", "_type"), F.col("issuetype") == F.col("_t_id"), "left")
    j = j.join(_lookup(issuestatus, "id", "pname", "_s_id", "_status"), F.col("issuestatus") == F.col("_s_id"), "left")
    j = j.join(_lookup(resolution, "id", "pname", "_r_id", "_res"), F.col("resolution") == F.col("_r_id"), "left")
    return j.select(
        issue_key("_pkey", "issuenum").alias("issuekey"),
        "assignee",
        "reporter",
        "creator",
        F.col("_type").alias("issuetype"),
        "summary",
        "priority",
        F.col("_status").alias("status"),
        F.col("_res").alias("resolution"),
        "created",
        "updated",
        "duedate",
        "resolutiondate",
    )


ISSUES_VIEW_SQL = """
SELECT p.pkey || '-' || CAST(i.issuenum AS VARCHAR) AS issuekey, i.assignee, i.reporter, i.creator,
       t.pname AS issuetype, i.summary, i.priority, s.pname AS status, r.pname AS resolution,
       i.created, i.updated, i.duedate, i.resolutiondate
FROM jiraissue i
LEFT JOIN project p ON p.id = i.project
LEFT JOIN issuetype t ON t.id = i.issuetype
LEFT JOIN issuestatus s ON s.id = i.issuestatus
LEFT JOIN resolution r ON r.id = i.resolution
WHERE i.security IS NULL
"""


def users_view(cwd_user: DataFrame, cwd_directory: DataFrame) -> DataFrame:
    """Every tracker user with active flag and e-mail, ordered by the position of an
    active directory (inactive or unknown directories last), then user name."""
    active_dirs = bounded_broadcast(
        cwd_directory.where(F.col("active") == 1)
        .groupBy(F.col("id").alias("_d_id"))
        .agg(F.min("directory_position").alias("_pos"))
    )
    return (
        cwd_user.join(active_dirs, F.col("directory_id") == F.col("_d_id"), "left")
        .orderBy(F.asc_nulls_last("_pos"), F.asc("user_name"))
        .select("user_name", "active", "email_address")
    )


USERS_VIEW_SQL = """
SELECT u.user_name, u.active, u.email_address
FROM cwd_user u LEFT JOIN cwd_directory d ON d.id = u.directory_id AND d.active = 1
ORDER BY d.directory_position NULLS LAST, u.user_name
"""


def filters_view(searchrequest: DataFrame, users: DataFrame, sharepermissions: DataFrame) -> DataFrame:
    """Saved filters with their author's active flag and whether a share matched.

    ``users`` is the output of ``users_view``. A filter appears once per matching
    user row and per matching share, as in the tracker's own view.
    """
    u = users.select(F.col("user_name").alias("_u_name"), F.col("active"))
    shares = sharepermissions.where(F.col("entitytype") == "SearchRequest").select(
        F.col("entityid").alias("_sp_entity"), F.col("id").alias("_sp_id")
    )
    cols = [
        "id",
        "filtername",
        "authorname",
        "description",
        "username",
        "groupname",
        "projectid",
        "reqcontent",
        "fav_count",
        "filtername_lower",
    ]
    return (
        searchrequest.join(u, F.col("authorname") == F.col("_u_name"), "left")
        .join(shares, F.col("id") == F.col("_sp_entity"), "left")
        .select(*cols, "active", F.col("_sp_id").isNotNull().alias("is_shared"))
    )


# Tracker usage metrics, in the order they are listed: (metric, table, how it is computed).
METRIC_SPECS = [
    ("issues", "jiraissue", "rows"),
    ("projects", "project", "rows"),
    ("customfields", "customfield", "rows"),
    ("workflows", "os_wfentry", "distinct_name"),
    ("users", "cwd_user", "rows"),
    ("users_active", "cwd_user_attributes", "previous_login"),
    ("roles", "projectrole", "rows"),
    ("dashboards", "portalpage", "rows"),
    ("plugins", "pluginstate", "enabled"),
    ("actions", "jiraaction", "rows"),
    ("issuetypes", "issuetype", "rows"),
    ("statuses", "issuestatus", "rows"),
    ("issuetypescreenschemes", "issuetypescreenscheme", "rows"),
    ("issuelinktypes", "issuelinktype", "rows"),
    ("fieldscreenschemes", "fieldscreenscheme", "rows"),
    ("fieldscreens", "fieldscreen", "rows"),
    ("fieldlayouts", "fieldlayout", "rows"),
    ("fieldlayoutschemes", "fieldlayoutscheme", "rows"),
    ("fieldconfigscheme", "fieldconfigscheme", "rows"),
    ("changegroup", "changegroup", "rows"),
    ("changeitem", "changeitem", "rows"),
    ("agileboards", "AO_60DB71_RAPIDVIEW", "rows"),
    ("attachments", "fileattachment", "rows"),
    ("attachments_gb", "fileattachment", "gib"),
]

PREVIOUS_LOGIN = "login.previousLoginMillis"
LAST_LOGIN = "login.lastLoginMillis"


def _metric(name: str, table: str, kind: str, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[table]
    if kind == "rows":
        value = F.count(F.lit(1))
    elif kind == "distinct_name":
        value = F.count_distinct("name")
    elif kind == "enabled":
        value = F.count_if(F.col("pluginenabled") == "true")
    elif kind == "gib":
        value = bytes_to_gib(F.sum("filesize"))
    elif kind == "previous_login":
        # cwd_user.id is the user key, so the join's row count is the count of
        # attribute rows whose user exists: a semi join gives it without pairing rows.
        df = df.where(F.col("attribute_name") == PREVIOUS_LOGIN).join(
            tables["cwd_user"].select(F.col("id").alias("_uid")), F.col("user_id") == F.col("_uid"), "left_semi"
        )
        value = F.count(F.lit(1))
    else:
        raise ValueError(kind)
    return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


def tracker_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per usage metric whose tables are present, ordered by metric name.

    Each metric is a one-row aggregate (partial then final); the union of them is
    at most two dozen rows.
    """
    parts = [
        _metric(name, table, kind, tables)
        for name, table, kind in METRIC_SPECS
        if table in tables and (kind != "previous_login" or "cwd_user" in tables)
    ]
    if not parts:
        raise ValueError("no tracker table to compute a metric from")
    return reduce(DataFrame.unionByName, parts).orderBy("metric")


TRACKER_METRICS_SQL = """
SELECT * FROM (
  SELECT 'issues' AS metric, count(*)::BIGINT AS value FROM jiraissue
  UNION ALL SELECT 'projects', count(*) FROM project
  UNION ALL SELECT 'users', count(*) FROM cwd_user
  UNION ALL SELECT 'users_active', count(*) FROM cwd_user u JOIN cwd_user_attributes a
      ON u.id = a.user_id WHERE a.attribute_name = 'login.previousLoginMillis'
  UNION ALL SELECT 'issuetypes', count(*) FROM issuetype
  UNION ALL SELECT 'statuses', count(*) FROM issuestatus
  UNION ALL SELECT 'attachments', count(*) FROM fileattachment
  UNION ALL SELECT 'attachments_gb', CAST((sum(filesize) + 536870912) // 1073741824 AS BIGINT) FROM fileattachment
) ORDER BY metric
"""


def daily_stats(metrics: DataFrame, as_of: dt.date | str, names: list[str]) -> DataFrame:
    """Pivot the metric list into one dated row with a column per metric in ``names``."""
    wide = metrics.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(F.to_date(F.lit(str(as_of))).alias("date"), *[F.col(n).cast("bigint").alias(n) for n in names])


def issues_of_departed_assignees(
    jiraissue: DataFrame, project: DataFrame, issuestatus: DataFrame, mirror: DataFrame,
    closed_statuses: tuple[str, ...] = ("Resolved", "Closed", "Done"),
) -> DataFrame:
    """Open issues (status name not closed, unknown status open) assigned to a tombstoned account."""
    status = _lookup(issuestatus, "id", "pname", "_s_id", "_status")
    gone = mirror.where(F.col("is_deleted") == F.lit(True)).select(
        F.col("username").alias("_gone"), F.col("deleted")
    )
    open_issues = jiraissue.join(status, F.col("issuestatus") == F.col("_s_id"), "left").where(
        F.col("_status").isNull() | ~F.col("_status").isin(*closed_statuses)
    )
    return (
        open_issues.join(gone, F.col("assignee") == F.col("_gone"))
        .join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
        .select(
            F.col("id").alias("issue_id"),
            issue_key("_pkey", "issuenum").alias("issuekey"),
            "assignee",
            "deleted",
        )
    )


ISSUES_OF_DEPARTED_ASSIGNEES_SQL = """
SELECT i.id AS issue_id, p.pkey || '-' || CAST(i.issuenum AS VARCHAR) AS issuekey, i.assignee, m.deleted
FROM jiraissue i
LEFT JOIN issuestatus s ON s.id = i.issuestatus
JOIN account_mirror m ON m.username = i.assignee AND m.is_deleted
LEFT JOIN project p ON p.id = i.project
WHERE s.pname IS NULL OR s.pname NOT IN ('Resolved', 'Closed', 'Done')
"""


def issues_by_department(jiraissue: DataFrame, mirror: DataFrame) -> DataFrame:
    """Unresolved issues per department of the assignee's mirror row (NULL a group)."""
    per_assignee = (
        jiraissue.where(F.col("resolution").isNull()).groupBy("assignee").agg(F.count(F.lit(1)).alias("_n"))
    )
    depts = mirror.select(F.col("username").alias("_u"), "department")
    return (
        per_assignee.join(depts, F.col("assignee") == F.col("_u"), "left")
        .groupBy("department")
        .agg(F.sum("_n").cast("bigint").alias("open_issues"))
    )


ISSUES_BY_DEPARTMENT_SQL = """
SELECT m.department, count(*) AS open_issues
FROM jiraissue i LEFT JOIN account_mirror m ON m.username = i.assignee
WHERE i.resolution IS NULL GROUP BY m.department
"""


def assignee_workload(jiraissue: DataFrame, mirror: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Open and overdue issues per assignee, whether the assignee is live, and their manager."""
    cutoff = utc_instant(as_of)
    per_assignee = (
        jiraissue.where(F.col("resolution").isNull() & F.col("assignee").isNotNull())
        .groupBy("assignee")
        .agg(
            F.count(F.lit(1)).alias("open_issues"),
            F.count_if(F.col("duedate") < cutoff).alias("overdue"),
        )
    )
    accounts = mirror.select(F.col("username").alias("_u"), F.col("is_deleted").alias("_del"), "manager")
    return per_assignee.join(accounts, F.col("assignee") == F.col("_u"), "left").select(
        "assignee",
        "open_issues",
        "overdue",
        F.coalesce(F.col("_del") == F.lit(False), F.lit(False)).alias("is_live"),
        "manager",
    )


def issue_department_at_creation(jiraissue: DataFrame, entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """Each issue with the department its assignee belonged to on the day it was created.

    That is what the last valid delta entry up to that day says, or else the stored account, which
    is older than the feed. It is looked up once per assignee and day: entries and issues
    are brought into one order in time, and each day takes the last department before it. So an
    account with very many issues or entries counts no more than its days.
    """
    issues = jiraissue.select(F.col("id").alias("issue_id"), "assignee", utc_date("created").alias("day"))
    known = valid_entries(delta_entries(entries)).where("department is not null and whenChanged is not null")
    known = known.groupBy(account_key().alias("assignee"), directory_date("whenChanged").alias("day")).agg(
        F.max(F.struct("whenChanged", "batch_id", "department")).alias("known")
    )
    asked = issues.where("assignee is not null").select("assignee", "day").distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("assignee").orderBy("day")
    latest = F.last("known", ignorenulls=True).over(so_far)["department"].alias("latest")
    timeline = known.unionByName(asked, allowMissingColumns=True).select("assignee", "day", "asked", latest).where("asked")
    stored = mirror.select(F.col("username").alias("assignee"), "department")
    found = timeline.join(stored, "assignee", "left").select("assignee", "day", F.coalesce("latest", "department").alias("department"))
    return issues.join(found, ["assignee", "day"], "left").select("issue_id", "assignee", "department")


def tracker_users_without_account(cwd_user: DataFrame, mirror: DataFrame) -> DataFrame:
    """Tracker users whose name matches no mirror username (tombstones count as matches)."""
    return cwd_user.join(
        mirror.select(F.col("username").alias("_u")), F.col("user_name") == F.col("_u"), "left_anti"
    ).select("id", "user_name", "directory_id")


TRACKER_USERS_WITHOUT_ACCOUNT_SQL = """
SELECT id, user_name, directory_id FROM cwd_user
WHERE user_name NOT IN (SELECT username FROM account_mirror)
"""


def accounts_without_tracker_user(mirror: DataFrame, cwd_user: DataFrame) -> DataFrame:
    """Live accounts with no tracker user of the same name in any directory."""
    return (
        mirror.where(F.col("is_deleted") == F.lit(False))
        .join(cwd_user.select(F.col("user_name").alias("_n")), F.col("username") == F.col("_n"), "left_anti")
        .select("username", "department")
    )


ACCOUNTS_WITHOUT_TRACKER_USER_SQL = """
SELECT username, department FROM account_mirror
WHERE is_deleted = false AND username NOT IN (SELECT user_name FROM cwd_user)
"""


def user_last_login(cwd_user: DataFrame, cwd_user_attributes: DataFrame) -> DataFrame:
    """Each tracker user's last login from the stored login attributes (NULL when none)."""
    last = (
        cwd_user_attributes.where(F.col("attribute_name") == LAST_LOGIN)
        .select("user_id", epoch_millis("attribute_value").alias("_t"))
        .where(F.col("_t").isNotNull())
        .groupBy("user_id")
        .agg(F.max("_t").alias("last_login"))
    )
    return cwd_user.join(last, F.col("id") == F.col("user_id"), "left").select("id", "user_name", "last_login")


USER_LAST_LOGIN_SQL = """
SELECT u.id, u.user_name, l.last_login FROM cwd_user u LEFT JOIN (
  SELECT user_id, max(make_timestamp(CAST(attribute_value AS BIGINT) * 1000)) AS last_login
  FROM cwd_user_attributes
  WHERE attribute_name = 'login.lastLoginMillis' AND regexp_matches(attribute_value, '^[+-]?[0-9]+$')
  GROUP BY user_id
) l ON l.user_id = u.id
"""


def dormant_tracker_users(
    cwd_user: DataFrame, cwd_user_attributes: DataFrame, as_of: dt.datetime | str, days: int = 90
) -> DataFrame:
    """Active tracker users with no login in the last ``days`` days, or none at all."""
    cutoff = utc_instant(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        user_last_login(cwd_user.where(F.col("active") == 1), cwd_user_attributes)
        .where(F.col("last_login").isNull() | (F.col("last_login") < cutoff))
    )


def issues_with_unknown_lookups(
    jiraissue: DataFrame, project: DataFrame, issuetype: DataFrame, issuestatus: DataFrame, resolution: DataFrame
) -> DataFrame:
    """Issues whose project, type, status or (non-NULL) resolution id matches no lookup row.

    One scan of the issues with four bounded-broadcast lookups, then one row per failing field.
    """
    def ids(df: DataFrame, alias: str) -> DataFrame:
        return bounded_broadcast(df.select(F.col("id").alias(alias)).distinct())

    j = (
        jiraissue.select("id", "project", "issuetype", "issuestatus", "resolution")
        .join(ids(project, "_p"), F.col("project") == F.col("_p"), "left")
        .join(ids(issuetype, "_t"), F.col("issuetype") == F.col("_t"), "left")
        .join(ids(issuestatus, "_s"), F.col("issuestatus") == F.col("_s"), "left")
        .join(ids(resolution, "_r"), F.col("resolution") == F.col("_r"), "left")
    )
    checks = [
        ("project", F.col("_p").isNull(), F.col("project").cast("string")),
        ("issuetype", F.col("issuetype").isNotNull() & F.col("_t").isNull(), F.col("issuetype")),
        ("issuestatus", F.col("issuestatus").isNotNull() & F.col("_s").isNull(), F.col("issuestatus")),
        ("resolution", F.col("resolution").isNotNull() & F.col("_r").isNull(), F.col("resolution")),
    ]
    fails = F.array(
        *[F.when(cond, F.struct(F.lit(name).alias("field"), val.alias("value"))) for name, cond, val in checks]
    )
    return (
        j.select(F.col("id").alias("issue_id"), F.explode(fails).alias("_f"))
        .where(F.col("_f").isNotNull())
        .select("issue_id", "_f.field", "_f.value")
    )


ISSUES_WITH_UNKNOWN_LOOKUPS_SQL = """
SELECT id AS issue_id, 'project' AS field, CAST(project AS VARCHAR) AS value FROM jiraissue
WHERE project IS NULL OR project NOT IN (SELECT id FROM project)
UNION ALL
SELECT id, 'issuetype', issuetype FROM jiraissue
WHERE issuetype IS NOT NULL AND issuetype NOT IN (SELECT id FROM issuetype)
UNION ALL
SELECT id, 'issuestatus', issuestatus FROM jiraissue
WHERE issuestatus IS NOT NULL AND issuestatus NOT IN (SELECT id FROM issuestatus)
UNION ALL
SELECT id, 'resolution', resolution FROM jiraissue
WHERE resolution IS NOT NULL AND resolution NOT IN (SELECT id FROM resolution)
"""


def users_by_directory(cwd_user: DataFrame, cwd_directory: DataFrame) -> DataFrame:
    """Tracker users and active users per directory id, with the directory's name and state."""
    per_dir = cwd_user.groupBy("directory_id").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("active") == 1).alias("active_users")
    )
    dirs = bounded_broadcast(
        cwd_directory.groupBy(F.col("id").alias("_d_id")).agg(
            F.min("directory_name").alias("directory_name"), F.min("active").alias("directory_active")
        )
    )
    return per_dir.join(dirs, F.col("directory_id") == F.col("_d_id"), "left").select(
        "directory_id", "directory_name", "directory_active", "users", "active_users"
    )


USERS_BY_DIRECTORY_SQL = """
SELECT u.directory_id, d.directory_name, d.active AS directory_active, count(*) AS users,
       count(*) FILTER (WHERE u.active = 1) AS active_users
FROM cwd_user u LEFT JOIN cwd_directory d ON d.id = u.directory_id
GROUP BY u.directory_id, d.directory_name, d.active
"""


def issues_by_project_status(
    jiraissue: DataFrame, project: DataFrame, issuestatus: DataFrame
) -> DataFrame:
    """Issues per project key and status name, secured issues included (NULLs form groups)."""
    per_ids = jiraissue.groupBy("project", "issuestatus").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_ids.join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
        .join(_lookup(issuestatus, "id", "pname", "_s_id", "_status"), F.col("issuestatus") == F.col("_s_id"), "left")
        .groupBy(F.col("_pkey").alias("project_key"), F.col("_status").alias("status"))
        .agg(F.sum("_n").cast("bigint").alias("n"))
    )


ISSUES_BY_PROJECT_STATUS_SQL = """
SELECT p.pkey AS project_key, s.pname AS status, count(*) AS n
FROM jiraissue i LEFT JOIN project p ON p.id = i.project LEFT JOIN issuestatus s ON s.id = i.issuestatus
GROUP BY p.pkey, s.pname
"""


def issue_resolution_times(jiraissue: DataFrame, project: DataFrame, issuetype: DataFrame) -> DataFrame:
    """Resolved issues, mean and longest hours to resolution per project key and type name."""
    hours = hours_between("created", "resolutiondate")
    return (
        jiraissue.where(F.col("resolutiondate").isNotNull())
        .join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
        .join(_lookup(issuetype, "id", "pname", "_t_id", "_type"), F.col("issuetype") == F.col("_t_id"), "left")
        .groupBy(F.col("_pkey").alias("project_key"), F.col("_type").alias("issuetype"))
        .agg(F.count(F.lit(1)).alias("resolved"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))
    )


ISSUE_RESOLUTION_TIMES_SQL = """
SELECT p.pkey AS project_key, t.pname AS issuetype, count(*) AS resolved,
       avg(epoch_us(i.resolutiondate) - epoch_us(i.created)) / 3600000000.0 AS avg_hours,
       max(epoch_us(i.resolutiondate) - epoch_us(i.created)) / 3600000000.0 AS max_hours
FROM jiraissue i LEFT JOIN project p ON p.id = i.project LEFT JOIN issuetype t ON t.id = i.issuetype
WHERE i.resolutiondate IS NOT NULL GROUP BY p.pkey, t.pname
"""


def resolution_time_quantiles(jiraissue: DataFrame, project: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Resolved issues and estimated median and 90th-percentile hours per project key.

    ``percentile_approx`` merges per-partition sketches, so the project holding a
    third of all issues is never sorted in one task.
    """
    hours = hours_between("created", "resolutiondate")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        jiraissue.where(F.col("resolutiondate").isNotNull())
        .join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
        .groupBy(F.col("_pkey").alias("project_key"))
        .agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q"))
        .select("project_key", "resolved", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def issue_activity_by_month(jiraissue: DataFrame, project: DataFrame) -> DataFrame:
    """Issues created and resolved per UTC calendar month and project key."""
    created = jiraissue.select(
        F.trunc(utc_date("created"), "month").alias("month"), "project", F.lit(1).alias("c"), F.lit(0).alias("r")
    )
    resolved = jiraissue.where(F.col("resolutiondate").isNotNull()).select(
        F.trunc(utc_date("resolutiondate"), "month").alias("month"), "project", F.lit(0).alias("c"), F.lit(1).alias("r")
    )
    per_ids = created.unionByName(resolved).groupBy("month", "project").agg(
        F.sum("c").alias("_c"), F.sum("r").alias("_r")
    )
    return (
        per_ids.join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
        .groupBy("month", F.col("_pkey").alias("project_key"))
        .agg(F.sum("_c").cast("bigint").alias("created_n"), F.sum("_r").cast("bigint").alias("resolved_n"))
    )


ISSUE_ACTIVITY_BY_MONTH_SQL = """
SELECT month, project_key, sum(c)::BIGINT AS created_n, sum(r)::BIGINT AS resolved_n FROM (
  SELECT date_trunc('month', timezone('UTC', i.created))::DATE AS month, p.pkey AS project_key, 1 AS c, 0 AS r
  FROM jiraissue i LEFT JOIN project p ON p.id = i.project
  UNION ALL
  SELECT date_trunc('month', timezone('UTC', i.resolutiondate))::DATE, p.pkey, 0, 1
  FROM jiraissue i LEFT JOIN project p ON p.id = i.project WHERE i.resolutiondate IS NOT NULL
) GROUP BY month, project_key
"""


def attachment_storage_by_project(fileattachment: DataFrame, jiraissue: DataFrame, project: DataFrame) -> DataFrame:
    """Attachments, bytes and whole gibibytes per project key (NULL when issue or project is missing).

    Attachments are summed per issue before meeting the issues, so the join sees
    one row per issue with attachments.
    """
    per_issue = fileattachment.groupBy("issueid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("filesize").alias("_bytes")
    )
    issues = jiraissue.select(F.col("id").alias("_i_id"), "project")
    return (
        per_issue.join(issues, F.col("issueid") == F.col("_i_id"), "left")
        .join(_project_keys(project), F.col("project") == F.col("_p_id"), "left")
        .groupBy(F.col("_pkey").alias("project_key"))
        .agg(F.sum("_n").cast("bigint").alias("attachments"), F.sum("_bytes").cast("bigint").alias("total_bytes"))
        .withColumn("gib", bytes_to_gib("total_bytes"))
    )


ATTACHMENT_STORAGE_BY_PROJECT_SQL = """
SELECT p.pkey AS project_key, count(*) AS attachments, sum(f.filesize)::BIGINT AS total_bytes,
       CAST((sum(f.filesize) + 536870912) // 1073741824 AS BIGINT) AS gib
FROM fileattachment f LEFT JOIN jiraissue i ON i.id = f.issueid LEFT JOIN project p ON p.id = i.project
GROUP BY p.pkey
"""


_FEED_DAY_SQL = (
    "(SELECT strptime(CAST(max(batch_id) // 10 AS VARCHAR), '%Y%m%d') AT TIME ZONE 'UTC' FROM directory_entries)"
)

ASSIGNEE_WORKLOAD_SQL = f"""
SELECT i.assignee, count(*) AS open_issues,
       count(*) FILTER (WHERE i.duedate < {_FEED_DAY_SQL}) AS overdue,
       coalesce(any_value(m.is_deleted) = false, false) AS is_live, any_value(m.manager) AS manager
FROM jiraissue i LEFT JOIN account_mirror m ON m.username = i.assignee
WHERE i.resolution IS NULL AND i.assignee IS NOT NULL
GROUP BY i.assignee
"""

DORMANT_TRACKER_USERS_SQL = f"""
SELECT * FROM ({USER_LAST_LOGIN_SQL}) l
WHERE l.id IN (SELECT id FROM cwd_user WHERE active = 1)
  AND (l.last_login IS NULL OR l.last_login < {_FEED_DAY_SQL} - INTERVAL 90 DAY)
"""

DAILY_TRACKER_STATS_SQL = f"""
SELECT (SELECT strptime(CAST(max(batch_id) // 10 AS VARCHAR), '%Y%m%d')::DATE FROM directory_entries) AS date,
       max(value) FILTER (WHERE metric = 'attachments') AS attachments,
       max(value) FILTER (WHERE metric = 'attachments_gb') AS attachments_gb,
       max(value) FILTER (WHERE metric = 'issues') AS issues,
       max(value) FILTER (WHERE metric = 'issuetypes') AS issuetypes,
       max(value) FILTER (WHERE metric = 'projects') AS projects,
       max(value) FILTER (WHERE metric = 'statuses') AS statuses,
       max(value) FILTER (WHERE metric = 'users') AS users,
       max(value) FILTER (WHERE metric = 'users_active') AS users_active
FROM ({TRACKER_METRICS_SQL})
"""

ISSUE_DEPARTMENT_AT_CREATION_SQL = f"""
SELECT i.id AS issue_id, i.assignee, coalesce(
  (SELECT max(struct_pack(w := e.whenChanged, b := e.batch_id, d := e.department)).d
   FROM ({valid_entries_sql("batch_kind = 'delta'")}) e
   WHERE coalesce(e.sAMAccountName, e.entry_key) = i.assignee AND e.department IS NOT NULL
     AND strptime(substr(e.whenChanged, 1, 8), '%Y%m%d')::DATE <= i.created::DATE),
  (SELECT m.department FROM account_mirror m WHERE m.username = i.assignee)) AS department
FROM jiraissue i
"""
