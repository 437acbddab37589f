"""Workforce reports over the account mirror: headcounts, leavers, tenure.

Each report is one scan of the mirror and at most one aggregation, combined on
the map side, so a region, office or department that holds a third of all rows
costs no more than any other. Sorted reports sort their (small) aggregated
output only. ``as_of`` is always a parameter; report jobs default it to the day
of the mirror's last sync.

The ``*_SQL`` constants state each report's result in plain SQL over tables
named like the inputs; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import as_date, calendar_age, month_cutoff, office_prefix


def employees_by_region(mirror: DataFrame) -> DataFrame:
    """Rows per region (NULL a group of its own), largest first; every stored row counts."""
    return mirror.groupBy("region").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


EMPLOYEES_BY_REGION_SQL = """
SELECT region, count(*) AS n FROM account_mirror GROUP BY region ORDER BY n DESC
"""


def employees_per_office(mirror: DataFrame) -> DataFrame:
    """Rows per whole office value, labelled by its first four characters, largest first.

    Offices sharing a prefix stay separate groups, so labels can repeat.
    """
    return (
        mirror.where(F.col("office").isNotNull())
        .groupBy("office")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"))
        .select(office_prefix("office").alias("office_prefix"), "n")
    )


EMPLOYEES_PER_OFFICE_SQL = """
SELECT substr(office, 1, 4) AS office_prefix, count(*) AS n
FROM account_mirror WHERE office IS NOT NULL GROUP BY office ORDER BY n DESC
"""


def reports_by_vp(mirror: DataFrame) -> DataFrame:
    """Per VP value: the count of non-NULL VP values (0 for the NULL group),
    ordered by the group's row count."""
    return (
        mirror.groupBy("vp")
        .agg(F.count("vp").alias("n"), F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.desc("_rows"))
        .select("vp", "n")
    )


REPORTS_BY_VP_SQL = """
SELECT vp, count(vp) AS n FROM account_mirror GROUP BY vp ORDER BY count(*) DESC
"""


_AS_OF = "(SELECT max(changed) FROM account_mirror)"


def leavers(mirror: DataFrame, as_of: dt.date | str, months: int = 1) -> DataFrame:
    """Removed and disabled accounts whose last change is within ``months`` of ``as_of``.

    Tombstoned, inactive, with ``changed``, ``givenname`` and ``country`` set and
    ``changed`` strictly after the cutoff (``as_of`` less whole months).
    """
    return mirror.where(
        (F.col("is_deleted") == F.lit(True))
        & (F.col("is_active") == F.lit(False))
        & F.col("changed").isNotNull()
        & F.col("givenname").isNotNull()
        & F.col("country").isNotNull()
        & (F.col("changed") > month_cutoff(as_of, months))
    )


def terminated_last_month(mirror: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Leavers of the last month with their calendar age, sorted by country, city and name."""
    y, m, d = calendar_age(F.col("created"), as_date(as_of))
    return (
        leavers(mirror, as_of)
        .select(
            "username",
            "title",
            "country",
            "locale",
            "changed",
            "givenname",
            "department",
            "region",
            y.alias("age_years"),
            m.alias("age_months"),
            d.alias("age_days"),
        )
        .orderBy(
            F.asc_nulls_last("country"),
            F.asc_nulls_last("locale"),
            F.asc_nulls_last("givenname"),
            F.asc("username"),
        )
    )


TERMINATED_LAST_MONTH_SQL = f"""
WITH leavers AS (
  SELECT *, {_AS_OF} AS a FROM account_mirror
  WHERE is_deleted AND NOT is_active AND changed IS NOT NULL AND givenname IS NOT NULL
    AND country IS NOT NULL AND changed > CAST({_AS_OF} - INTERVAL 1 MONTH AS DATE)
), parts AS (
  SELECT *, 12 * (year(a) - year(created)) + month(a) - month(created) - b AS months,
         day(a) - day(created) + b * day(last_day(created)) AS days
  FROM (SELECT *, CASE WHEN day(a) < day(created) THEN 1 ELSE 0 END AS b FROM leavers)
)
SELECT username, title, country, locale, changed, givenname, department, region,
       CAST(months // 12 AS INTEGER) AS age_years, CAST(months % 12 AS INTEGER) AS age_months,
       CAST(days AS INTEGER) AS age_days
FROM parts
ORDER BY country NULLS LAST, locale NULLS LAST, givenname NULLS LAST, username
"""


def terminated_by_country(mirror: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Leavers of the last month per country, largest first."""
    return leavers(mirror, as_of).groupBy("country").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


TERMINATED_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n FROM account_mirror
WHERE is_deleted AND NOT is_active AND changed IS NOT NULL AND givenname IS NOT NULL
  AND country IS NOT NULL AND changed > CAST({_AS_OF} - INTERVAL 1 MONTH AS DATE)
GROUP BY country ORDER BY n DESC
"""


def former_accounts(mirror: DataFrame, usernames: DataFrame | None = None) -> DataFrame:
    """Last known details of removed accounts, optionally only those in ``usernames``."""
    out = mirror.where(F.col("is_deleted") == F.lit(True))
    if usernames is not None:
        out = out.join(usernames.select("username").distinct(), "username", "left_semi")
    return out.select(
        "username", "name", "title", "department", "manager", "mail", "office", "created", "changed", "deleted"
    )


FORMER_ACCOUNTS_SQL = """
SELECT username, name, title, department, manager, mail, office, created, changed, deleted
FROM account_mirror WHERE is_deleted
"""


def headcount_by(mirror: DataFrame, *dims: str) -> DataFrame:
    """Total, active and removed rows per combination of ``dims`` (NULLs form groups)."""
    dims = dims or ("department", "country")
    return mirror.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("is_active") == F.lit(True)) & (F.col("is_deleted") == F.lit(False))).alias("n_active"),
        F.count_if(F.col("is_deleted") == F.lit(True)).alias("n_deleted"),
    )


HEADCOUNT_BY_SQL = """
SELECT department, country, count(*) AS n,
       count(*) FILTER (WHERE is_active AND NOT is_deleted) AS n_active,
       count(*) FILTER (WHERE is_deleted) AS n_deleted
FROM account_mirror GROUP BY department, country
"""


def joiners_leavers(mirror: DataFrame, period: str = "month") -> DataFrame:
    """Accounts created and accounts removed per calendar period (first day of it)."""
    joined = mirror.where(F.col("created").isNotNull()).select(
        F.trunc("created", period).alias(period), F.lit(1).alias("j"), F.lit(0).alias("d")
    )
    departed = mirror.where((F.col("is_deleted") == F.lit(True)) & F.col("deleted").isNotNull()).select(
        F.trunc("deleted", period).alias(period), F.lit(0).alias("j"), F.lit(1).alias("d")
    )
    return (
        joined.unionByName(departed)
        .groupBy(period)
        .agg(F.sum("j").cast("bigint").alias("joined"), F.sum("d").cast("bigint").alias("departed"))
    )


JOINERS_LEAVERS_SQL = """
SELECT month, sum(j)::BIGINT AS joined, sum(d)::BIGINT AS departed FROM (
  SELECT date_trunc('month', created)::DATE AS month, 1 AS j, 0 AS d
  FROM account_mirror WHERE created IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', deleted)::DATE, 0, 1
  FROM account_mirror WHERE is_deleted AND deleted IS NOT NULL
) GROUP BY month
"""


def attrition_survival(mirror: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per department, the share of accounts still there after each length of service at which one left.

    This is the product-limit estimate: accounts that are still present on ``as_of`` count as at
    risk up to their tenure so far. Removed accounts without a date and negative tenures are left out.
    """
    left = F.coalesce("is_deleted", F.lit(False))
    tenure = F.datediff(F.when(left, F.col("deleted")).otherwise(as_date(as_of)), "created")
    per_day = (
        mirror.select("department", left.alias("left"), tenure.alias("tenure_days"))
        .where("tenure_days >= 0")
        .groupBy("department", "tenure_days")
        .agg(F.count("*").alias("n"), F.count_if("left").alias("departed"))
    )
    # One row per department and day of tenure, however many accounts there are.
    in_order = Window.partitionBy("department").orderBy("tenure_days")
    at_risk = F.sum("n").over(Window.partitionBy("department").orderBy(F.desc("tenure_days"))).alias("at_risk")
    steps = per_day.select("department", "tenure_days", at_risk, "departed").where("departed > 0")
    return steps.withColumn("survival", F.product(1 - F.col("departed") / F.col("at_risk")).over(in_order))


def monthly_headcount(mirror: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Accounts present at each month end from ``start``'s to ``end``'s month.

    Present at a month end: created on or before it and not tombstoned on or
    before it. Rows without ``created``, and tombstones without a date, count in
    no month. Built from +1/-1 events per month end, aggregated on the map side,
    then a running sum over the (short) list of month ends, so no account row is
    ever paired with a month.
    """
    spark = mirror.sparkSession
    first = F.last_day(as_date(start))
    last = F.last_day(as_date(end))
    months = spark.range(1).select(
        F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    counted = mirror.where(
        F.col("created").isNotNull()
        & ~(F.coalesce(F.col("is_deleted"), F.lit(False)) & F.col("deleted").isNull())
    )
    came = F.greatest(F.last_day("created"), first)
    gone = F.greatest(F.last_day("deleted"), came)
    events = counted.select(
        F.explode(
            F.array(
                F.struct(came.alias("month_end"), F.lit(1).alias("delta")),
                F.when(
                    F.col("is_deleted") == F.lit(True),
                    F.struct(gone.alias("month_end"), F.lit(-1).alias("delta")),
                ),
            )
        ).alias("e")
    ).where(F.col("e").isNotNull() & (F.col("e.month_end") <= last))
    per_month = events.groupBy(F.col("e.month_end").alias("month_end")).agg(F.sum("e.delta").alias("delta"))
    # The month list is bounded by the requested range, so one ordered window is fine.
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.join(per_month, "month_end", "left")
        .select(
            "month_end",
            F.coalesce(F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running), F.lit(0))
            .cast("bigint")
            .alias("headcount"),
        )
    )


def monthly_headcount_sql(start: str, end: str) -> str:
    """Check SQL for ``monthly_headcount`` between two month ends."""
    return f"""
WITH months AS (
  SELECT last_day(m)::DATE AS month_end
  FROM range(date_trunc('month', DATE '{start}'), date_trunc('month', DATE '{end}') + INTERVAL 1 DAY,
             INTERVAL 1 MONTH) t(m)
)
SELECT month_end, count(a.username)::BIGINT AS headcount
FROM months LEFT JOIN account_mirror a
  ON a.created IS NOT NULL AND a.created <= month_end
 AND NOT (a.is_deleted IS TRUE AND (a.deleted IS NULL OR a.deleted <= month_end))
GROUP BY month_end
"""


MONTHLY_HEADCOUNT_SQL = monthly_headcount_sql("2020-01-31", "2026-09-30").replace(
    "DATE '2026-09-30'", "(SELECT max(changed) FROM account_mirror)"
)


def account_tenure(mirror: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Calendar age since creation (years, months, days) and tenure in days."""
    y, m, d = calendar_age(F.col("created"), as_date(as_of))
    return mirror.where(F.col("created").isNotNull()).select(
        "username",
        y.alias("age_years"),
        m.alias("age_months"),
        d.alias("age_days"),
        F.datediff(as_date(as_of), F.col("created")).alias("tenure_days"),
    )


ACCOUNT_TENURE_SQL = f"""
WITH base AS (
  SELECT username, created, {_AS_OF} AS a FROM account_mirror WHERE created IS NOT NULL
), ordered AS (
  SELECT *, least(created, a) AS lo, greatest(created, a) AS hi, created > a AS neg FROM base
), parts AS (
  SELECT *, 12 * (year(hi) - year(lo)) + month(hi) - month(lo) - b AS months,
         day(hi) - day(lo) + b * day(last_day(lo)) AS days
  FROM (SELECT *, CASE WHEN day(hi) < day(lo) THEN 1 ELSE 0 END AS b FROM ordered)
)
SELECT username,
       CAST(CASE WHEN neg THEN -(months // 12) ELSE months // 12 END AS INTEGER) AS age_years,
       CAST(CASE WHEN neg THEN -(months % 12) ELSE months % 12 END AS INTEGER) AS age_months,
       CAST(CASE WHEN neg THEN -days ELSE days END AS INTEGER) AS age_days,
       CAST(a - created AS INTEGER) AS tenure_days
FROM parts
"""


def tenure_quantiles(mirror: DataFrame, as_of: dt.date | str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile tenure in days of live accounts per department.

    ``n`` is exact; the quantiles come from ``percentile_approx``, a mergeable
    sketch combined on the map side, so a department holding a third of all rows
    is never sorted in one task.
    """
    tenure = F.datediff(as_date(as_of), F.col("created"))
    q = F.percentile_approx(tenure, [0.5, 0.9], accuracy)
    return (
        mirror.where((F.col("is_deleted") == F.lit(False)) & F.col("created").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "department",
            "n",
            F.col("_q")[0].cast("double").alias("median_days"),
            F.col("_q")[1].cast("double").alias("p90_days"),
        )
    )


def leavers_by_manager(mirror: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per stored manager: reports, reports removed this year up to ``as_of``, and the share."""
    d = as_date(as_of)
    left = (F.col("is_deleted") == F.lit(True)) & F.col("deleted").between(F.trunc(d, "year"), d)
    return (
        mirror.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.count_if(left).alias("n_leavers"))
        .withColumn("share", F.col("n_leavers") / F.col("n_reports"))
    )


LEAVERS_BY_MANAGER_SQL = f"""
SELECT manager, count(*) AS n_reports,
       count(*) FILTER (WHERE is_deleted AND deleted BETWEEN date_trunc('year', {_AS_OF})::DATE AND {_AS_OF})
         AS n_leavers,
       n_leavers / n_reports AS share
FROM account_mirror WHERE manager IS NOT NULL GROUP BY manager
"""


def avatar_coverage_by_department(mirror: DataFrame) -> DataFrame:
    """Per department of live accounts: rows, flagged avatars, checked rows and the share."""
    return (
        mirror.where(F.col("is_deleted") == F.lit(False))
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("has_gravatar") == F.lit(True)).alias("with_avatar"),
            F.count("gravatar_check_date").alias("checked"),
        )
        .withColumn("share", F.col("with_avatar") / F.col("n"))
    )


AVATAR_COVERAGE_BY_DEPARTMENT_SQL = """
SELECT department, count(*) AS n, count(*) FILTER (WHERE has_gravatar) AS with_avatar,
       count(gravatar_check_date) AS checked, with_avatar / n AS share
FROM account_mirror WHERE is_deleted = false GROUP BY department
"""


def status_mismatch(mirror: DataFrame) -> DataFrame:
    """Rows whose removal state, enabled flag and mask disagree, one row per issue."""
    mask_enabled = F.col("useraccountcontrol").bitwiseAND(F.lit(2)) == 0
    checks = [
        ("removed_but_enabled", (F.col("is_deleted") == F.lit(True)) & (F.col("is_active") == F.lit(True))),
        ("disabled_not_removed", (F.col("is_deleted") == F.lit(False)) & (F.col("is_active") == F.lit(False))),
        (
            "flag_disagrees_with_mask",
            F.col("useraccountcontrol").isNotNull() & ~F.col("is_active").eqNullSafe(mask_enabled),
        ),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        mirror.select("username", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


STATUS_MISMATCH_SQL = """
SELECT username, 'removed_but_enabled' AS issue FROM account_mirror WHERE is_deleted AND is_active
UNION ALL
SELECT username, 'disabled_not_removed' FROM account_mirror WHERE is_deleted = false AND is_active = false
UNION ALL
SELECT username, 'flag_disagrees_with_mask' FROM account_mirror
WHERE useraccountcontrol IS NOT NULL AND is_active IS DISTINCT FROM ((useraccountcontrol & 2) = 0)
"""


def orphaned_reports(mirror: DataFrame) -> DataFrame:
    """Live rows whose manager DN matches no live row's distinguished name."""
    live = mirror.where(F.col("is_deleted") == F.lit(False))
    dns = live.where(F.col("distinguishedname").isNotNull()).select(
        F.col("distinguishedname").alias("_dn")
    ).distinct()
    return (
        live.where(F.col("managerdn").isNotNull())
        .join(dns, F.col("managerdn") == F.col("_dn"), "left_anti")
        .select("username", "managerdn", "manager")
    )


ORPHANED_REPORTS_SQL = """
SELECT username, managerdn, manager FROM account_mirror a
WHERE is_deleted = false AND managerdn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_mirror b
                  WHERE b.is_deleted = false AND b.distinguishedname = a.managerdn)
"""


def duplicate_distinguished_names(mirror: DataFrame) -> DataFrame:
    """Distinguished names held by two or more live rows, with their sorted usernames."""
    return (
        mirror.where((F.col("is_deleted") == F.lit(False)) & F.col("distinguishedname").isNotNull())
        .groupBy("distinguishedname")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("username")).alias("usernames"))
        .where(F.col("n") >= 2)
    )


DUPLICATE_DISTINGUISHED_NAMES_SQL = """
SELECT distinguishedname, count(*) AS n, list(username ORDER BY username) AS usernames
FROM account_mirror WHERE is_deleted = false AND distinguishedname IS NOT NULL
GROUP BY distinguishedname HAVING count(*) >= 2
"""

ATTRITION_SURVIVAL_SQL = """
WITH spans AS (
  SELECT department, coalesce(is_deleted, false) AS gone,
         date_diff('day', created, CASE WHEN is_deleted THEN deleted ELSE (SELECT max(changed) FROM account_mirror) END) AS t
  FROM account_mirror),
leaving AS (SELECT department, t, count(*) AS departed FROM spans WHERE gone AND t >= 0 GROUP BY ALL),
risk AS (
  SELECT l.department, l.t, l.departed,
         (SELECT count(*) FROM spans s WHERE s.t >= l.t AND s.department IS NOT DISTINCT FROM l.department) AS at_risk
  FROM leaving l)
SELECT department, CAST(t AS INTEGER) AS tenure_days, at_risk, departed,
       (SELECT product(1 - q.departed / q.at_risk) FROM risk q
         WHERE q.t <= r.t AND q.department IS NOT DISTINCT FROM r.department) AS survival
FROM risk r
"""
