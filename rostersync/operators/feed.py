"""Analytics over the change feed itself: lateness, repeats, noise, history.

The feed is skewed by design: one service account can hold a large share of
all rows. Aggregations here are map-side combined, and the two per-account
sequences (version history, attribute log) are split by day of change before
their windows run, so a hot account is spread over as many tasks as it has
change days instead of sitting in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import account_key, directory_date, directory_timestamp, is_enabled, parse_mask
from rostersync.operators.entries import batch_date, delta_entries, reject_reason, valid_entries
from rostersync.schema import ENTRY_SCHEMA


def neighbour_in_sequence(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    values: list[str],
    direction: str = "prev",
    prefix: str = "_nb_",
) -> DataFrame:
    """Attach the previous (or next) row's ``values`` within each key, in ``order``.

    ``bucket`` must be a column that never decreases along ``order`` within a key
    (a day of change, for instance). Windows run per (key, bucket), and the rows
    at bucket edges take their neighbour from a per-bucket summary ordered by a
    second, much smaller window. Adds ``<prefix>has`` and ``<prefix><value>``.
    """
    asc = direction == "prev"
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    shift = F.lag if asc else F.lead
    out = df.withColumn("_edge", F.row_number().over(w) if asc else F.row_number().over(
        Window.partitionBy(*keys, bucket).orderBy(*[F.col(o).desc_nulls_last() for o in order])
    ))
    for v in values:
        out = out.withColumn(f"{prefix}{v}", shift(F.col(v)).over(w))
    row = F.struct(*[F.col(o) for o in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    edge_agg = F.max(row) if asc else F.min(row)
    summary = df.groupBy(*keys, bucket).agg(edge_agg.alias("_edge_row"))
    wb = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_first())
    summary = summary.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.col(bucket).alias("_s_bucket"),
        (F.lag if asc else F.lead)(F.col("_edge_row")).over(wb).alias("_other"),
    )
    cond = F.col(bucket).eqNullSafe(F.col("_s_bucket"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    out = out.join(summary, cond, "left")
    at_edge = F.col("_edge") == 1
    out = out.withColumn(f"{prefix}has", F.when(at_edge, F.col("_other").isNotNull()).otherwise(F.lit(True)))
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.when(at_edge, F.col("_other").getField(f"_v_{v}")).otherwise(F.col(f"{prefix}{v}"))
        )
    return out.drop("_edge", "_other", "_s_bucket", *[f"_s_{k}" for k in keys])


def _change_bucket() -> Column:
    """Bucket of an entry along the (whenChanged text, batch_id) order: its change
    day, or, for entries without whenChanged (which sort first), their batch."""
    wc = F.col("whenChanged")
    return F.struct(
        wc.isNotNull().alias("dated"),
        F.substring(wc, 1, 8).alias("day"),
        F.when(wc.isNull(), F.col("batch_id")).alias("batch"),
    )


def _valid_delta(entries: DataFrame) -> DataFrame:
    return valid_entries(delta_entries(entries))


def late_entries(entries: DataFrame) -> DataFrame:
    """Delta entries delivered in a batch dated after their change day, and by how much."""
    changed = directory_date("whenChanged")
    return (
        delta_entries(entries)
        .select("entry_key", "batch_id", changed.alias("changed_on"))
        .where(F.col("changed_on").isNotNull())
        .withColumn("days_late", F.datediff(batch_date("batch_id"), F.col("changed_on")))
        .where(F.col("days_late") >= 1)
        .distinct()
    )


LATE_ENTRIES_SQL = """
WITH d AS (
  SELECT DISTINCT entry_key, batch_id, try_strptime(substr(whenChanged, 1, 8), '%Y%m%d')::DATE AS changed_on
  FROM directory_entries
  WHERE batch_kind = 'delta' AND regexp_matches(whenChanged, '^[0-9]{8}')
)
SELECT entry_key, batch_id, changed_on,
       CAST(strptime(CAST(batch_id // 10 AS VARCHAR), '%Y%m%d')::DATE - changed_on AS INTEGER) AS days_late
FROM d
WHERE changed_on IS NOT NULL AND strptime(CAST(batch_id // 10 AS VARCHAR), '%Y%m%d')::DATE > changed_on
"""


def redelivered_entries(entries: DataFrame) -> DataFrame:
    """Groups of delta rows equal in every column (NULL equal to NULL) seen twice or more."""
    cols = [f.name for f in ENTRY_SCHEMA.fields]
    return (
        delta_entries(entries)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("entry_key", "batch_id", "whenChanged", "copies")
    )


REDELIVERED_ENTRIES_SQL = """
SELECT entry_key, batch_id, whenChanged, count(*) AS copies
FROM directory_entries WHERE batch_kind = 'delta'
GROUP BY ALL HAVING count(*) >= 2
""".replace(
    "GROUP BY ALL",
    "GROUP BY " + ", ".join(f.name for f in ENTRY_SCHEMA.fields),
)


def superseded_entries(entries: DataFrame) -> DataFrame:
    """Valid delta entries older than a change of the same account delivered in an earlier batch.

    Entries are first reduced to the newest change day per (account, batch), so the
    window that looks back over earlier batches sees one row per batch.
    """
    rows = _valid_delta(entries).select(
        account_key().alias("username"), "batch_id", directory_date("whenChanged").alias("changed_on")
    )
    per_batch = rows.groupBy("username", "batch_id").agg(F.max("changed_on").alias("_newest"))
    before = Window.partitionBy("username").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_batch.select("username", "batch_id", F.max("_newest").over(before).alias("newest_before"))
    return (
        rows.join(bounds, ["username", "batch_id"])
        .where(F.col("changed_on") < F.col("newest_before"))
        .select("username", "batch_id", "changed_on", "newest_before")
        .distinct()
    )


def most_changed_accounts(entries: DataFrame, top: int = 10) -> DataFrame:
    """The accounts with the most valid delta entries; every key tied at the cut is kept.

    ``rank`` is 1 + the number of keys with more entries. The cut value comes from
    a top-``top`` selection (per-partition top-k, then a merge of ``top`` rows per
    partition); the ranks come from at most ``top`` counts, a table bounded by
    ``top`` that is broadcast to the qualifying keys.
    """
    counts = _valid_delta(entries).groupBy(account_key().alias("username")).agg(
        F.count(F.lit(1)).alias("entries")
    )
    best = [r["entries"] for r in counts.orderBy(F.desc("entries")).limit(top).collect()]
    if not best:
        return counts.sparkSession.createDataFrame([], "username string, entries bigint, rank int")
    cut = best[-1]
    ranks = sorted({v for v in best})
    rank_rows = [(v, 1 + sum(1 for b in best if b > v)) for v in ranks]
    rank_table = counts.sparkSession.createDataFrame(rank_rows, "entries bigint, rank int")
    return counts.where(F.col("entries") >= F.lit(cut)).join(F.broadcast(rank_table), "entries").select(
        "username", "entries", "rank"
    )


_VALID_DELTA_SQL = """
valid AS (
  SELECT *, coalesce(sAMAccountName, entry_key) AS username FROM directory_entries
  WHERE batch_kind = 'delta'
    AND NOT regexp_matches(coalesce(sAMAccountName, entry_key), '^\\s*$')
    AND regexp_matches(coalesce(userAccountControl, ''), '^[+-]?[0-9]+$')
    AND TRY_CAST(userAccountControl AS BIGINT) IS NOT NULL
    AND (whenCreated IS NULL OR (regexp_matches(whenCreated, '^[0-9]{8}')
         AND try_strptime(substr(whenCreated, 1, 8), '%Y%m%d') IS NOT NULL))
    AND (whenChanged IS NULL OR (regexp_matches(whenChanged, '^[0-9]{8}')
         AND try_strptime(substr(whenChanged, 1, 8), '%Y%m%d') IS NOT NULL))
)"""

MOST_CHANGED_ACCOUNTS_SQL = f"""
WITH {_VALID_DELTA_SQL}, counts AS (SELECT username, count(*) AS entries FROM valid GROUP BY username)
SELECT * FROM (
  SELECT username, entries, CAST(rank() OVER (ORDER BY entries DESC) AS INTEGER) AS rank FROM counts
) WHERE rank <= 10
"""

SUPERSEDED_ENTRIES_SQL = f"""
WITH {_VALID_DELTA_SQL}, rows AS (
  SELECT username, batch_id, try_strptime(substr(whenChanged, 1, 8), '%Y%m%d')::DATE AS changed_on FROM valid
)
SELECT DISTINCT r.username, r.batch_id, r.changed_on, b.newest_before
FROM rows r JOIN LATERAL (
  SELECT max(p.changed_on) AS newest_before FROM rows p
  WHERE p.username = r.username AND p.batch_id < r.batch_id
) b ON true
WHERE r.changed_on < b.newest_before
"""


def approx_daily_changers(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per delta batch (HyperLogLog++, relative error ``rsd``).

    Only valid entries' keys are counted, but every delta batch gets a row (0 when
    all its rows were rejected). The sketch is merged across partitions, so
    repeats of a hot key cost nothing.
    """
    key = F.when(reject_reason().isNull(), account_key())
    return delta_entries(entries).groupBy("batch_id").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_accounts")
    )


def daily_change_counts(entries: DataFrame) -> DataFrame:
    """Per batch: rows, distinct accounts among valid rows, and rejected rows.

    Counted per (batch, account) first and per batch second, so the distinct
    count is exact and no batch's keys are gathered in one place.
    """
    per_key = entries.groupBy("batch_id", "batch_kind", account_key().alias("username")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reject_reason().isNull()).alias("valid"),
    )
    return per_key.groupBy("batch_id", "batch_kind").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_if(F.col("valid") > 0).alias("accounts"),
        F.sum(F.col("rows") - F.col("valid")).cast("bigint").alias("rejected"),
    )


def disabled_in_feed(entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """Accounts the feed disabled while stored as enabled (or not stored at all)."""
    disabled = (
        _valid_delta(entries)
        .where(~is_enabled(parse_mask("userAccountControl")))
        .groupBy(account_key().alias("username"))
        .agg(F.min(directory_date("whenChanged")).alias("first_disabled"))
    )
    stored = mirror.select("username", F.col("is_active").alias("_stored_active"), F.lit(True).alias("_stored"))
    return (
        disabled.join(stored, "username", "left")
        .where(F.col("_stored").isNull() | (F.col("_stored_active") == F.lit(True)))
        .select("username", "first_disabled")
    )


DISABLED_IN_FEED_SQL = f"""
WITH {_VALID_DELTA_SQL}, d AS (
  SELECT username, min(try_strptime(substr(whenChanged, 1, 8), '%Y%m%d')::DATE) AS first_disabled
  FROM valid WHERE (CAST(userAccountControl AS BIGINT) & 2) <> 0 GROUP BY username
)
SELECT d.username, d.first_disabled FROM d LEFT JOIN account_mirror m USING (username)
WHERE m.username IS NULL OR m.is_active
"""


def _full_batch(entries: DataFrame, batch_id: int | None) -> DataFrame:
    return entries.where(F.col("batch_id") == F.lit(batch_id))


def full_export_diff(entries: DataFrame, first_full: int | None, last_full: int | None) -> DataFrame:
    """Keys only in the last full export ('added') or only in the first ('removed')."""
    first = _full_batch(entries, first_full).select(account_key().alias("username")).distinct()
    last = _full_batch(entries, last_full).select(account_key().alias("username")).distinct()
    return (
        first.withColumn("_f", F.lit(True))
        .join(last.withColumn("_l", F.lit(True)), "username", "full_outer")
        .where(F.col("_f").isNull() | F.col("_l").isNull())
        .select("username", F.when(F.col("_f").isNull(), "added").otherwise("removed").alias("change"))
    )


FULL_EXPORT_DIFF_SQL = """
WITH b AS (
  SELECT min(batch_id) AS f, max(batch_id) AS l FROM directory_entries WHERE batch_kind = 'full'
), first AS (
  SELECT DISTINCT coalesce(sAMAccountName, entry_key) AS username FROM directory_entries, b WHERE batch_id = b.f
), last AS (
  SELECT DISTINCT coalesce(sAMAccountName, entry_key) AS username FROM directory_entries, b WHERE batch_id = b.l
)
SELECT username, 'added' AS change FROM last WHERE username NOT IN (SELECT username FROM first)
UNION ALL
SELECT username, 'removed' FROM first WHERE username NOT IN (SELECT username FROM last)
"""


def listing_reconciliation(listing: DataFrame, mirror: DataFrame) -> DataFrame:
    """Compare a full listing with the mirror: 'new', 'missing' and 'returned' accounts."""
    listed = listing.select("username").distinct().withColumn("_listed", F.lit(True))
    stored = mirror.select("username", F.col("is_deleted").alias("_deleted"), F.lit(True).alias("_stored"))
    j = listed.join(stored, "username", "full_outer")
    category = (
        F.when(F.col("_listed").isNotNull() & F.col("_stored").isNull(), F.lit("new"))
        .when(
            F.col("_stored").isNotNull()
            & F.col("_listed").isNull()
            & ~F.coalesce(F.col("_deleted"), F.lit(False)),
            F.lit("missing"),
        )
        .when(F.col("_listed").isNotNull() & (F.col("_deleted") == F.lit(True)), F.lit("returned"))
    )
    return j.select("username", category.alias("category")).where(F.col("category").isNotNull())


LISTING_RECONCILIATION_SQL = """
WITH listing AS (
  SELECT DISTINCT coalesce(sAMAccountName, entry_key) AS username FROM directory_entries
  WHERE batch_id = (SELECT max(batch_id) FROM directory_entries WHERE batch_kind = 'full')
)
SELECT username, 'new' AS category FROM listing WHERE username NOT IN (SELECT username FROM account_mirror)
UNION ALL
SELECT username, 'missing' FROM account_mirror
WHERE coalesce(is_deleted, false) = false AND username NOT IN (SELECT username FROM listing)
UNION ALL
SELECT username, 'returned' FROM account_mirror WHERE is_deleted AND username IN (SELECT username FROM listing)
"""


def department_transfers(entries: DataFrame, batch_id: int | None, mirror: DataFrame) -> DataFrame:
    """Accounts whose department in a full export differs from the stored one.

    Of several rows per key, the one with the greatest whenChanged text counts
    (ties: the department sorting last).
    """
    exported = (
        valid_entries(_full_batch(entries, batch_id))
        .groupBy(account_key().alias("username"))
        .agg(F.max(F.struct("whenChanged", "department")).getField("department").alias("new_department"))
    )
    return (
        exported.join(mirror.select("username", F.col("department").alias("old_department")), "username")
        .where(
            F.col("old_department").isNotNull()
            & F.col("new_department").isNotNull()
            & (F.col("old_department") != F.col("new_department"))
        )
        .select("username", "old_department", "new_department")
    )


_HISTORY_VALUES = ["title", "department", "managerdn", "office", "useraccountcontrol"]


def _mapped_delta(entries: DataFrame, extra: list[Column]) -> DataFrame:
    return _valid_delta(entries).select(
        account_key().alias("username"),
        "whenChanged",
        "batch_id",
        F.col("title"),
        F.col("department"),
        F.col("manager").alias("managerdn"),
        F.col("extensionAttribute3").alias("office"),
        parse_mask("userAccountControl").alias("useraccountcontrol"),
        *extra,
    )


def account_version_history(entries: DataFrame) -> DataFrame:
    """A slowly changing history per account: one row per version and its validity.

    A version starts at an account's first entry and at every entry whose title,
    department, manager DN, office or mask differ (NULL-safely) from the entry
    before it; exact repeats count once. ``valid_to`` is the next version's start.
    """
    rows = _mapped_delta(entries, []).distinct().withColumn("_day", _change_bucket())
    order = ["whenChanged", "batch_id", *_HISTORY_VALUES]
    with_prev = neighbour_in_sequence(rows, ["username"], "_day", order, _HISTORY_VALUES, "prev", "_p_")
    same = F.lit(True)
    for v in _HISTORY_VALUES:
        same = same & F.col(v).eqNullSafe(F.col(f"_p_{v}"))
    versions = with_prev.where(~F.col("_p_has") | ~same).select(
        "username", "_day", *order, directory_timestamp("whenChanged").alias("valid_from")
    )
    with_next = neighbour_in_sequence(versions, ["username"], "_day", order, ["valid_from"], "next", "_n_")
    return with_next.select(
        "username",
        "valid_from",
        F.col("_n_valid_from").alias("valid_to"),
        *_HISTORY_VALUES,
    )


_LOG_ATTRIBUTES = ["title", "department", "managerdn", "office", "mail", "useraccountcontrol"]


def _real_changes(changes: list[Column]) -> Column:
    """The array of those ``(at, attribute, old, new)`` whose new value is known and isn't the old one."""
    return F.filter(F.array(*changes), lambda c: c["new"].isNotNull() & ~c["new"].eqNullSafe(c["old"]))


def _change(at: Column, attribute: str, old: Column, new: Column) -> Column:
    return F.struct(at.alias("at"), F.lit(attribute).alias("attribute"), old.alias("old"), new.alias("new"))


def attribute_change_log(entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """Each attribute change the feed applies: when, which attribute, old and new value.

    Per account and attribute the running value starts at the stored one; an
    entry's non-NULL value that differs from it is logged and becomes the
    running value. Entries are ordered by whenChanged text, batch and values;
    an exact repeat changes nothing.

    A first window finds the changes within a day of an account. The last entry of the day also
    carries the day's first and last values, which a second window compares from day to day,
    starting with the stored ones. All attributes travel in one row, twice in all.
    """
    rows = (
        _mapped_delta(entries, [F.col("mail")])
        .withColumn("useraccountcontrol", F.col("useraccountcontrol").cast("string"))
        .withColumn("_day", _change_bucket())
    )
    order = [F.col(c).asc_nulls_first() for c in ["whenChanged", "batch_id", *_LOG_ATTRIBUTES]]
    in_day = Window.partitionBy("username", "_day").orderBy(*order)
    before, so_far = (in_day.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    known = lambda a: F.when(F.col(a).isNotNull(), F.struct(F.col("whenChanged").alias("at"), F.col(a).alias("value")))
    seq = rows.select(
        "username",
        "_day",
        "whenChanged",
        F.lead(F.lit(True)).over(in_day).isNull().alias("_ends_day"),
        *_LOG_ATTRIBUTES,
        *[F.last(a, ignorenulls=True).over(before).alias(f"_p_{a}") for a in _LOG_ATTRIBUTES],
        *[F.first(known(a), ignorenulls=True).over(so_far).alias(f"_first_{a}") for a in _LOG_ATTRIBUTES],
    )
    # Without a value before it in the day, an entry is left to the comparison of days.
    within = [
        _change(F.col("whenChanged"), a, F.col(f"_p_{a}"), F.when(F.col(f"_p_{a}").isNotNull(), F.col(a)))
        for a in _LOG_ATTRIBUTES
    ]
    ends = F.col("_ends_day")
    days = seq.select(
        "username",
        "_day",
        "_ends_day",
        _real_changes(within).alias("_within"),
        *[F.when(ends, F.col(f"_first_{a}")).alias(f"_first_{a}") for a in _LOG_ATTRIBUTES],
        *[F.when(ends, F.coalesce(a, f"_p_{a}")).alias(f"_last_{a}") for a in _LOG_ATTRIBUTES],
    ).where(ends | (F.size("_within") > 0))
    stored = mirror.select(
        "username", F.lit(True).alias("_ends_day"), *[F.col(a).cast("string").alias(f"_last_{a}") for a in _LOG_ATTRIBUTES]
    )
    # Entries that don't end a day only pass through, so they stay apart from their account's days.
    by_day = Window.partitionBy("username", F.when(~ends, F.col("_day"))).orderBy(F.col("_day").asc_nulls_first())
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    compared = days.unionByName(stored, allowMissingColumns=True).select(
        "username",
        "_within",
        *[F.col(f"_first_{a}") for a in _LOG_ATTRIBUTES],
        *[F.last(f"_last_{a}", ignorenulls=True).over(earlier).alias(f"_old_{a}") for a in _LOG_ATTRIBUTES],
    )
    between = _real_changes(
        [_change(F.col(f"_first_{a}.at"), a, F.col(f"_old_{a}"), F.col(f"_first_{a}.value")) for a in _LOG_ATTRIBUTES]
    )
    changes = compared.where(F.col("_within").isNotNull()).select(
        "username", F.explode(F.concat("_within", between)).alias("_c")
    )
    return changes.select(
        "username",
        directory_timestamp("_c.at").alias("changed_at"),
        "_c.attribute",
        F.col("_c.old").alias("old_value"),
        F.col("_c.new").alias("new_value"),
    )


DAILY_CHANGE_COUNTS_SQL = """
WITH r AS (
  SELECT batch_id, batch_kind, coalesce(sAMAccountName, entry_key) AS username, (
    NOT regexp_matches(coalesce(sAMAccountName, entry_key), '^\\s*$')
    AND regexp_matches(coalesce(userAccountControl, ''), '^[+-]?[0-9]+$')
    AND TRY_CAST(userAccountControl AS BIGINT) IS NOT NULL
    AND (whenCreated IS NULL OR (regexp_matches(whenCreated, '^[0-9]{8}')
         AND try_strptime(substr(whenCreated, 1, 8), '%Y%m%d') IS NOT NULL))
    AND (whenChanged IS NULL OR (regexp_matches(whenChanged, '^[0-9]{8}')
         AND try_strptime(substr(whenChanged, 1, 8), '%Y%m%d') IS NOT NULL))) AS ok
  FROM directory_entries
)
SELECT batch_id, batch_kind, count(*) AS rows, count(DISTINCT username) FILTER (WHERE ok) AS accounts,
       count(*) FILTER (WHERE NOT ok) AS rejected
FROM r GROUP BY batch_id, batch_kind
"""

DEPARTMENT_TRANSFERS_SQL = """
WITH b AS (SELECT max(batch_id) AS id FROM directory_entries WHERE batch_kind = 'full'),
v AS (
  SELECT coalesce(sAMAccountName, entry_key) AS username, whenChanged, department
  FROM directory_entries, b WHERE batch_id = b.id
    AND NOT regexp_matches(coalesce(sAMAccountName, entry_key), '^\\s*$')
    AND regexp_matches(coalesce(userAccountControl, ''), '^[+-]?[0-9]+$')
    AND TRY_CAST(userAccountControl AS BIGINT) IS NOT NULL
    AND (whenCreated IS NULL OR (regexp_matches(whenCreated, '^[0-9]{8}')
         AND try_strptime(substr(whenCreated, 1, 8), '%Y%m%d') IS NOT NULL))
    AND (whenChanged IS NULL OR (regexp_matches(whenChanged, '^[0-9]{8}')
         AND try_strptime(substr(whenChanged, 1, 8), '%Y%m%d') IS NOT NULL))
), e AS (
  SELECT username, department AS new_department FROM (
    SELECT *, row_number() OVER (PARTITION BY username
      ORDER BY whenChanged DESC NULLS LAST, department DESC NULLS LAST) AS rn FROM v) WHERE rn = 1
)
SELECT e.username, m.department AS old_department, e.new_department
FROM e JOIN account_mirror m USING (username)
WHERE m.department IS NOT NULL AND e.new_department IS NOT NULL AND m.department <> e.new_department
"""


_TS14_SQL = "try_strptime(substr(whenChanged, 1, 14), '%Y%m%d%H%M%S')"

ACCOUNT_VERSION_HISTORY_SQL = f"""
WITH {_VALID_DELTA_SQL}, rows AS (
  SELECT DISTINCT username, whenChanged, batch_id, title, department, manager AS managerdn,
         extensionAttribute3 AS office, CAST(userAccountControl AS BIGINT) AS useraccountcontrol
  FROM valid
), seq AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag({{'t': title, 'd': department, 'm': managerdn, 'o': office, 'u': useraccountcontrol}}) OVER w AS prev
  FROM rows
  WINDOW w AS (PARTITION BY username ORDER BY whenChanged ASC NULLS FIRST, batch_id,
               title ASC NULLS FIRST, department ASC NULLS FIRST, managerdn ASC NULLS FIRST,
               office ASC NULLS FIRST, useraccountcontrol ASC NULLS FIRST)
), versions AS (
  SELECT * FROM seq
  WHERE rn = 1 OR {{'t': title, 'd': department, 'm': managerdn, 'o': office, 'u': useraccountcontrol}}
                  IS DISTINCT FROM prev
)
SELECT username, {_TS14_SQL} AS valid_from,
  lead({_TS14_SQL}) OVER (PARTITION BY username ORDER BY whenChanged ASC NULLS FIRST, batch_id,
       title ASC NULLS FIRST, department ASC NULLS FIRST, managerdn ASC NULLS FIRST,
       office ASC NULLS FIRST, useraccountcontrol ASC NULLS FIRST) AS valid_to,
  title, department, managerdn, office, useraccountcontrol
FROM versions
"""

_LOG_ROWS_SQL = """
  SELECT DISTINCT username, whenChanged, batch_id, title, department, manager AS managerdn,
         extensionAttribute3 AS office, mail, CAST(CAST(userAccountControl AS BIGINT) AS VARCHAR) AS useraccountcontrol
  FROM valid
"""

ATTRIBUTE_CHANGE_LOG_SQL = f"""
WITH {_VALID_DELTA_SQL}, rows AS ({_LOG_ROWS_SQL}), long AS (
  {" UNION ALL ".join(
      f"SELECT *, '{a}' AS attribute, {a} AS value FROM rows"
      for a in ["title", "department", "managerdn", "office", "mail", "useraccountcontrol"])}
), stored AS (
  {" UNION ALL ".join(
      f"SELECT username, '{a}' AS attribute, CAST({a} AS VARCHAR) AS stored FROM account_mirror"
      for a in ["title", "department", "managerdn", "office", "mail", "useraccountcontrol"])}
), seq AS (
  SELECT l.*, row_number() OVER w AS rn, lag(l.value) OVER w AS prev
  FROM long l WHERE l.value IS NOT NULL
  WINDOW w AS (PARTITION BY l.username, l.attribute ORDER BY l.whenChanged ASC NULLS FIRST, l.batch_id,
               l.title ASC NULLS FIRST, l.department ASC NULLS FIRST, l.managerdn ASC NULLS FIRST,
               l.office ASC NULLS FIRST, l.mail ASC NULLS FIRST, l.useraccountcontrol ASC NULLS FIRST)
)
SELECT s.username, {_TS14_SQL.replace('whenChanged', 's.whenChanged')} AS changed_at, s.attribute,
       CASE WHEN s.rn = 1 THEN st.stored ELSE s.prev END AS old_value, s.value AS new_value
FROM seq s LEFT JOIN stored st ON st.username = s.username AND st.attribute = s.attribute
WHERE s.value IS DISTINCT FROM (CASE WHEN s.rn = 1 THEN st.stored ELSE s.prev END)
"""
