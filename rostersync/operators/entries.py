"""Operators on raw directory entries: validate, map, fold and select.

An export may carry the same account several times in one batch (one service
account can hold a large share of all rows), so every per-account step here is
an aggregation Spark combines on the map side before the shuffle: a hot account
reaches the reducer as one partial row per input partition, never as a long list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import account_key, directory_date, is_enabled, parse_mask
from rostersync.operators.sizing import bounded_broadcast
from rostersync.schema import ATTRIBUTE_COLUMNS, MAPPED_COLUMNS, TIME_COLUMNS

FULL = "full"
DELTA = "delta"

# Reasons an entry is refused, in the order they are tested.
REJECT_REASONS = ["empty_key", "bad_account_control", "bad_date"]


def _bad_date(c: Column) -> Column:
    return c.isNotNull() & directory_date(c).isNull()


def reject_reason(entries_key: Column | None = None) -> Column:
    """Why an entry cannot be applied, or NULL when it can.

    The first that applies: an empty or blank account key; an absent or
    non-numeric account-control mask; a present time attribute whose first eight
    characters are not a calendar date.
    """
    key = entries_key if entries_key is not None else account_key()
    return (
        F.when(F.regexp_like(key, F.lit(r"^\s*$")), F.lit("empty_key"))
        .when(parse_mask("userAccountControl").isNull(), F.lit("bad_account_control"))
        .when(_bad_date(F.col("whenCreated")) | _bad_date(F.col("whenChanged")), F.lit("bad_date"))
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    """Entries that can be applied; together with ``rejected_entries`` they partition the input."""
    return entries.where(reject_reason().isNull())


def rejected_entries(entries: DataFrame) -> DataFrame:
    """One row per refused entry: entry_key, batch_id, whenChanged as given, reason."""
    reason = reject_reason()
    return entries.where(reason.isNotNull()).select(
        "entry_key", "batch_id", "whenChanged", reason.alias("reason")
    )


def map_entries(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map valid entries to account columns.

    Renames the attributes to mirror columns (values copied exactly), parses the
    two generalized times to dates and the mask to a number, and derives
    ``is_active``. ``username`` is sAMAccountName, else the export key. Columns in
    ``keep`` (such as ``whenChanged`` for ordering) are carried along unchanged.
    """
    keep = keep or []
    mask = parse_mask("userAccountControl")
    cols = [account_key().alias("username"), F.col("batch_id")]
    for target in MAPPED_COLUMNS:
        if target in TIME_COLUMNS.values():
            src = next(a for a, t in TIME_COLUMNS.items() if t == target)
            cols.append(directory_date(src).alias(target))
        elif target == "useraccountcontrol":
            cols.append(mask.alias(target))
        else:
            src = next(a for a, t in ATTRIBUTE_COLUMNS.items() if t == target)
            cols.append(F.col(src).alias(target))
    cols.append(is_enabled(mask).alias("is_active"))
    cols += [F.col(k).alias(f"_{k}") for k in keep]
    return valid.select(*cols)


def entries_to_accounts(entries: DataFrame) -> DataFrame:
    """Account rows of the valid entries, one per entry, repeats kept."""
    return map_entries(valid_entries(entries))


def fold_accounts(mapped: DataFrame, per_batch: bool = False) -> DataFrame:
    """Fold the mapped entries of each username (of each batch, with ``per_batch``) into one row.

    ``mapped`` must carry ``_whenChanged`` (see ``map_entries(keep=...)``). Each
    column takes its non-NULL value from the entry with the greatest whenChanged
    text (ties: greater batch_id, then the value sorting last); ``is_active``
    follows the folded mask and ``entries`` counts the rows, repeats included.
    """
    order = [F.col("_whenChanged"), F.col("batch_id")]
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).getField("v").alias(c)
        for c in MAPPED_COLUMNS
    ]
    aggs.append(F.count(F.lit(1)).alias("entries"))
    keys = ["username", "batch_id"] if per_batch else ["username"]
    folded = mapped.groupBy(*keys).agg(*aggs)
    return folded.withColumn("is_active", is_enabled("useraccountcontrol"))


def _batch_bounds(mapped: DataFrame, mirror: DataFrame) -> DataFrame:
    """For each account and batch of a run of export batches, its number of ``entries``, their
    ``oldest`` change day and the ``bound`` before which they are stale.

    An entry is stale when its change day is earlier than the stored row's
    ``changed`` at the time its batch is applied. That running day is the greater
    of the stored day before the run and the newest change day of the account in
    any earlier batch of the run (a dropped entry is older than it, so it never
    raises it), which makes the rule set-based: newest day per (account, batch),
    a window over the account's earlier batches (one row per batch, so a hot
    account stays small), and one join with the stored days.
    """
    per_batch = mapped.groupBy("username", "batch_id").agg(
        F.max("changed").alias("newest"), F.min("changed").alias("oldest"), F.count(F.lit(1)).alias("entries")
    )
    earlier = Window.partitionBy("username").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.withColumn("prior", F.max("newest").over(earlier))
    stored = mirror.select("username", F.col("changed").alias("stored"))
    return prior.join(stored, "username", "left").select(
        "username", "batch_id", "entries", "oldest", F.greatest("prior", "stored").alias("bound")
    )


def fold_run(batches: DataFrame, mirror: DataFrame) -> DataFrame:
    """Valid, fresh entries of a run of export batches folded per (account, batch).

    Most accounts have one fresh entry in a batch, which needs no folding. Only the others
    are shuffled, unless there are too many of them to broadcast their keys.
    """
    mapped = map_entries(valid_entries(batches), keep=["whenChanged"])
    mixed = _batch_bounds(mapped, mirror).where((F.col("entries") > 1) | (F.col("oldest") < F.col("bound")))
    mixed = bounded_broadcast(mixed.select("username", "batch_id", F.col("bound").alias("_bound")).checkpoint())
    keys = ["username", "batch_id"]
    fresh = F.col("changed").isNull() | F.col("_bound").isNull() | (F.col("changed") >= F.col("_bound"))
    folded = fold_accounts(mapped.join(mixed, keys).where(fresh).drop("_bound"), per_batch=True)
    single = mapped.join(mixed, keys, "left_anti").drop("_whenChanged").withColumn("entries", F.lit(1).cast("long"))
    return folded.unionByName(single)


def delta_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("batch_kind") == DELTA)


def changed_since(entries: DataFrame, watermark: dt.date | None) -> DataFrame:
    """Delta entries whose whenChanged date is on or after the watermark day.

    The whole watermark day is read again. A NULL watermark keeps every delta
    entry; otherwise entries with a malformed or absent whenChanged are left out.
    The plain text comparison ``whenChanged >= 'yyyyMMdd'`` is implied by the date
    test for well-formed values and reaches the Parquet scan as a pushed filter.
    """
    delta = delta_entries(entries)
    if watermark is None:
        return delta
    bound = watermark.strftime("%Y%m%d")
    return delta.where(F.col("whenChanged") >= F.lit(bound)).where(
        directory_date("whenChanged") >= F.lit(watermark)
    )


def full_batch_id(entries: DataFrame, newest: bool = True) -> int | None:
    """The newest (or oldest) full export batch, NULL when there is none."""
    agg = F.max if newest else F.min
    row = entries.where(F.col("batch_kind") == FULL).agg(agg("batch_id").alias("b")).collect()[0]
    return row["b"]


def listing_keys(entries: DataFrame, batch_id: int | None) -> DataFrame:
    """The distinct account keys of every row of one batch, rejected rows included."""
    if batch_id is None:
        return entries.sparkSession.createDataFrame([], "username string")
    return (
        entries.where(F.col("batch_id") == F.lit(batch_id))
        .select(account_key().alias("username"))
        .distinct()
    )


def batch_key_violations(entries: DataFrame) -> DataFrame:
    """Per batch, account keys that occur in more than one row or are empty."""
    return (
        entries.select("batch_id", account_key().alias("username"))
        .groupBy("batch_id", "username")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | (F.col("username") == ""))
    )


def batch_date(batch_id: Column | str = "batch_id") -> Column:
    """The day of an export batch: its id div 10 read as yyyymmdd."""
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.try_to_date(F.floor(b / 10).cast("string"), "yyyyMMdd")


# Check SQL (DuckDB dialect) for the entry operators, over a table named
# directory_entries; the merge operators build on these fragments.


def _date_ok_sql(c: str) -> str:
    return (
        f"({c} IS NULL OR (regexp_matches({c}, '^[0-9]{{8}}') "
        f"AND try_strptime(substr({c}, 1, 8), '%Y%m%d') IS NOT NULL))"
    )


_MASK_OK_SQL = (
    "(regexp_matches(coalesce(userAccountControl, ''), '^[+-]?[0-9]+$') "
    "AND TRY_CAST(userAccountControl AS BIGINT) IS NOT NULL)"
)
_KEY_SQL = "coalesce(sAMAccountName, entry_key)"


def valid_entries_sql(where: str = "TRUE") -> str:
    """Entries passing validation (and ``where``), with their account key as ``username``."""
    return (
        f"SELECT *, {_KEY_SQL} AS username FROM directory_entries WHERE ({where}) "
        f"AND NOT regexp_matches({_KEY_SQL}, '^\\s*$') AND {_MASK_OK_SQL} "
        f"AND {_date_ok_sql('whenCreated')} AND {_date_ok_sql('whenChanged')}"
    )


def _sql_date(c: str) -> str:
    return f"try_strptime(substr({c}, 1, 8), '%Y%m%d')::DATE"


def mapped_entries_sql(valid: str) -> str:
    """Account columns of the rows of relation ``valid`` (see ``map_entries``)."""
    cols = ["username", "batch_id"]
    for target in MAPPED_COLUMNS:
        if target in TIME_COLUMNS.values():
            src = next(a for a, t in TIME_COLUMNS.items() if t == target)
            cols.append(f"{_sql_date(src)} AS {target}")
        elif target == "useraccountcontrol":
            cols.append("CAST(userAccountControl AS BIGINT) AS useraccountcontrol")
        else:
            src = next(a for a, t in ATTRIBUTE_COLUMNS.items() if t == target)
            cols.append(f"{src} AS {target}")
    cols.append("(CAST(userAccountControl AS BIGINT) & 2) = 0 AS is_active")
    cols.append("whenChanged AS _whenChanged")
    return f"SELECT {', '.join(cols)} FROM ({valid})"


def fold_sql(mapped: str) -> str:
    """One row per username of relation ``mapped`` (see ``fold_accounts``)."""
    parts = [
        f"struct_extract(max({{'w': coalesce(_whenChanged, ''), 'b': batch_id, 'v': {c}}}) "
        f"FILTER (WHERE {c} IS NOT NULL), 'v') AS {c}"
        for c in MAPPED_COLUMNS
    ]
    return f"SELECT username, count(*) AS entries, {', '.join(parts)} FROM ({mapped}) GROUP BY username"


ENTRY_REJECTS_SQL = f"""
SELECT entry_key, batch_id, whenChanged, reason FROM (
  SELECT *, CASE
    WHEN regexp_matches({_KEY_SQL}, '^\\s*$') THEN 'empty_key'
    WHEN NOT {_MASK_OK_SQL} THEN 'bad_account_control'
    WHEN NOT ({_date_ok_sql('whenCreated')} AND {_date_ok_sql('whenChanged')}) THEN 'bad_date'
  END AS reason FROM directory_entries
) WHERE reason IS NOT NULL
"""

ENTRIES_TO_ACCOUNTS_SQL = (
    "SELECT * EXCLUDE (_whenChanged) FROM (" + mapped_entries_sql(valid_entries_sql()) + ")"
)

BATCH_KEY_VIOLATIONS_SQL = f"""
SELECT batch_id, {_KEY_SQL} AS username, count(*) AS n FROM directory_entries
GROUP BY batch_id, {_KEY_SQL} HAVING count(*) > 1 OR {_KEY_SQL} = ''
"""

DIRECTORY_SCAN_SQL = "SELECT * FROM directory_entries"

MIRROR_WATERMARK_SQL = "(SELECT max(changed) FROM account_mirror)"

INCREMENTAL_SCAN_SQL = f"""
SELECT * FROM directory_entries
WHERE batch_kind = 'delta' AND (
  {MIRROR_WATERMARK_SQL} IS NULL
  OR (regexp_matches(whenChanged, '^[0-9]{{8}}') AND {_sql_date('whenChanged')} >= {MIRROR_WATERMARK_SQL}))
"""

HIGH_WATERMARK_SQL = """
SELECT max(changed) AS watermark, max(gravatar_check_date) AS gravatar_watermark FROM account_mirror
"""
