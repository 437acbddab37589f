"""Avatar detection over fetched avatar bodies.

A body is the default placeholder when one of its 4,096-byte chunks has the
same MD5 as a chunk of the placeholder image. Bodies are hashed where they are
read and their chunk hashes joined with those of the placeholder, which may have
any size: bodies are never shuffled, only their hashes are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import as_date, avatar_url
from rostersync.schema import MIRROR_COLUMNS

CHUNK_SIZE = 4096


def chunk_hashes(content: Column | str, size: int = CHUNK_SIZE) -> Column:
    """MD5 (lower-case hex) of each consecutive ``size``-byte slice of a body, in order.

    An empty or NULL body has no chunks.
    """
    c = F.col(content) if isinstance(content, str) else content
    n = F.ceil(F.octet_length(c) / F.lit(size)).cast("int")
    return F.when(
        c.isNotNull() & (F.octet_length(c) > 0),
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.md5(F.substring(c, i * size + 1, size)),
        ),
    ).otherwise(F.array().cast("array<string>"))


def placeholder_chunk_hashes(payloads: DataFrame, placeholder_url: str, size: int = CHUNK_SIZE) -> DataFrame:
    """The distinct chunk hashes of the placeholder body stored at ``placeholder_url``: (md5)."""
    stored = payloads.where(F.col("url") == F.lit(placeholder_url))
    return stored.select(F.explode(chunk_hashes("content", size)).alias("md5")).distinct()


def chunk_matches(payloads: DataFrame, placeholder_url: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Chunks of fetched bodies identical to some placeholder chunk: (url, chunk_no, md5).

    Bodies at the placeholder URL and empty bodies are skipped; repeated fetches
    of the same (url, body) count once, told apart by a SHA-256 of the body so
    the bodies themselves never travel.
    """
    known = placeholder_chunk_hashes(payloads, placeholder_url, size)
    return (
        payloads.where((F.col("url") != F.lit(placeholder_url)) & (F.octet_length("content") > 0))
        .select("url", F.sha2("content", 256).alias("_body"), F.posexplode(chunk_hashes("content", size)).alias("chunk_no", "md5"))
        .join(known, "md5", "left_semi")
        .distinct()
        .select("url", "chunk_no", "md5")
    )


def avatar_flags(payloads: DataFrame, placeholder_url: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Per URL, from its newest fetch: whether a body exists and whether it is a real avatar.

    ``_is_real`` is true for a non-NULL body none of whose chunks matches the
    placeholder (an empty body counts as real).
    """
    known = placeholder_chunk_hashes(payloads, placeholder_url, size).withColumn("_known", F.lit(True))
    hashes = F.array_distinct(chunk_hashes("content", size))
    per_fetch = (
        payloads.select("url", "fetched_at", F.sha2("content", 256).alias("_body"), F.explode_outer(hashes).alias("md5"))
        .join(known, "md5", "left")
        .groupBy("url", "fetched_at", "_body")
        .agg((F.col("_body").isNotNull() & F.max("_known").isNull()).alias("_real"))
    )
    # Newest fetch wins; fetches at the same instant are settled in favour of a real
    # body, so reruns give the same flag whatever the row order.
    newest = F.max(F.struct("fetched_at", "_real")).getField("_real")
    return per_fetch.groupBy(F.col("url").alias("_url")).agg(newest.alias("_is_real"))


def flag_avatars(
    mirror: DataFrame,
    payloads: DataFrame,
    placeholder_url: str,
    base_url: str,
    as_of: dt.date | str,
    size: int = 40,
) -> DataFrame:
    """The avatar job: flag live rows not yet checked on ``as_of`` and stamp the date.

    A checked row's ``has_gravatar`` is true when it has a mail, its avatar URL's
    newest fetch has a body, and no chunk of the body matches the placeholder;
    false otherwise. Other rows and columns are unchanged.
    """
    day = as_date(as_of)
    flags = avatar_flags(payloads, placeholder_url)
    checked = (F.col("is_deleted") == F.lit(False)) & ~F.col("gravatar_check_date").eqNullSafe(day)
    j = mirror.withColumn("_checked", checked).withColumn(
        "_avatar_url", F.when(F.col("_checked"), avatar_url("mail", base_url, size))
    )
    j = j.join(flags, F.col("_avatar_url") == F.col("_url"), "left")
    out = []
    for c in MIRROR_COLUMNS:
        if c == "has_gravatar":
            flag = F.col("mail").isNotNull() & F.coalesce(F.col("_is_real"), F.lit(False))
            out.append(F.when(F.col("_checked"), flag).otherwise(F.col(c)).alias(c))
        elif c == "gravatar_check_date":
            out.append(F.when(F.col("_checked"), day).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def avatar_urls(mirror: DataFrame, base_url: str, size: int = 40) -> DataFrame:
    """Each row's avatar lookup URL, for rows with a mail (tombstones included)."""
    return mirror.where(F.col("mail").isNotNull()).select(
        "username", avatar_url("mail", base_url, size).alias("avatar_url")
    )


AVATAR_URLS_SQL = """
SELECT username, 'https://avatar.example.org/avatar/' || md5(lower(mail))
       || '?d=https%3A%2F%2Favatar.example.org%2Favatar%2F&s=40' AS avatar_url
FROM account_mirror WHERE mail IS NOT NULL
"""


# Check SQL (DuckDB dialect) for the avatar jobs over avatar_payloads,
# account_mirror and directory_entries (for the run day).

_PLACEHOLDER_SQL = "'https://avatar.example.org/avatar/00000000000000000000000000000000?s=40'"
_CHUNKS_OF = "LATERAL range(0, CAST(ceil(octet_length({b}.content) / 4096.0) AS BIGINT)) t(i)"
_CHUNK_MD5 = "md5({b}.content[i * 4096 + 1:(i + 1) * 4096])"
_PLACEHOLDER_CHUNKS_SQL = (
    f"SELECT DISTINCT {_CHUNK_MD5.format(b='p')} AS h FROM avatar_payloads p, {_CHUNKS_OF.format(b='p')} "
    f"WHERE p.url = {_PLACEHOLDER_SQL}"
)

AVATAR_CHUNK_MATCHES_SQL = f"""
WITH ph AS ({_PLACEHOLDER_CHUNKS_SQL}),
bodies AS (SELECT DISTINCT url, content FROM avatar_payloads
           WHERE url <> {_PLACEHOLDER_SQL} AND octet_length(content) > 0)
SELECT b.url, CAST(i AS INTEGER) AS chunk_no, {_CHUNK_MD5.format(b='b')} AS md5
FROM bodies b, {_CHUNKS_OF.format(b='b')}
WHERE {_CHUNK_MD5.format(b='b')} IN (SELECT h FROM ph)
"""

_RUN_DAY_SQL = "(SELECT strptime(CAST(max(batch_id) // 10 AS VARCHAR), '%Y%m%d')::DATE FROM directory_entries)"

AVATAR_REFRESH_SQL = (
    f"""
WITH ph AS ({_PLACEHOLDER_CHUNKS_SQL}),
latest AS (
  SELECT url, content FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM avatar_payloads
  ) WHERE rn = 1
),
matched AS (
  SELECT DISTINCT l.url FROM latest l, {_CHUNKS_OF.format(b='l')}
  WHERE {_CHUNK_MD5.format(b='l')} IN (SELECT h FROM ph)
),
flags AS (SELECT url, content IS NOT NULL AND url NOT IN (SELECT url FROM matched) AS is_real FROM latest),
marked AS (
  SELECT m.*, (m.is_deleted = false AND m.gravatar_check_date IS DISTINCT FROM {_RUN_DAY_SQL}) AS checked,
         'https://avatar.example.org/avatar/' || md5(lower(m.mail))
           || '?d=https%3A%2F%2Favatar.example.org%2Favatar%2F&s=40' AS avatar_url
  FROM account_mirror m
)
SELECT """
    + ", ".join(
        "CASE WHEN coalesce(checked, false) THEN (mail IS NOT NULL AND coalesce(f.is_real, false)) "
        "ELSE has_gravatar END AS has_gravatar"
        if c == "has_gravatar"
        else f"CASE WHEN coalesce(checked, false) THEN {_RUN_DAY_SQL} ELSE gravatar_check_date END AS gravatar_check_date"
        if c == "gravatar_check_date"
        else c
        for c in MIRROR_COLUMNS
    )
    + """
FROM marked LEFT JOIN flags f ON f.url = marked.avatar_url
"""
)
