"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never call back into Python. None depends on the session time
zone: instants are turned into UTC dates and back by epoch arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
BYTES_PER_GIB = 1024**3


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_key(sam: Column | str = "sAMAccountName", entry_key: Column | str = "entry_key") -> Column:
    """The account an entry belongs to: its sAMAccountName, else the export key."""
    return F.coalesce(_c(sam), _c(entry_key))


def directory_date(s: Column | str) -> Column:
    """Date of a directory generalized time such as ``20010101121212.0Z``.

    Only the first eight characters count (``yyyyMMdd``); the time of day and the
    zone are ignored. Short, non-numeric or impossible dates give NULL.
    """
    s = _c(s)
    return F.when(
        F.regexp_like(s, F.lit("^[0-9]{8}")),
        F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd"),
    )


def directory_timestamp(s: Column | str) -> Column:
    """Instant of a generalized time, read from its first 14 characters as UTC."""
    s = _c(s)
    return F.when(
        F.regexp_like(s, F.lit("^[0-9]{14}")),
        F.try_to_timestamp(F.concat(F.substring(s, 1, 14), F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )


def directory_time(d: Column | str) -> Column:
    """A date as the generalized time of its midnight, ``yyyyMMdd000000.0Z``."""
    return F.concat(F.date_format(_c(d), "yyyyMMdd"), F.lit("000000.0Z"))


def parse_mask(s: Column | str) -> Column:
    """The account-control bit mask given as base-10 text, NULL when not a number."""
    s = _c(s)
    return F.when(F.regexp_like(s, F.lit("^[+-]?[0-9]+$")), s.try_cast("bigint"))


def is_enabled(mask: Column | str) -> Column:
    """An account is enabled exactly when bit value 2 (ACCOUNTDISABLE) is clear."""
    return _c(mask).bitwiseAND(F.lit(2)) == 0


def month_cutoff(as_of: Column | str | dt.date, months: int = 1) -> Column:
    """``as_of`` less whole calendar months, clamped to the end of a shorter month."""
    return F.add_months(as_date(as_of), -months)


def as_date(d: Column | str | dt.date) -> Column:
    """A date literal or column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, dt.date):
        return F.lit(d)
    return F.to_date(F.lit(d))


def calendar_age(start: Column | str, end: Column | dt.date | str) -> tuple[Column, Column, Column]:
    """Calendar age from ``start`` to ``end`` as (years, months, days).

    With ``lo``/``hi`` the earlier and later date and ``b`` = 1 when the day of
    ``hi`` is smaller than the day of ``lo``: months = 12 x year difference + month
    difference - b, days = day difference + b x the length of ``lo``'s month. All
    parts are negated when ``start`` is after ``end``; NULL in, NULL out.
    """
    s = _c(start)
    e = end if isinstance(end, Column) else as_date(end)
    neg = s > e
    lo = F.when(neg, e).otherwise(s)
    hi = F.when(neg, s).otherwise(e)
    borrow = F.when(F.dayofmonth(hi) < F.dayofmonth(lo), 1).otherwise(0)
    months = (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo)) - borrow
    days = F.dayofmonth(hi) - F.dayofmonth(lo) + borrow * F.dayofmonth(F.last_day(lo))
    sign = F.when(neg, -1).otherwise(1)
    years = (sign * F.floor(months / 12)).cast("int")
    rem = (sign * (months % 12)).cast("int")
    return years, rem, (sign * days).cast("int")


def office_prefix(s: Column | str) -> Column:
    """The first four characters of an office code (all of it when shorter)."""
    return F.substring(_c(s), 1, 4)


def bytes_to_gib(total: Column | str) -> Column:
    """Whole gibibytes of a non-negative byte count, rounded half up; NULL stays NULL."""
    half = BYTES_PER_GIB // 2
    # A shift divides whole numbers exactly; "/" would go through a double.
    return F.shiftright(_c(total).cast("bigint") + F.lit(half), BYTES_PER_GIB.bit_length() - 1)


def issue_key(pkey: Column | str, issuenum: Column | str) -> Column:
    """Readable issue key ``PKEY-123``; NULL when either part is NULL."""
    return F.concat(_c(pkey), F.lit("-"), _c(issuenum).cast("string"))


def avatar_url(mail: Column | str, base_url: str, size: int = 40) -> Column:
    """Avatar lookup URL of a mail: base URL, MD5 of the lower-cased (untrimmed) mail,
    then the encoded fallback ``d`` (the base URL itself) and the size ``s``."""
    return F.concat(
        F.lit(base_url),
        F.md5(F.lower(_c(mail))),
        F.lit("?d="),
        F.url_encode(F.lit(base_url)),
        F.lit(f"&s={size}"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_instant(value: str | dt.datetime) -> Column:
    """An instant literal read as UTC, e.g. ``2026-12-31 00:00:00``."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    if len(text) == 10:
        text += " 00:00:00"
    return F.to_timestamp(F.lit(text[:19] + "+0000"), "yyyy-MM-dd HH:mm:ssZ")


def epoch_millis(s: Column | str) -> Column:
    """An instant from epoch milliseconds given as base-10 text; NULL otherwise, and outside the years 1 to 9999."""
    s = _c(s)
    millis = s.try_cast("bigint")
    valid = F.regexp_like(s, F.lit("^[+-]?[0-9]+$")) & millis.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(valid, F.timestamp_millis(millis))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double, negative when reversed."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(3_600_000_000.0)
