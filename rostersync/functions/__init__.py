"""Scalar column functions: directory dates, masks, ages, keys and URLs."""

from rostersync.functions.columns import (
    account_key,
    as_date,
    avatar_url,
    bytes_to_gib,
    calendar_age,
    directory_date,
    directory_time,
    directory_timestamp,
    epoch_millis,
    hours_between,
    is_enabled,
    issue_key,
    month_cutoff,
    office_prefix,
    parse_mask,
    utc_date,
    utc_instant,
)

__all__ = [
    "account_key",
    "as_date",
    "avatar_url",
    "bytes_to_gib",
    "calendar_age",
    "directory_date",
    "directory_time",
    "directory_timestamp",
    "epoch_millis",
    "hours_between",
    "is_enabled",
    "issue_key",
    "month_cutoff",
    "office_prefix",
    "parse_mask",
    "utc_date",
    "utc_instant",
]
