"""The avatar job: flag live accounts with a real avatar and write the next mirror version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from rostersync.operators.avatars import flag_avatars
from rostersync.sources.store import MirrorStore


def refresh_avatars(
    store: MirrorStore,
    payloads: DataFrame,
    placeholder_url: str,
    base_url: str,
    as_of: dt.date | str,
    mirror: DataFrame | None = None,
) -> DataFrame:
    """Flag avatars on ``mirror`` (default: the newest version) and store the result as
    a new version, which is returned as read back from storage."""
    before = mirror if mirror is not None else store.read()
    version = store.write(flag_avatars(before, payloads, placeholder_url, base_url, as_of), "avatars")
    return store.read(version)
