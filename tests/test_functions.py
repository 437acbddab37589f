"""Column functions and entry validation on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rostersync.functions import columns
from rostersync.functions import (
    avatar_url,
    bytes_to_gib,
    calendar_age,
    directory_date,
    directory_time,
    directory_timestamp,
    is_enabled,
    issue_key,
    month_cutoff,
    office_prefix,
    parse_mask,
)
from rostersync.operators.entries import rejected_entries, valid_entries
from rostersync.schema import ENTRY_SCHEMA


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).collect()[0]["r"]


def test_directory_date(spark):
    assert one(spark, directory_date("v"), "20010101121212.0Z") == dt.date(2001, 1, 1)
    for bad in ["2015", "abcdefgh", "20151399000000.0Z", "20150230", "", None]:
        assert one(spark, directory_date("v"), bad) is None


def test_directory_time_and_timestamp(spark):
    assert one(spark, directory_time("v"), dt.date(2015, 4, 18), "v date") == "20150418000000.0Z"
    ts = one(spark, F.unix_seconds(directory_timestamp("v")), "20261001135153.0Z")
    assert ts == int(dt.datetime(2026, 10, 1, 13, 51, 53, tzinfo=dt.timezone.utc).timestamp())


def test_calendar_age(spark):
    df = spark.createDataFrame(
        [(dt.date(2010, 1, 31), dt.date(2015, 4, 18)), (dt.date(2015, 1, 31), dt.date(2015, 3, 1)),
         (dt.date(2015, 4, 18), dt.date(2010, 1, 31)), (None, dt.date(2015, 1, 1))],
        "s date, e date",
    )
    y, m, d = calendar_age(F.col("s"), F.col("e"))
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got == [(5, 2, 18), (0, 1, 1), (-5, -2, -18), (None, None, None)]


def test_scalars(spark):
    assert one(spark, office_prefix("v"), "ABCDEFG") == "ABCD"
    assert one(spark, office_prefix("v"), "AB") == "AB"
    assert one(spark, bytes_to_gib("v"), 1_610_612_735, "v bigint") == 1
    assert one(spark, bytes_to_gib("v"), 1_610_612_736, "v bigint") == 2
    assert one(spark, bytes_to_gib("v"), 2**60 + 2**29 - 1, "v bigint") == 2**30
    assert one(spark, bytes_to_gib("v"), None, "v bigint") is None
    assert one(spark, issue_key(F.col("v"), F.lit(7)), None) is None
    assert one(spark, issue_key(F.col("v"), F.lit(7)), "ABC") == "ABC-7"
    assert one(spark, month_cutoff(F.col("v")), dt.date(2024, 3, 31), "v date") == dt.date(2024, 2, 29)
    assert one(spark, month_cutoff(F.col("v")), dt.date(2026, 9, 30), "v date") == dt.date(2026, 8, 30)


def test_mask(spark):
    got = [one(spark, is_enabled(parse_mask("v")), v) for v in ["512", "514", "66050", "x", None]]
    assert got == [True, False, False, None, None]


def test_avatar_url_ignores_case_not_spaces(spark):
    base = "https://avatar.example.org/avatar/"
    a = one(spark, avatar_url("v", base), "User@Example.com")
    b = one(spark, avatar_url("v", base), "user@example.com")
    c = one(spark, avatar_url("v", base), " user@example.com")
    assert a == b != c
    assert a.endswith("?d=https%3A%2F%2Favatar.example.org%2Favatar%2F&s=40")


def _entry(key, sam="same", uac="512", created="20200101000000.0Z", changed="20261001000000.0Z"):
    """A made-up export entry; the odd keys, masks and dates are deliberate."""
    row = {f.name: None for f in ENTRY_SCHEMA.fields}
    row.update(entry_key=key, batch_id=202610010, batch_kind="delta", userAccountControl=uac,
               whenCreated=created, whenChanged=changed)
    row["sAMAccountName"] = key if sam == "same" else sam
    return tuple(row[f.name] for f in ENTRY_SCHEMA.fields)


def test_reject_reasons_partition_the_input(spark):
    rows = [
        _entry("ok"),
        _entry("blank", sam="   "),
        _entry("empty", sam=""),
        _entry("mask_x", uac="x"),
        _entry("mask_none", uac=None),
        _entry("short", changed="2026"),
        _entry("junk", changed="abcdefgh"),
        _entry("month13", created="20151399000000.0Z"),
        _entry("feb30", changed="20150230"),
        _entry("nochange", changed=None),
        _entry("both", sam="", uac="x"),
    ]
    df = spark.createDataFrame(rows, ENTRY_SCHEMA)
    reasons = {r["entry_key"]: r["reason"] for r in rejected_entries(df).collect()}
    assert reasons == {
        "blank": "empty_key", "empty": "empty_key", "mask_x": "bad_account_control",
        "mask_none": "bad_account_control", "short": "bad_date", "junk": "bad_date",
        "month13": "bad_date", "feb30": "bad_date", "both": "empty_key",
    }
    kept = {r["entry_key"] for r in valid_entries(df).collect()}
    assert kept == {"ok", "nochange"}
    assert kept.isdisjoint(reasons)


def test_map_layout_reads_like_column_layout(spark, small_dir, tmp_path):
    from rostersync.schema import ENTRY_ATTRIBUTES
    from rostersync.sources.tables import read_entries, table_path

    cols = read_entries(spark, table_path(small_dir, "directory_entries"))
    as_map = cols.select(
        "entry_key", "batch_id", "batch_kind", "exported_at",
        F.map_from_entries(
            F.filter(
                F.array(*[F.struct(F.lit(a).alias("k"), F.col(a).alias("v")) for a in ENTRY_ATTRIBUTES]),
                lambda e: e["v"].isNotNull(),
            )
        ).alias("attrs"),
    )
    as_map.write.parquet(str(tmp_path / "entries_map"))
    back = read_entries(spark, str(tmp_path / "entries_map"), layout="map", map_column="attrs")
    assert back.columns == cols.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, cols.collect()))


def test_key_violations_report_repeats_and_nulls(spark):
    from rostersync.schema import key_violations

    # Made-up keys for the test.
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("A",)], "username string")
    got = sorted((r["username"] or "", r["n"]) for r in key_violations(df, "username").collect())
    assert got == [("", 1), ("a", 2)]


def test_epoch_millis_out_of_range(spark):
    values = spark.createDataFrame([("9223372036854775807",), ("99999999999999999999",), ("x",), ("0",)], "v string")
    got = [r[0] for r in values.select(columns.epoch_millis("v").isNull()).collect()]
    assert got == [True, True, True, False]
