"""Pairing vanished accounts with the new accounts of the same persons."""

from __future__ import annotations

import datetime as dt

from rostersync import jobs
from rostersync.operators.renames import renamed_accounts
from rostersync.schema import ENTRY_SCHEMA, MIRROR_SCHEMA


def _rows(spark, schema, rows: list[dict]):
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def _stored(username, name=None, mail=None, phone=None, mobile=None, department="Sales", created=None, **more):
    created = created and dt.date.fromisoformat(created)
    return dict(username=username, name=name, mail=mail, phone=phone, mobile=mobile, department=department, created=created, counter=0, is_deleted=False) | more


def _entry(username, name=None, mail=None, phone=None, mobile=None, department="Sales", created=None, mask="512"):
    return {
        "entry_key": username, "batch_id": 202612311, "batch_kind": "full", "name": name, "mail": mail,
        "telephoneNumber": phone, "mobile": mobile, "department": department, "userAccountControl": mask,
        "whenCreated": created and created.replace("-", "") + "120000.0Z", "whenChanged": "20261201120000.0Z",
    }


def _pairs(spark, stored, listed) -> set[tuple]:
    found = renamed_accounts(_rows(spark, MIRROR_SCHEMA, stored), _rows(spark, ENTRY_SCHEMA, listed))
    return {(r.old_username, r.new_username) for r in found.collect()}


# The people below are made up for the test.
def test_renames_are_told_from_leavers_and_joiners(spark):
    stored = [
        _stored("astone", "Ann Stone", "ann.stone@x.example", "+1 555 1", "+1 556 1", created="2020-01-05"),
        _stored("bhill", "Ben Hill", "ben.hill@x.example", "+1 555 2", "+1 556 2", created="2019-03-04"),
        _stored("jlee1", "Jo Lee", created="2018-01-01"),
        _stored("jlee2", "Jo Lee", created="2018-02-02"),
        _stored("", "No Body", "nobody@x.example", created="2016-01-01"),
        _stored("stays", "Sue Tay", "sue.tay@x.example", "+1 555 3", created="2017-01-01"),
        _stored("removed", "Rae Moved", "rae@x.example", "+1 555 4", created="2016-01-01", is_deleted=True),
    ]
    listed = [
        # Another surname and address; the same numbers and day of creation.
        _entry("awood", "Ann Wood", "ann.wood@x.example", "+1-555-1", "+1-556-1", created="2020-01-05"),
        # Took over a leaver's desk and phone.
        _entry("cnew", "Cat New", "cat.new@x.example", "+1 555 2", "+1 556 9", created="2026-11-01"),
        # One of two people of a name, told apart by the day of creation.
        _entry("jo.lee", "Lee, Jo", created="2018-02-02"),
        _entry("stays", "Sue Tay", "sue.tay@x.example", "+1 555 3", created="2017-01-01"),
        _entry("rmoved", "Rae Moved", "rae@x.example", "+1 555 4", created="2016-01-01"),
        _entry("bhill2", "Ben Hill", "ben.hill@x.example", "+1 555 2", created="2019-03-04", mask="x"),
        _entry(None, "No Body", "nobody@x.example", created="2016-01-01"),
    ]
    expected = {("astone", "awood"), ("jlee2", "jo.lee")}
    assert _pairs(spark, stored, listed) == expected
    assert _pairs(spark, stored * 2, listed * 2) == expected
    assert _pairs(spark, [], listed) == _pairs(spark, stored, []) == set()


def test_a_number_shared_by_all_hides_no_rename(spark):
    number = "+1 555 0"
    stored = [_stored(f"old{i}", f"Person P{i}", phone=number, created="2020-01-01") for i in range(300)]
    listed = [_entry(f"new{i}", f"Person P{i}", phone=number, created="2020-01-01") for i in range(0, 300, 3)]
    assert _pairs(spark, stored, listed) == {(f"old{i}", f"new{i}") for i in range(0, 300, 3)}


def test_job_pairs_each_account_once(spark, small_dir):
    found = jobs.renamed_accounts(spark, small_dir)
    assert found.columns == ["old_username", "new_username", "score", "shared"]
    rows = found.collect()
    assert len({r.old_username for r in rows}) == len({r.new_username for r in rows}) == len(rows)
