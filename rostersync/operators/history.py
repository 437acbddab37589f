"""The mirror and its managers after every export batch, without applying the batches one by one.

What an account's row holds after a batch follows from its own entries so far, from the full
exports that list it, and from its manager. A manager is named by a distinguished name, and names change hands. So the manager of an
account follows from two histories: which name the account gives as its manager's, and which
live account holds that name. Both are intervals of batches, numbered from 1; where they
overlap, the manager is known, and between overlaps the last one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import account_key
from rostersync.operators.entries import FULL, batch_date, fold_run
from rostersync.operators.sizing import bounded_broadcast
from rostersync.schema import MAPPED_COLUMNS, MIRROR_COLUMNS
from rostersync.sources.store import shared_work_dir, written


def numbered_batches(entries: DataFrame) -> DataFrame:
    """One row per export batch: ``batch_id``, its ``number`` from 1, ``is_full``, and ``full``, the
    number of full exports before it and one."""
    batches = entries.groupBy("batch_id").agg(F.bool_or(F.col("batch_kind") == FULL).alias("is_full"))
    so_far = Window.orderBy("batch_id")
    full = F.count_if("is_full").over(so_far) + F.when(F.col("is_full"), 0).otherwise(1)
    return batches.select("batch_id", F.row_number().over(so_far).alias("number"), "is_full", full.alias("full"))


def unbroken_runs(values: DataFrame, key: str, value: str, end: Column) -> DataFrame:
    """The intervals ``since`` <= number < ``until`` in which ``value`` of a ``key`` stays the same.

    ``values`` has one row per key and ``since``; a value holds until the key's next row, the
    last one until ``end``.
    """
    in_order = Window.partitionBy(key).orderBy("since")
    new = (F.row_number().over(in_order) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(in_order))
    changes = values.select(key, value, "since", new.alias("new")).where("new")
    return changes.select(key, value, "since", F.coalesce(F.lead("since").over(in_order), end).alias("until"))


def _lifetimes(entries: DataFrame, accounts: DataFrame, batches: DataFrame, end: Column) -> DataFrame:
    """For each account (``username``, ``first``) the number of the batch that tombstones it
    (``gone``): the first full export from ``first`` on that doesn't list it."""
    due = batches.select(F.col("number").alias("first"), F.col("full").alias("due"))
    accounts = accounts.join(F.broadcast(due), "first").select("username", "due")
    full = batches.where("is_full").select("batch_id", "full", "number")
    listed = entries.join(F.broadcast(full), "batch_id").select(account_key().alias("username"), "full", "number").distinct()
    listed = listed.join(accounts, "username").where("full >= due")
    # Until one is missing, the numbers of the listings rise in step with their count.
    in_step = F.col("full") - F.col("due") + 1 == F.row_number().over(Window.partitionBy("username").orderBy("full"))
    unbroken = listed.select("username", in_step.alias("in_step")).groupBy("username").agg(F.count_if("in_step").alias("n"))
    missing = accounts.join(unbroken, "username", "left").select("username", (F.col("due") + F.coalesce("n", F.lit(0))).alias("full"))
    return missing.join(F.broadcast(full), "full", "left").select("username", F.coalesce("number", end).alias("gone"))


def _name_holders(names: DataFrame, end: Column) -> DataFrame:
    """Who a ``name`` stands for, by interval: of the accounts that hold it (``username``,
    ``since``, ``until``), the one whose username comes first."""
    at = F.explode(F.array("since", "until")).alias("at")
    points = names.select(F.col("name").alias("of"), at).distinct().where(F.col("at") < end)
    held = (F.col("name") == F.col("of")) & (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))
    first = points.join(names, held, "left").groupBy("of", F.col("at").alias("since")).agg(F.min("username").alias("holder"))
    return unbroken_runs(first, "of", "holder", end).where(F.col("holder").isNotNull())


def _last_number(batches: DataFrame) -> int:
    return batches.agg(F.max("number")).first()[0] or 0


def _accounts(told: DataFrame, mirror: DataFrame) -> DataFrame:
    """Each account with the number of the first batch after which it has a row (``first``), and the
    ``manager`` and ``is_deleted`` it starts with."""
    first = told.groupBy("username").agg(F.greatest(F.min("since"), F.lit(1)).alias("first"), F.min("since").alias("told"))
    removed = F.when(F.col("told") == 0, F.col("is_deleted")).otherwise(F.lit(False)).alias("is_deleted")
    return first.join(mirror.select("username", "manager", "is_deleted"), "username", "left").select(
        "username", "first", "manager", removed
    )


def _not_removed(accounts: DataFrame) -> DataFrame:
    return accounts.where(~F.coalesce("is_deleted", F.lit(False)))


def _manager_runs(told: DataFrame, accounts: DataFrame, lifetimes: DataFrame, end: Column) -> DataFrame:
    """The intervals ``since`` <= number < ``until`` in which the ``manager`` of an account stays the same.

    ``told`` has the names that accounts give for themselves and their managers, from batch
    ``since`` on (0: stored before); ``lifetimes`` says when they are tombstoned.
    """
    so_far = Window.partitionBy("username").orderBy("since")
    known = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("distinguishedname", "managerdn")]
    states = told.select("username", "since", *known)

    def in_batches(runs: DataFrame) -> DataFrame:
        """What is stored from the start counts from the first batch on, unless that replaces it."""
        return runs.withColumn("since", F.greatest("since", F.lit(1))).where("since < until")

    # Tombstoned accounts hold no name, and nor do those of unknown state.
    live = accounts.where(~F.col("is_deleted")).select("username").join(lifetimes, "username")
    names = in_batches(unbroken_runs(states, "username", "distinguishedname", end))
    names = names.where(F.col("distinguishedname").isNotNull()).join(live, "username")
    names = names.select("username", F.col("distinguishedname").alias("name"), "since", F.least("until", "gone").alias("until"))
    holders = _name_holders(names.where("since < until").checkpoint(), end)
    holders = holders.select("of", "holder", F.col("since").alias("held_since"), F.col("until").alias("held_until")).checkpoint()

    reports = in_batches(unbroken_runs(states, "username", "managerdn", end))
    overlap = (F.col("managerdn") == F.col("of")) & (F.col("since") < F.col("held_until")) & (F.col("held_since") < F.col("until"))
    resolved = reports.join(bounded_broadcast(holders), overlap).select(
        "username", F.greatest("since", "held_since").alias("since"), F.lit(1).alias("rank"), F.col("holder").alias("manager")
    )
    initial = accounts.select("username", F.col("first").alias("since"), F.lit(0).alias("rank"), "manager")
    managers = initial.unionByName(resolved).groupBy("username", "since").agg(F.max_by("manager", "rank").alias("manager"))
    return unbroken_runs(managers, "username", "manager", end)


def manager_history(entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """The manager of every account after each batch of ``entries``, in unbroken runs of batches:
    ``username``, ``first_batch``, ``last_batch``, ``manager``.

    It equals the ``manager`` column of ``mirror`` after the batches are applied in order:
    accounts take the values of their fresh entries, a full export tombstones what it lacks,
    and a manager that can't be resolved any more stays. Accounts start with the first batch
    after which they have a row and are never dropped.
    """
    shared_work_dir(mirror.sparkSession)
    batches = numbered_batches(entries).checkpoint()
    end = F.lit(_last_number(batches) + 1)
    folded = fold_run(entries, mirror).select("username", "batch_id", "distinguishedname", "managerdn")
    folded = folded.join(F.broadcast(batches), "batch_id").withColumnRenamed("number", "since")
    columns = ["username", "since", "distinguishedname", "managerdn"]
    told = mirror.withColumn("since", F.lit(0)).select(*columns).unionByName(folded.select(*columns)).checkpoint()
    accounts = _accounts(told, mirror).checkpoint()
    lifetimes = _lifetimes(entries, _not_removed(accounts), batches, end)

    runs = _manager_runs(told, accounts, lifetimes, end)
    first = batches.select(F.col("number").alias("since"), F.col("batch_id").alias("first_batch"))
    last = batches.select((F.col("number") + 1).alias("until"), F.col("batch_id").alias("last_batch"))
    return (
        runs.join(F.broadcast(first), "since")
        .join(F.broadcast(last), "until")
        .select("username", "first_batch", "last_batch", "manager")
    )


def mirror_history(entries: DataFrame, mirror: DataFrame) -> DataFrame:
    """The rows of ``mirror`` after each batch of ``entries``, in unbroken runs of batches: the mirror's
    columns, and ``since`` <= number < ``until`` for the batches, numbered from 1 in order of their id.

    The rows of one number equal the mirror after ``upsert`` with the fresh entries of each batch up to
    it, ``tombstone`` by each full one and ``resolve_managers`` after each. An account has a row more
    only for batches that change it, so the result grows with the feed, not with mirror times batches.
    """
    shared_work_dir(mirror.sparkSession)
    batches = numbered_batches(entries).checkpoint()
    end = F.lit(_last_number(batches) + 1)
    numbers = F.broadcast(batches.select("batch_id", F.col("number").alias("since")))
    folded = fold_run(entries, mirror).withColumnRenamed("entries", "counter").join(numbers, "batch_id")
    told = written(
        mirror.select(*MIRROR_COLUMNS, F.lit(0).alias("since")).unionByName(
            folded.select("username", "since", *MAPPED_COLUMNS, "is_active", "counter"), allowMissingColumns=True
        )
    )
    accounts = _accounts(told, mirror).checkpoint()
    lifetimes = _lifetimes(entries, _not_removed(accounts), batches, end).checkpoint()
    managers = _manager_runs(told, accounts, lifetimes, end).where(F.col("manager").isNotNull())
    removals = lifetimes.join(F.broadcast(batches), F.col("gone") == F.col("number")).select(
        "username", F.col("gone").alias("since"), F.lit(True).alias("is_deleted"), batch_date().alias("deleted")
    )
    changes = told.unionByName(managers.drop("until"), allowMissingColumns=True).unionByName(removals, allowMissingColumns=True)

    # Rows of one account and batch see each other here; the last of them stands for all.
    so_far = Window.partitionBy("username").orderBy("since")
    is_new = F.min("since").over(so_far) > 0
    columns = {c: F.last(c, ignorenulls=True).over(so_far) for c in MIRROR_COLUMNS if c != "username"}
    columns["counter"] = F.sum("counter").over(so_far) - is_new.cast("int")
    columns["is_deleted"] = F.coalesce(columns["is_deleted"], F.when(is_new, F.lit(False)))
    until = F.coalesce(F.lead("since").over(so_far), end)
    states = changes.select("username", *[c.alias(name) for name, c in columns.items()], "since", until.alias("until"))
    return states.withColumn("since", F.greatest("since", F.lit(1))).where("since < until")
