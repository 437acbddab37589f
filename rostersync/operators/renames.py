"""Recognising renamed accounts.

The directory knows an account by its name alone. A renamed one looks like a leaver and a
joiner, which counts one person twice in both figures. What else the two entries say
tells that they are the same person's.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import account_key
from rostersync.operators.entries import fold_accounts, map_entries, valid_entries
from rostersync.operators.merge import live_accounts

#: How much each trait that two accounts share says for one person behind them.
WEIGHTS = {"mail": 4, "mobile": 4, "phone": 3, "name": 3, "created": 2, "department": 1, "managerdn": 1}
#: Traits, alone or together, by which candidates are looked up.
LOOKUPS = [("mail",), ("mobile",), ("phone",), ("name",), ("name", "created"), ("name", "department"), ("name", "managerdn")]
#: A pair needs this weight in shared traits, and this share of the weight of all that both have.
LEAST_WEIGHT = 5
LEAST_SCORE = 0.5


def _traits(accounts: DataFrame) -> DataFrame:
    """One row per username with its traits in comparable form; an empty one is NULL."""

    def digits(c: str) -> Column:
        return F.regexp_replace(c, "[^0-9]", "")

    words = F.array_sort(F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    traits = {
        "mail": F.lower(F.trim("mail")),
        "mobile": digits("mobile"),
        "phone": digits("phone"),
        "name": F.array_join(words, " "),
        "created": F.col("created").cast("string"),
        "department": F.lower(F.trim("department")),
        "managerdn": F.lower("managerdn"),
    }
    return accounts.groupBy("username").agg(*(F.max(F.nullif(trait, F.lit(""))).alias(c) for c, trait in traits.items()))


def _candidates(vanished: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs (``old_username``, ``new_username``) that share a lookup value no other account has."""
    # A lookup with a missing trait is NULL and finds nothing.
    lookups = F.array(
        *(F.when(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in of)), F.to_json(F.struct(*of))) for of in LOOKUPS)
    )
    old, now = (
        side.select(F.explode(lookups).alias("lookup"), F.col("username").alias(mine), F.lit(None).cast("string").alias(other))
        for side, mine, other in ((vanished, "old_username", "new_username"), (new, "new_username", "old_username"))
    )
    held = old.unionByName(now).where(F.col("lookup").isNotNull()).groupBy("lookup")
    sides = ("old_username", "new_username")
    held = held.agg(*(F.min(c).alias(c) for c in sides), *(F.max(c).alias(f"last_{c}") for c in sides))
    # A missing side is NULL and fails the comparison.
    alone = (F.col("old_username") == F.col("last_old_username")) & (F.col("new_username") == F.col("last_new_username"))
    return held.where(alone).select(*sides).distinct()


def renamed_accounts(mirror: DataFrame, listing: DataFrame) -> DataFrame:
    """Vanished accounts, each with the new account of the same person.

    ``listing`` holds the entries of one full export. Live accounts of ``mirror`` that it
    lacks have vanished; valid entries without a stored account, removed ones included, are new.
    Candidates share a mail address, number or name that no other vanished or new account has,
    or a name that a further trait makes unique. So a switchboard number of thousands
    makes no pairs, and people whom nothing tells apart are left alone. Of an account's
    candidates that pass the limits the best counts, if it is the best for the other one too.

    Per pair: ``old_username``, ``new_username``, ``score`` (weight of the shared traits in that
    of all traits both have) and ``shared`` (their names). No account is in two pairs.
    """
    listed = listing.select(account_key().alias("username"))
    vanished = _traits(live_accounts(mirror).join(listed, "username", "left_anti"))
    entries = fold_accounts(map_entries(valid_entries(listing), keep=["whenChanged"]))
    new = _traits(entries.where(F.col("username").isNotNull()).join(mirror.select("username"), "username", "left_anti"))

    def side(accounts: DataFrame, prefix: str) -> DataFrame:
        return accounts.select(*(F.col(c).alias(f"{prefix}_{c}") for c in accounts.columns))

    pairs = _candidates(vanished, new).join(side(vanished, "old"), "old_username").join(side(new, "new"), "new_username")

    def weight(of) -> Column:
        return reduce(add, (F.when(of(F.col(f"old_{c}"), F.col(f"new_{c}")), w).otherwise(0) for c, w in WEIGHTS.items()))

    shared = F.array_compact(F.array(*(F.when(F.col(f"old_{c}") == F.col(f"new_{c}"), F.lit(c)) for c in WEIGHTS)))
    same = weight(lambda a, b: a == b)
    both = weight(lambda a, b: a.isNotNull() & b.isNotNull())
    scored = pairs.select("old_username", "new_username", same.alias("weight"), (same / both).alias("score"), shared.alias("shared"))
    scored = scored.where((F.col("weight") >= LEAST_WEIGHT) & (F.col("score") >= LEAST_SCORE))

    # An account has at most one candidate for each lookup, so these windows are small.
    order = [F.desc("score"), F.desc("weight"), "old_username", "new_username"]
    best = [F.row_number().over(Window.partitionBy(c).orderBy(*order)) == 1 for c in ("old_username", "new_username")]
    mutual = scored.select("*", best[0].alias("best_new"), best[1].alias("best_old")).where("best_new AND best_old")
    return mutual.select("old_username", "new_username", "score", "shared")
