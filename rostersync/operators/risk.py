"""Leaver risk: learn from past removals which live accounts are likely to leave.

An account that left is missing from the next full export. The model is fitted on the full
export before the newest: which accounts of the mirror were missing from it, and what the
mirror and the deltas delivered before it said about them. It then scores the live accounts
by what was known just before the newest full export, which itself is never read; so that
export, or the next one, can tell how good the scores are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions import account_key, is_enabled, parse_mask
from rostersync.operators.entries import delta_entries, valid_entries
from rostersync.operators.merge import live_accounts

FEATURES = ["touched", "newly_disabled", "disabled_before", "has_manager"]


def account_features(mirror: DataFrame, entries: DataFrame, before_batch: int) -> DataFrame:
    """One row per live account of the mirror, described by the mirror and by the deltas
    with a smaller batch id than ``before_batch``."""
    disabled = ~is_enabled(parse_mask("userAccountControl"))
    latest = (
        valid_entries(delta_entries(entries))
        .where(F.col("batch_id") < before_batch)
        .groupBy(account_key().alias("username"))
        .agg(F.max(F.struct("batch_id", "whenChanged", disabled.alias("disabled"))).alias("latest"))
    )
    before = ~F.coalesce(F.col("is_active"), F.lit(True))
    now = F.coalesce(F.col("latest.disabled"), before)
    return live_accounts(mirror).join(latest, "username", "left").select(
        "username",
        "department",
        F.col("latest").isNotNull().cast("double").alias("touched"),
        (now & ~before).cast("double").alias("newly_disabled"),
        before.cast("double").alias("disabled_before"),
        F.col("manager").isNotNull().cast("double").alias("has_manager"),
    )


def with_removals(features: DataFrame, entries: DataFrame, full_batch: int) -> DataFrame:
    """``features`` with ``label``: 1 for accounts that are missing from that full export, else 0."""
    listed = entries.where((F.col("batch_kind") == "full") & (F.col("batch_id") == full_batch))
    listed = listed.select(account_key().alias("username")).distinct().withColumn("listed", F.lit(True))
    return features.join(listed, "username", "left").withColumn("label", F.col("listed").isNull().cast("double")).drop("listed")


def fit_leaver_model(labelled: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """A logistic regression of ``label`` on the account features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=reg_param, maxIter=50)]).fit(labelled)


def full_batches(entries: DataFrame) -> tuple[int, int]:
    """The last full export but one, and the last."""
    batches = entries.where(F.col("batch_kind") == "full").select("batch_id").distinct()
    newest = [r.batch_id for r in batches.where("batch_id IS NOT NULL").orderBy(F.desc("batch_id")).limit(2).collect()]
    if len(newest) < 2:
        raise ValueError("the leaver model needs two full exports: one to learn from, one to score before")
    return newest[1], newest[0]


def leaver_risk(mirror: DataFrame, entries: DataFrame) -> DataFrame:
    """Live accounts (``username``, ``department``) with their ``risk`` of being missing from the
    newest full export, highest first."""
    past, newest = full_batches(entries)
    model = fit_leaver_model(with_removals(account_features(mirror, entries, past), entries, past))
    return (
        model.transform(account_features(mirror, entries, newest))
        .select("username", "department", vector_to_array("probability")[1].alias("risk"))
        .orderBy(F.desc("risk"), F.asc("username"))
    )
