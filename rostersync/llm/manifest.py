"""A hash tree over a data set, by which any one row can be checked on its own.

Each row is a leaf. Every run of consecutive nodes is hashed to one node of the next level,
first within each source, then over the sources, up to a single root. A row and the hashes
beside its way up give the root again, unless the row has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.operators.sizing import bounded_broadcast
from rostersync.sources.store import shared_work_dir

#: Nodes in a run.
FAN_OUT = 16
_PARTITION_BITS = 33


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    marked = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(m, F.lit("-")) for m in marked)), 256)


def _numbered(nodes: DataFrame, group: str, *order: str) -> DataFrame:
    """``nodes`` with ``tree`` (a number for each ``group``, ascending with it), ``at`` (place in
    the group, from 0) and ``size`` (of the group).

    The order is spread over all tasks: a place is counted within its partition of the sorted
    nodes, and what the group has in earlier partitions is added.
    """
    nodes = nodes.sort(group, *order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("place", _PARTITION_BITS)
    counts = nodes.groupBy(F.col(group).alias("of"), partition.alias("partition"))
    counts = counts.agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    starts = counts.select(
        "of",
        "partition",
        (F.sum("n").over(whole.orderBy("partition")) - F.col("n") - F.col("first")).alias("shift"),
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("of")) & (partition == F.col("partition"))
    joined = nodes.join(bounded_broadcast(starts), same)
    return joined.withColumn("at", F.col("place") + F.col("shift")).drop("place", "of", "partition", "shift")


def _with_siblings(level: DataFrame) -> DataFrame:
    """``level`` with the number of each node's ``run`` and the digests ``before`` and ``after`` it there."""
    level = level.withColumn("run", F.floor(F.col("at") / FAN_OUT))
    slot = F.col("at") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("run") * FAN_OUT)
    # Runs are small and many, so no task gets more than its share of a large tree.
    run = Window.partitionBy("tree", "run").orderBy("at")
    earlier = [F.when(slot >= i, F.lag("digest", i).over(run)) for i in reversed(range(1, FAN_OUT))]
    later = [F.when(slot + i < length, F.lead("digest", i).over(run)) for i in range(1, FAN_OUT)]
    return level.select("*", F.concat_ws("", *earlier).alias("before"), F.concat_ws("", *later).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels (``tree``, ``at``, ``size``, ``digest``) above the leaves, up to one node a tree, after them.

    A tree that is down to one node hands it on unchanged.
    """
    levels = [leaves]
    tallest = leaves.agg(F.max("size")).first()[0] or 1
    while tallest > 1 or len(levels) == 1:
        parent = F.when(F.col("size") == 1, F.col("digest")).otherwise(F.sha2(F.concat("digest", "after"), 256))
        first = _with_siblings(levels[-1].select("tree", "at", "size", "digest")).where(F.col("at") % FAN_OUT == 0)
        size = F.ceil(F.col("size") / FAN_OUT)
        levels.append(first.select("tree", F.col("run").alias("at"), size.alias("size"), parent.alias("digest")).checkpoint())
        tallest = -(-tallest // FAN_OUT)
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the other columns of their tree's row in ``tops`` (``tree``, ``proof``, ...),
    and its ``proof`` after the siblings on the way up from the leaf."""
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        joined = _with_siblings(level).join(above.withColumnRenamed("proof", "rest"), ["tree", "run"])
        step = F.array(F.struct("before", "after"))
        proof = F.when(F.col("size") > 1, F.concat(step, "rest")).otherwise(F.col("rest"))
        found = joined.withColumn("proof", proof).drop("run", "before", "after", "rest")
        above = found.select("tree", F.col("at").alias("run"), "proof", *carried)
    return found


def manifest(leaves: DataFrame) -> DataFrame:
    """The hash tree over ``leaves`` (``source``, ``doc_id``, ``leaf``), by source and id.

    Adds ``subroot`` (of the source), ``root`` (of all) and ``proof``: for each level the
    digests ``before`` and ``after`` the leaf's ancestor in its run. Other columns are kept. A NULL
    source is a source of its own and comes first; a NULL id comes first in its source. Rows
    that repeat an id are leaves of their own, ordered by digest.
    """
    shared_work_dir(leaves.sparkSession)
    own = [F.col(c).alias(f"own_{c}") for c in leaves.columns]
    nodes = leaves.select(*own, F.col("leaf").alias("digest"))
    levels = _levels(_numbered(nodes, "own_source", "own_doc_id", "digest").checkpoint())

    subroots = levels[-1].select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "digest")
    tops = _levels(_numbered(subroots, "all", "source_tree").checkpoint())
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    sources = _proofs(tops, tops[-1].select("tree", F.col("digest").alias("root"), no_proof.alias("proof")))
    sources = sources.select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    # Only now are the siblings of the leaves put together: they are ten times as long as the leaves.
    proven = _proofs(levels, sources)
    return proven.select(*(F.col(f"own_{c}").alias(c) for c in leaves.columns), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def verify_copies(docs: DataFrame) -> DataFrame:
    """Checks the text of each document in a copy of the data set against the manifest of the original.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and, as found in the copy,
    ``received_text``. Per row: the ``leaf``, ``subroot``, ``root`` and a digest of the ``proof`` of the
    original; ``folded_root``, which the copy leads to; and whether it is the root (``verified``).
    """
    shared_work_dir(docs.sparkSession)
    described = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    received = F.when(F.col("text").eqNullSafe(F.col("received_text")), None)
    leaves = docs.select(
        "source",
        "doc_id",
        leaf_digest(*described, F.col("text")).alias("leaf"),
        received.otherwise(leaf_digest(*described, F.col("received_text"))).alias("received"),
    ).checkpoint()
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return (
        manifest(leaves)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            F.sha2(siblings, 256).alias("proof_sha256"),
            folded(F.coalesce("received", "leaf"), F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
