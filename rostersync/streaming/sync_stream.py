"""Applying the directory export feed to the mirror as a stream.

The stream only stages what arrives: an export batch may be spread over several
micro-batches, and a full export may tombstone accounts only once its listing is
whole. ``apply_staged`` then applies the batches in ascending ``batch_id``, all in one
pass over their entries: it works out what each account's row holds after every batch
that changes it. Every batch adds one mirror version labelled with its id, so after a
crash the run goes on with the next one.

Staging is idempotent per epoch. Rows of a batch that was applied before they
arrived are never merged out of order; they are quarantined under ``late``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersync.operators.entries import rejected_entries
from rostersync.operators.history import mirror_history
from rostersync.schema import ENTRY_SCHEMA
from rostersync.sources.store import (
    MirrorStore,
    complete_attempts,
    read_once,
    stored_partitions,
    write_once,
)


def make_batch_writer(store: MirrorStore):
    """The ``foreachBatch`` function that stages micro-batches in ``store``."""

    def write(micro: DataFrame, epoch_id: int) -> None:
        epoch = f"epoch={epoch_id:012d}"
        if staged_epoch(store, epoch):
            return
        write_once(micro.transform(rejected_entries), f"{store.root}/rejects/{epoch}")
        is_late = F.concat(F.lit("b"), F.col("batch_id")).isin(sorted(_applied(store)))
        late = F.coalesce(is_late, F.lit(False))
        write_once(micro.where(late), f"{store.root}/late/{epoch}")
        write_once(micro.where(~late), f"{store.root}/staged/{epoch}", "batch_id", "batch_kind")

    return write


def _applied(store: MirrorStore) -> set[str]:
    """Labels of the export batches that are part of the mirror."""
    return {v.rsplit("-", 1)[-1] for v in store.versions()}


def staged_epoch(store: MirrorStore, epoch: str) -> bool:
    """Whether a micro-batch was staged completely before."""
    return epoch in complete_attempts(store.spark, f"{store.root}/staged")


def staged_batches(store: MirrorStore) -> dict[int, str]:
    """Id and kind of every staged export batch, in order. Reads no rows."""
    found: dict[int, str] = {}
    for path in complete_attempts(store.spark, f"{store.root}/staged").values():
        for batch_id, kind in stored_partitions(store.spark, path):
            found[int(batch_id)] = max(kind, found.get(int(batch_id), kind))
    return dict(sorted(found.items()))


def read_staged(store: MirrorStore, batch_ids: list[int]) -> DataFrame:
    """The staged entries of some export batches. They are stored by batch, so no others are read."""
    staged = read_once(store.spark, f"{store.root}/staged", ENTRY_SCHEMA, partitioned=True)
    return staged.where(F.col("batch_id").isin(batch_ids))


def apply_staged(store: MirrorStore, initial_mirror: DataFrame | None = None, up_to: int | None = None) -> list[int]:
    """Apply the staged export batches that the mirror lacks, in order; returns their ids.

    Call it when the batches are whole: after an available-now run, or in a continuous
    one with ``up_to`` set to the newest batch that is known to be complete.
    """
    applied = _applied(store)
    todo = [b for b in staged_batches(store) if f"b{b}" not in applied and (up_to is None or b <= up_to)]
    if not todo:
        return []
    latest = store.latest()
    current = store.read(latest) if latest else initial_mirror
    if current is None:
        raise ValueError("no mirror to apply the feed to")
    store.write_run(mirror_history(read_staged(store, todo), current), [f"b{b}" for b in todo])
    return todo


def sync_stream(
    spark: SparkSession,
    source: str,
    store: MirrorStore,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start staging the export files in ``source`` for ``store``; see ``apply_staged``.

    Progress is kept in ``checkpoint``; starting again with the same checkpoint
    resumes after the last committed micro-batch. With ``available_now`` the
    stream processes what is there and stops.
    """
    reader = spark.readStream.schema(ENTRY_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.load(source)
        .writeStream.foreachBatch(make_batch_writer(store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
