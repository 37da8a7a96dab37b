"""Rebuild, roll back, compact and restore state stores from their changelogs.

A changelog is an upsert log with a ``store`` column; each store is an independent log. Values are
never decoded here.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import instant
from tallylog.operators.joins import broadcast_if_small
from tallylog.operators.reconcile import reconcile
from tallylog.operators.running import with_row_number
from tallylog.operators.upserts import LOG_ORDER, build_snapshot, get_latest_records
from tallylog.sources.scratch import materialize

STORE_KEY = ["store", "msg_key"]
_PARTITION_COLUMNS = ["store", "part_no"]
_PARTITION_AND_KEY_COLUMNS = [*_PARTITION_COLUMNS, "msg_key"]

Partitioner = Callable[[Column, int], Column]


def by_key_checksum(key: Column, partitions: int) -> Column:
    """Return the default partition: unsigned CRC-32 of the UTF-8 key, modulo ``partitions``."""
    return F.crc32(key.cast("string").cast("binary")) % partitions


def rebuild_stores(changelog: DataFrame, before: datetime | None = None) -> DataFrame:
    """Rebuild every store from the latest record for each key.

    With ``before``, replay of each partition stops at its first record at or after that time.
    Later offsets are ignored even if their timestamps are older, so the result is a state the
    store actually had.
    """
    if before is not None:
        past_cutoff = changelog.filter(F.col("ts") >= instant(before))
        stop_offsets = broadcast_if_small(
            past_cutoff.groupBy(*_PARTITION_COLUMNS).agg(F.min("seq").alias("stop"))
        )
        should_replay = F.col("stop").isNull() | (F.col("seq") < F.col("stop"))
        changelog = (
            changelog.join(stop_offsets, _PARTITION_COLUMNS, "left")
            .filter(should_replay)
            .drop("stop")
        )
    return build_snapshot(changelog.drop("ts"), STORE_KEY)


def compact_changelog(changelog: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep distinct records from ``cutoff`` on, and older ones only if latest for their key."""
    is_recent = F.col("ts") >= instant(cutoff)
    compacted = get_latest_records(changelog, STORE_KEY).filter(~is_recent)
    return changelog.filter(is_recent).distinct().unionByName(compacted)


def repartition(
    changelog: DataFrame, partitions: int, partitioner: Partitioner = by_key_checksum
) -> DataFrame:
    """Deduplicate records, partition them by key with ``partitioner`` and assign a new ``seq``.

    Offsets in each store partition are consecutive from 0 and follow the original record order,
    which is preserved in ``old_seq`` and ``old_part_no``. Large partitions are numbered in parallel.
    """
    if partitions < 1:
        raise ValueError("There must be at least one partition")
    part_no = partitioner(F.col("msg_key"), partitions).cast("long")
    range_error = F.raise_error(
        f"A key was not placed in a partition from 0 to {partitions - 1}"
    )
    part_no = F.when(part_no.between(0, partitions - 1), part_no).otherwise(range_error)
    column_renames = {name: f"old_{name}" for name in LOG_ORDER}
    partitioned = (
        changelog.distinct()
        .withColumnsRenamed(column_renames)
        .withColumn("part_no", part_no)
    )
    numbered = with_row_number(
        materialize(partitioned),
        _PARTITION_COLUMNS,
        list(column_renames.values()),
        "seq",
    )
    return numbered.withColumn("seq", F.col("seq") - 1)


def restore_from_backup(backup: DataFrame, changelog: DataFrame) -> DataFrame:
    """Replay the changelog onto backed-up stores, returning each key's value and ``origin``.

    A partition with no recorded backup offset is rebuilt entirely from the changelog.
    """
    backup_offsets = _get_backup_offsets(backup)
    valid_backup = backup.join(
        backup_offsets.filter(F.col("mark").isNotNull()),
        _PARTITION_COLUMNS,
        "left_semi",
    )
    new_records = _with_backup_offsets(changelog, backup_offsets).filter(
        "mark IS NULL OR seq > mark"
    )
    # Backup rows have a null seq, which sorts before every offset.
    combined = new_records.select(
        *_PARTITION_AND_KEY_COLUMNS, "msg_value", "seq"
    ).unionByName(
        valid_backup.select(*_PARTITION_AND_KEY_COLUMNS, "msg_value"),
        allowMissingColumns=True,
    )
    origin = F.when(F.col("seq").isNull(), "backup").otherwise("changelog")
    restored = build_snapshot(combined, _PARTITION_AND_KEY_COLUMNS)
    return restored.select(
        *_PARTITION_AND_KEY_COLUMNS, "msg_value", origin.alias("origin")
    )


def find_backup_mismatches(backup: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return keys where the backup differs from the changelog replayed to the backup offset."""
    covered_records = _with_backup_offsets(
        changelog, _get_backup_offsets(backup)
    ).filter("mark IS NULL OR seq <= mark")
    expected = build_snapshot(
        covered_records.select(*_PARTITION_AND_KEY_COLUMNS, "seq", "msg_value"),
        _PARTITION_AND_KEY_COLUMNS,
    )
    return reconcile(expected, backup, _PARTITION_AND_KEY_COLUMNS, "msg_value")


def count_orphaned_keys(changelog: DataFrame, rename_chains: DataFrame) -> DataFrame:
    """Count each store's ``live_keys`` and, as ``stranded_keys``, those in no successor store.

    ``rename_chains`` holds the ``later_names`` of each renamed store. A store whose successors
    have no records was never reset, so it has no orphaned keys.
    """
    is_live = F.col("msg_value").isNotNull().alias("live")
    latest_records = get_latest_records(
        changelog.select(*STORE_KEY, *LOG_ORDER, is_live), STORE_KEY
    )
    # The collected list is bounded: at most one entry per store for each key.
    stores_per_key = F.collect_list(F.struct("store", "live")).alias("holders")
    keys = (
        latest_records.groupBy("msg_key")
        .agg(stores_per_key)
        .select(F.inline("holders"), "holders")
    )
    is_orphan_candidate = F.col("live") & ~F.arrays_overlap(
        "holders.store", "later_names"
    )
    store_counts = (
        keys.join(rename_chains, "store", "left")
        .groupBy("store")
        .agg(
            F.count_if("live").alias("live_keys"),
            F.count_if(is_orphan_candidate).alias("unseen"),
        )
    )

    stores_with_records = changelog.select(F.col("store").alias("later")).distinct()
    successors = rename_chains.select("store", F.explode("later_names").alias("later"))
    reset_stores = successors.join(stores_with_records, "later").select(
        "store", F.lit(True).alias("reset")
    )
    orphan_count = (
        F.when(F.col("reset"), F.col("unseen")).otherwise(0).alias("stranded_keys")
    )
    return store_counts.join(reset_stores.distinct(), "store", "left").select(
        "store", "live_keys", orphan_count
    )


def _get_backup_offsets(backup: DataFrame) -> DataFrame:
    return broadcast_if_small(
        backup.groupBy(*_PARTITION_COLUMNS).agg(F.max("upto_seq").alias("mark"))
    )


def _with_backup_offsets(changelog: DataFrame, backup_offsets: DataFrame) -> DataFrame:
    backed_up = changelog.join(backup_offsets.select("store"), "store", "left_semi")
    return backed_up.join(backup_offsets, _PARTITION_COLUMNS, "left")
