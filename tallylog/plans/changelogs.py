"""Jobs that process the changelogs and backups of all state stores in a deployment."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators.changelogs import (
    STORE_KEY,
    Partitioner,
    by_key_checksum,
    find_backup_mismatches,
    compact_changelog,
    count_orphaned_keys,
    rebuild_stores,
    repartition,
    restore_from_backup,
)
from tallylog.operators.counts import count_by, decode_counts
from tallylog.operators.joins import broadcast_if_small
from tallylog.operators.offsets import count_records
from tallylog.operators.reconcile import require_same_state
from tallylog.operators.renames import (
    AUTOMATIC_PREFIX,
    filter_explicit_renames,
    resolve_rename_chains,
    apply_explicit_renames,
    with_final_name,
)
from tallylog.operators.upserts import LOG_ORDER
from tallylog.sources.output import Output
from tallylog.sources.scratch import scratch_scope
from tallylog.sources.tables import POSITION, read_table


def _changelog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "store_changelog")


def _read_renames(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "store_renames")


def _value_hex() -> Column:
    return F.hex("msg_value").alias("value_hex")


def migrate_log(
    log: DataFrame, renames: DataFrame, out: Output, table: str, name: str = "store"
) -> DataFrame:
    """Apply explicit renames to the values in column ``name``, write the log, and verify counts."""
    written = out.save_per_name(table, apply_explicit_renames(log, renames, name), name)
    actual_counts = count_by(written, F.col(f"old_{name}").alias(name))
    require_same_state(table, count_by(log, name), actual_counts, name, "n")
    return written


def changelog_migrate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate changelogs from auto-generated store names to explicit ones, including tombstones."""
    changelog = _changelog(spark, tables)
    renames = _read_renames(spark, tables)
    written = migrate_log(
        changelog, renames, Output(spark, output), "migrated_changelog"
    )
    return written.select("store", "old_store", *POSITION, "msg_key", _value_hex())


def changelog_repartition(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    place: Partitioner = by_key_checksum,
    *,
    partitions: int = 32,
) -> DataFrame:
    """Repartition each store's changelog into ``partitions`` partitions, preserving per-key order.

    ``place`` maps a key to its partition. Per-store record counts are verified against the source.
    """
    changelog = _changelog(spark, tables)
    table = "repartitioned_changelog"
    with scratch_scope():
        repartitioned = repartition(changelog, partitions, place)
        written = Output(spark, output).save_per_name(
            table, repartitioned, "store", "part_no"
        )
    expected_counts = count_records(changelog, "store")
    require_same_state(table, expected_counts, count_by(written, "store"), "store", "n")
    position_cols = "part_no", "seq", "old_part_no", "old_seq"
    return written.select("store", *position_cols, "ts", "msg_key", _value_hex())


def changelog_rebuild(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rebuild the final state of every store from its changelog."""
    state = rebuild_stores(_changelog(spark, tables))
    written = Output(spark, output).save_per_name("stores", state)
    return written.select(*STORE_KEY, _value_hex(), "seq")


def changelog_rebuild_to_cut(
    spark: SparkSession,
    tables: str,
    *,
    cut: datetime = datetime(2024, 2, 20, 12, tzinfo=UTC),
) -> DataFrame:
    """Rebuild every store as of the cutoff time ``cut`` by replaying a prefix of each partition."""
    return rebuild_stores(_changelog(spark, tables), before=cut).select(
        *STORE_KEY, _value_hex(), "seq"
    )


def changelog_compact(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    horizon: datetime = datetime(2024, 2, 27, tzinfo=UTC),
) -> DataFrame:
    """Write a compacted changelog, dropping superseded records older than ``horizon``."""
    compacted = compact_changelog(_changelog(spark, tables), horizon)
    written = Output(spark, output).save_per_name("compacted_changelog", compacted)
    return written.select("store", *POSITION, "msg_key", _value_hex())


def store_restore_from_backup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Restore stores from their backups and apply newer changelog records."""
    restored = restore_from_backup(
        read_table(spark, tables, "store_backup"), _changelog(spark, tables)
    )
    written = Output(spark, output).save_per_name("restored_stores", restored)
    return written.select("store", "part_no", "msg_key", _value_hex(), "origin")


def state_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile backups against the changelog and report missing, extra or changed keys."""
    mismatches = find_backup_mismatches(
        read_table(spark, tables, "store_backup"), _changelog(spark, tables)
    )
    return mismatches.select(
        "store",
        "part_no",
        "msg_key",
        "status",
        F.hex("expected").alias("expected_hex"),
        F.hex("actual").alias("backup_hex"),
    )


def store_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Report record counts, live keys, bytes and naming status per store for migration planning."""
    size = F.length("msg_value").alias("size")
    records = _changelog(spark, tables).select(*STORE_KEY, *POSITION, size).distinct()
    key_stats = records.groupBy(*STORE_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("size")).alias("deletes"),
        F.max(F.struct(*LOG_ORDER, "size"))["size"].alias("live_size"),
        F.max("ts").alias("last_ts"),
    )
    store_stats = key_stats.groupBy("store").agg(
        F.sum("records").alias("records"),
        F.sum("deletes").alias("deletes"),
        F.count("live_size").alias("live_keys"),
        F.zeroifnull(F.sum(F.octet_length("msg_key") + F.col("live_size"))).alias(
            "live_bytes"
        ),
        F.max("last_ts").alias("last_ts"),
    )
    status = (
        F.when(~F.col("store").startswith(AUTOMATIC_PREFIX), "explicit")
        .when(F.col("new_name").isNotNull(), "planned")
        .otherwise("orphaned")
    )
    planned_renames = filter_explicit_renames(_read_renames(spark, tables))
    joined = store_stats.join(
        planned_renames, F.col("store") == F.col("old_name"), "left"
    )
    return joined.select("store", status.alias("status"), *store_stats.columns[1:])


def store_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each store's rename chain and count the keys that appear in no successor store."""
    rename_chains = broadcast_if_small(
        resolve_rename_chains(_read_renames(spark, tables))
    )
    stores = with_final_name(
        count_orphaned_keys(_changelog(spark, tables), rename_chains), rename_chains
    )
    return stores.select(
        "store",
        "final_name",
        F.array_size("later_names").alias("hops"),
        "live_keys",
        F.when(F.col("final_name").isNotNull(), F.col("stranded_keys")).alias(
            "stranded_keys"
        ),
    )


def recover_lost_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recover counts lost to accidental renames by summing all generations of each count store.

    Stores with cyclic rename chains have no final name. They are listed in ``cyclic_stores``.
    """
    out = Output(spark, output)
    rename_chains = broadcast_if_small(
        resolve_rename_chains(_read_renames(spark, tables))
    )
    is_count_store = F.col("store").startswith(f"{AUTOMATIC_PREFIX}count-")
    records = _changelog(spark, tables).filter(is_count_store)
    cyclic_stores = (
        records.join(rename_chains.filter("endless"), "store", "left_semi")
        .select("store")
        .distinct()
    )
    out.save("cyclic_stores", cyclic_stores)

    recovered = (
        with_final_name(rebuild_stores(decode_counts(records)), rename_chains)
        .filter(F.col("final_name").isNotNull())
        .groupBy("final_name", "msg_key")
        .agg(
            F.sum("msg_value").alias("n"), F.count("*").cast("int").alias("generations")
        )
    )
    return out.save_per_name("recovered_counts", recovered, "final_name")
