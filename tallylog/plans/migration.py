"""Migrate a retired deployment's state from auto-generated to explicit names for the main job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.binary import decode_text
from tallylog.operators.counts import (
    sum_by_key,
    join_previous_counts,
    count_by,
    decode_counts,
    get_invalid_count_records,
)
from tallylog.operators.joins import as_of_join
from tallylog.operators.renames import apply_explicit_renames
from tallylog.operators.upserts import LOG_ORDER, build_snapshot
from tallylog.plans.bookings import BOOKING_FORMAT, booked_deliveries
from tallylog.plans.changelogs import migrate_log
from tallylog.plans.deployment import Deployment
from tallylog.plans.item_counts import COUNT_STORE
from tallylog.plans.live_counts import APP_ID, NAMES, deploy, stream_inputs
from tallylog.plans.lookups import read_inputs
from tallylog.plans.reference_table import REFERENCE_STORE
from tallylog.plans.saved_state import SavedState
from tallylog.sources.output import Output
from tallylog.sources.tables import POSITION, read_table
from tallylog.streaming.enrichment import Names

# Auto-generated state names in use when the retired deployment stopped.
OLD_NAMES = Names(
    join_handoff="auto-rekey-0000000002",
    table_store="auto-table-0000000004",
    group_handoff="auto-group-0000000014",
    count_store="auto-count-0000000014",
)
OLD_CLICK_STORE = "auto-count-0000000006"

COUNT_QUARANTINE = "count_quarantine"

# When several stores are merged under one name, the old store name breaks ties on equal offsets.
_MERGED_ORDER = (*LOG_ORDER, "old_store")


def filter_by_store(changelog: DataFrame, store: str) -> DataFrame:
    """Return the changelog records for one store."""
    return changelog.filter(F.col("store") == store)


def get_stored_counts(
    records: DataFrame, key: str, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the final counts in a count store's changelog, as ``key`` and ``n``."""
    snapshot = build_snapshot(
        decode_counts(records).select("msg_key", "msg_value", *order), order=order
    )
    return snapshot.select("msg_key", "msg_value").toDF(key, "n")


def get_stored_items(records: DataFrame, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Return the final entries in a reference store's changelog, as text and without offsets."""
    snapshot = build_snapshot(
        records.select("msg_key", "msg_value", *order), order=order
    )
    return snapshot.select("msg_key", decode_text("msg_value").alias("msg_value"))


def migrate_state(
    spark: SparkSession, tables: str, out: Output, with_handoffs: bool = False
) -> SavedState:
    """Write the old changelogs under their explicit names, and rebuild both stores from them.

    ``with_handoffs`` also counts the bookings that were in flight when the old job stopped.
    """
    changelog = read_table(spark, tables, "store_changelog")
    renames = read_table(spark, tables, "store_renames")
    migrated = migrate_log(changelog, renames, out, "migrated_changelog")
    out.save(
        COUNT_QUARANTINE,
        get_invalid_count_records(filter_by_store(migrated, COUNT_STORE)),
    )
    state = _rebuild_state(migrated)
    if not with_handoffs:
        return state
    handoffs = apply_explicit_renames(
        read_table(spark, tables, "handoff_log"), renames, "stage"
    )
    return replace(
        state, counts=_drain_in_flight(handoffs, NAMES, state, out).select("item", "n")
    )


def migrate_deliveries_to_named_state(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate the old state, check that none of it was lost, and run the main job from it."""
    deployment = Deployment(spark, output, APP_ID)
    job = deploy(deployment, *stream_inputs(spark, tables))
    migrate_state(spark, tables, deployment.out).seed(job)
    _load_old_state(spark, tables).require_held_by(job)
    migrated_counts = deployment.counts_so_far("carried", "item")
    job.drain()
    return join_previous_counts(
        deployment.updates.latest("item"), migrated_counts, "carried"
    )


def state_loss_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Report the counts and matches each item would lose on a cold start without migrated state."""
    old_state = _load_old_state(spark, tables)
    booking_log, reference_log = read_inputs(spark, tables)

    def with_migrated_flag(entries: DataFrame, migrated: bool) -> DataFrame:
        value = F.struct(
            F.col("msg_value").alias("item"), F.lit(migrated).alias("migrated")
        )
        return entries.withColumn("msg_value", value)

    joined = as_of_join(
        booking_log,
        with_migrated_flag(reference_log, migrated=False),
        "delivery_id",
        "entry",
        prepare=booked_deliveries,
        initial=with_migrated_flag(old_state.references, migrated=True),
    )
    match_counts = (
        joined.select("entry.*")
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.count_if(~F.col("migrated")).alias("n_cold"),
            F.count_if("migrated").alias("lost_matches"),
        )
    )
    impact = sum_by_key(
        "item", match_counts, old_state.counts.withColumnRenamed("n", "lost_history")
    )
    total = (F.col("n_cold") + F.col("lost_history") + F.col("lost_matches")).alias(
        "n_migrated"
    )
    return impact.select("item", total, "n_cold", "lost_history", "lost_matches")


def handoff_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the binary bookings in a stopped job's hand-offs, with status none, ok or invalid."""
    decoded = _decode_handoffs(read_table(spark, tables, "handoff_log"))
    return decoded.select(
        "stage", "part_no", "seq", "msg_key", "status", *BOOKING_FORMAT.columns
    )


def handoff_migrate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate unconsumed hand-off records from auto-generated to explicit names."""
    handoffs = read_table(spark, tables, "handoff_log")
    renames = read_table(spark, tables, "store_renames")
    written = migrate_log(
        handoffs, renames, Output(spark, output), "migrated_handoffs", "stage"
    )
    value_hex = F.hex("msg_value").alias("value_hex")
    return written.select("stage", "old_stage", *POSITION, "msg_key", value_hex)


def handoff_drain(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Process the bookings that were in flight when the retired deployment stopped."""
    out = Output(spark, output)
    changelog = read_table(spark, tables, "store_changelog")
    count_records = filter_by_store(changelog, OLD_NAMES.count_store)
    out.save(COUNT_QUARANTINE, get_invalid_count_records(count_records))
    state = SavedState(
        get_stored_items(filter_by_store(changelog, OLD_NAMES.table_store)),
        get_stored_counts(count_records, "item"),
    )
    return _drain_in_flight(
        read_table(spark, tables, "handoff_log"), OLD_NAMES, state, out
    )


def _drain_in_flight(
    handoffs: DataFrame, names: Names, state: SavedState, out: Output
) -> DataFrame:
    """Write each item's stored (``carried``), in-flight (``drained``) and total (``n``) counts."""
    in_flight = handoffs.filter(
        F.col("stage").isin(names.join_handoff, names.group_handoff)
    )
    reason = F.coalesce("reason", F.when(F.col("msg_key").isNull(), "no_key"))
    decoded = _decode_handoffs(in_flight).withColumn("reason", reason)
    key_columns = ["stage", "msg_key"]
    with out.quarantining(
        "handoff_quarantine", decoded, handoffs.columns, key_columns
    ) as valid:
        # Pre-aggregate to one row per key so that hot keys do not skew the join.
        pending_counts = count_by(valid, *key_columns).join(
            state.references, "msg_key", "left"
        )
        item = F.when(F.col("stage") == names.join_handoff, F.col("msg_value"))
        drained = pending_counts.select(item.otherwise(F.col("msg_key")), "n").toDF(
            "item", "drained"
        )
        counts = sum_by_key(
            "item", state.counts.withColumnRenamed("n", "carried"), drained.dropna()
        )
        return out.save(
            "item_counts", counts.withColumn("n", F.col("carried") + F.col("drained"))
        )


def _load_old_state(spark: SparkSession, tables: str) -> SavedState:
    """Rebuild both stores directly from the retired deployment's original changelogs."""
    changelog = read_table(spark, tables, "store_changelog")
    return _rebuild_state(
        apply_explicit_renames(changelog, read_table(spark, tables, "store_renames"))
    )


def _rebuild_state(renamed_changelog: DataFrame) -> SavedState:
    return SavedState(
        get_stored_items(
            filter_by_store(renamed_changelog, REFERENCE_STORE), _MERGED_ORDER
        ),
        get_stored_counts(
            filter_by_store(renamed_changelog, COUNT_STORE), "item", _MERGED_ORDER
        ),
    )


def _decode_handoffs(handoffs: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("reason").isNull(), "ok")
        .when(F.col("reason").isin("no_value", "blank"), "none")
        .otherwise("invalid")
    )
    return BOOKING_FORMAT.parse(handoffs, decode_text("msg_value")).withColumn(
        "status", status
    )
