"""Store the latest value per key of an upsert stream as Parquet under a stable name.

Spark's keyed state would route all rows for a key to a single task and through Python. Storing the
table in files lets each micro-batch use the batch joins, which split hot keys and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylog.errors import StateMismatchError
from tallylog.operators.joins import bloom_prefilter
from tallylog.operators.upserts import (
    LOG_ORDER,
    build_snapshot,
    filter_keyed_records,
    get_latest_records,
)
from tallylog.streaming.application import Application, NamedState, require_columns
from tallylog.streaming.batch_table import SEED_BATCH, BatchTable
from tallylog.streaming.snapshots import Snapshots

SNAPSHOT_SETTING = "spark.tallylog.tableStore.snapshotEvery"
FILE_ROWS_SETTING = "spark.tallylog.tableStore.rowsPerFile"
SMALL_SETTING = "spark.tallylog.tableStore.smallBytes"

_FEW_KEYS = 100_000
# At this many keys per megabyte, the Bloom filter has a false positive rate of about 1%.
_KEYS_PER_MEGABYTE = 300_000
_MAX_FILTER_MEGABYTES = 32
# Costs of opening a batch and of sorting and writing one byte, both in equivalent bytes read.
_OPEN_COST, _REWRITE_COST = 1 << 20, 4


class TableStore:
    """A changelog of each batch's latest record per key, with periodic sorted snapshots.

    A merge writes only the incoming batch. A read combines the latest snapshot, or the requested
    part of it, with all later batches. A new snapshot is written once the cumulative cost of
    rereading those batches reaches the cost of compaction. Offsets and tombstones are retained,
    so a late or duplicate record cannot overwrite a newer value or restore a deleted key.
    """

    KIND = "table store"

    def __init__(self, state: NamedState):
        self.state = state
        self.schema = StructType.fromDDL(
            "msg_key {key_type}, msg_value {value_type}, seq BIGINT, part_no BIGINT".format_map(
                state.definition
            )
        )
        conf = state.folder.spark.conf
        self._snapshot_every = int(conf.get(SNAPSHOT_SETTING, "500"))
        self._small_bytes = int(conf.get(SMALL_SETTING, str(16 << 20)))
        rows_per_file = int(conf.get(FILE_ROWS_SETTING, "500000"))
        self._changelog = BatchTable(state.folder / "changelog", self.schema)
        self._snapshots = Snapshots(state.folder, self.schema, rows_per_file)

    @classmethod
    def declare(
        cls,
        app: Application,
        name: str,
        upsert_schema: StructType,
        source: NamedState | str | None = None,
        **rules: str,
    ) -> TableStore:
        """Register the store ``name`` with its upsert schema, ``source`` and merge ``rules``."""
        state = app.claim(
            name,
            kind=cls.KIND,
            key_type=upsert_schema["msg_key"].dataType.simpleString(),
            value_type=upsert_schema["msg_value"].dataType.simpleString(),
            source=source,
            **rules,
        )
        return cls(state)

    @classmethod
    def open(cls, app: Application, name: str) -> TableStore:
        """Open the existing store ``name`` for reading."""
        return cls(app.find(name, cls.KIND))

    def check_seed(self, seed_df: DataFrame) -> None:
        """Reject seed data if its key/value schema differs or the store already ran unseeded."""
        require_columns(self.state.name, seed_df, self.schema.fields[:2])
        if not self.has(SEED_BATCH) and self.last_batch() is not None:
            raise StateMismatchError(
                f"{self.state.name} has already run without starting entries"
            )

    def seed(self, seed_df: DataFrame) -> None:
        """Initialize the store from ``msg_key`` and ``msg_value``. Reseeding is a no-op.

        Include ``seq`` and ``part_no`` only if they are offsets in the log the store will consume.
        Any upsert overrides a seed record that has no offset.
        """
        self.check_seed(seed_df)
        self._changelog.append(seed_df.to(self.schema), SEED_BATCH)

    def merge(self, upserts_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of upserts idempotently. Batch IDs must be consecutive, starting at 0."""
        self._changelog.append(
            get_latest_records(
                filter_keyed_records(upserts_df).select(*self.schema.names)
            ),
            batch_id,
        )
        base_ids, delta_ids = self._parts(batch_id)
        read_cost = sum(
            (self._changelog.size(n) + _OPEN_COST) * (batch_id - n) for n in delta_ids
        )
        should_compact = read_cost >= _REWRITE_COST * max(
            self._bytes(base_ids, delta_ids), self._small_bytes
        )
        if (
            should_compact
            or batch_id - max(base_ids, default=SEED_BATCH) >= self._snapshot_every
        ):
            self._snapshots.take(self.records(batch_id), batch_id)
            # Retain the previous snapshot, since this batch's join may still be reading it.
            self._snapshots.discard_own(before=max(base_ids, default=0))

    def put(self, records_df: DataFrame, batch_id: int) -> None:
        """Like :meth:`merge`, but for records without offsets. Later batches take precedence."""
        offset_cols = {
            "seq": F.lit(batch_id).cast("long"),
            "part_no": F.lit(0).cast("long"),
        }
        self.merge(records_df.withColumns(offset_cols), batch_id)

    def has(self, batch_id: int) -> bool:
        return self._changelog.has(batch_id)

    def last_batch(self) -> int | None:
        return max(self._changelog.batches(), default=None)

    def records(self, as_of: int | None = None) -> DataFrame:
        """Return uncompacted records through batch ``as_of``: a few per key, with tombstones."""
        base_ids, delta_ids = self._parts(self.last_batch() if as_of is None else as_of)
        return (
            self._snapshots.read(base_ids)
            .unionByName(self._changelog.read(delta_ids))
            .drop("batch")
        )

    def records_for(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the :meth:`records` preceding a batch for at least the keys in ``lookup_df``.

        Unless the table is small, it is filtered on read so that a batch never shuffles the whole
        table. For up to about 100,000 keys, snapshot files are also pruned by key range.
        """
        base_ids, delta_ids = self._parts(before - 1)
        if self._bytes(base_ids, delta_ids) <= self._small_bytes:
            return self.records(before - 1)
        # Estimate the cardinality first so that large batches avoid the shuffle for distinct().
        approx_key_count = lookup_df.agg(F.approx_count_distinct("msg_key")).first()[0]
        keys_df = filter_keyed_records(lookup_df).select("msg_key").distinct()
        if (
            approx_key_count > _FEW_KEYS
            or len(arrow_keys := keys_df.limit(_FEW_KEYS + 1).toArrow()) > _FEW_KEYS
        ):
            filter_size_mb = min(
                approx_key_count // _KEYS_PER_MEGABYTE + 1, _MAX_FILTER_MEGABYTES
            )
            return bloom_prefilter(
                self.records(before - 1), lookup_df, "msg_key", filter_size_mb
            )

        keys_df = lookup_df.sparkSession.createDataFrame(arrow_keys, keys_df.schema)
        records_df = self._changelog.read(delta_ids).drop("batch")
        for batch_id in base_ids:
            sorted_keys = sorted(key for (key,) in keys_df.collect())
            records_df = records_df.unionByName(
                self._snapshots.read_keys(batch_id, sorted_keys)
            )
        return records_df.join(F.broadcast(keys_df), "msg_key", "left_semi")

    def contents(self, as_of: int | None = None) -> DataFrame:
        """Return the current table, or its state after batch ``as_of``."""
        return build_snapshot(self.records(as_of))

    def changes(self, batch_id: int) -> DataFrame:
        """Return a merged batch's changes: ``msg_key``, ``batch``, ``old_value``, ``msg_value``."""
        if batch_id == SEED_BATCH:
            return _compute_net_changes(
                self._changelog.read([batch_id] if self.has(batch_id) else [])
            )
        batch_df = self._changelog.read([batch_id])
        record = F.struct(*LOG_ORDER, "msg_value")
        previous_df = get_latest_records(self.records_for(batch_df, before=batch_id))
        # Both sides have one row per key, so the join is not skewed.
        joined_df = batch_df.join(
            previous_df.select("msg_key", record.alias("_old")), "msg_key", "left"
        )
        latest_value = F.greatest(record, "_old")["msg_value"].alias("msg_value")
        values_df = joined_df.select(
            "msg_key", "batch", latest_value, F.col("_old.msg_value").alias("old_value")
        )
        return values_df.filter(~F.col("old_value").eqNullSafe(F.col("msg_value")))

    def history(self) -> DataFrame:
        """Return the :meth:`changes` for all batches. Seed records have batch ID -1."""
        return _compute_net_changes(self._changelog.read())

    def _bytes(self, base_ids: list[int], delta_ids: list[int]) -> int:
        return sum(map(self._snapshots.size, base_ids)) + sum(
            map(self._changelog.size, delta_ids)
        )

    def _parts(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot (if any) and later batches, through ``as_of``."""
        if as_of is None:
            return [], []
        base_ids = [
            batch_id for batch_id in self._snapshots.batches() if batch_id <= as_of
        ][-1:]
        if base_ids:
            return base_ids, list(range(base_ids[0] + 1, as_of + 1))
        return [], list(range(SEED_BATCH if self.has(SEED_BATCH) else 0, as_of + 1))


def _compute_net_changes(changelog: DataFrame) -> DataFrame:
    # Each key has at most one row per batch, so the window is not skewed.
    window = Window.partitionBy("msg_key").orderBy("batch")
    latest_value = F.max(F.struct(*LOG_ORDER, "msg_value")).over(window)["msg_value"]
    return (
        changelog.select("msg_key", "batch", latest_value.alias("msg_value"))
        .withColumn("old_value", F.lag("msg_value").over(window))
        .filter(~F.col("old_value").eqNullSafe(F.col("msg_value")))
    )
