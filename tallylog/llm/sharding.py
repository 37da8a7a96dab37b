"""Shards of near equal bytes, by way of fixed virtual slots. Built-in functions only.

A record's slot follows from its text, so copies stay together. Which shard owns a slot is kept in a
:class:`SlotMap`. Rebalancing edits that map, and only the records of edited slots change shard.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.llm.frames import get_unused_column_name
from tallylog.llm.slot_map import SlotMap
from tallylog.sources.files import Folder

# This bounds all that is collected, broadcast or written into a plan: a row or two per slot.
_MAX_SLOTS = 1 << 18


def assign_shards(
    docs: DataFrame,
    map_folder: str,
    shards: int,
    *,
    slots: int = 4096,
    tolerance: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bring the map in ``map_folder`` up to date for these documents, and :func:`place` them by it.

    A document weighs the UTF-8 bytes of its text plus 1. The latest stored map is edited until the
    shards weigh the same within ``tolerance``, and saved as a new version if that changed it.
    ``slots`` applies only to the first version. A group of copies with over half of a shard's share
    of bytes or rows is noted in the map as crowded, and spread over all slots by id.

    A null text is taken as an empty one. A text is never split, so one that outweighs a shard's
    share leaves that shard heavier. Repeated rows and null ids each get a position of their own.
    An empty table gives an empty result and a valid map.
    """
    folder = Folder(docs.sparkSession, map_folder)
    if not 1 <= shards <= slots <= _MAX_SLOTS:
        raise ValueError(f"Need 1 <= shards <= slots <= {_MAX_SLOTS}")
    stored = SlotMap.load(folder)
    current = stored or SlotMap.round_robin(shards, slots)

    sizes, counts = compute_slot_loads(docs, current, id_col, text_col)
    most_bytes, most_rows = (sum(load) / (2 * shards) for load in (sizes, counts))
    if max(sizes) > most_bytes or max(counts) > most_rows:
        # At most four groups per shard can be this large.
        groups = docs.groupBy(_hash_text(text_col).alias("group"))
        loads = groups.agg(
            F.sum(document_weight(text_col)).alias("size"), F.count("*").alias("n")
        )
        huge = loads.filter(
            f"n > 1 AND (size > {most_bytes} OR n > {most_rows})"
        ).collect()
        crowded = {*current.crowded, *(row.group for row in huge)}
        current = replace(current, crowded=tuple(sorted(crowded)))
        sizes, counts = compute_slot_loads(docs, current, id_col, text_col)

    current = current.rebalanced(sizes, shards, tolerance)
    if current != stored:
        current = replace(current, version=current.version + 1)
        current.save(folder)
    return place(docs, current, counts, id_col, text_col)


def document_weight(text_col: str) -> Column:
    """What a document adds to its shard."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def compute_slot(
    slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> Column:
    """A record's virtual slot. It does not depend on the number of shards."""
    key = _hash_text(text_col)
    if slot_map.crowded:
        key = F.when(key.isin(*slot_map.crowded), F.xxhash64(id_col)).otherwise(key)
    return F.pmod(key, len(slot_map.owners)).cast("int")


def compute_slot_loads(
    docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[int], list[int]]:
    """The bytes and the number of records in each slot."""
    sizes = [0] * len(slot_map.owners)
    counts = [0] * len(slot_map.owners)
    per_slot = docs.groupBy(compute_slot(slot_map, id_col, text_col))
    for slot, size, count in per_slot.agg(
        F.sum(document_weight(text_col)), F.count("*")
    ).collect():
        sizes[slot], counts[slot] = size, count
    return sizes, counts


def place(
    docs: DataFrame,
    slot_map: SlotMap,
    counts: Sequence[int],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` there (gapless from 0) and ``map_version``.

    No shard is sorted as a whole. Records are numbered within cells of about one average slot, as
    ``counts`` sizes them, and a running total over the cells gives each its first position.
    """
    cell = get_unused_column_name(docs, "cell")
    first = get_unused_column_name(docs, "first")
    average = max(1, -(-sum(counts) // len(counts)))
    lanes = _lookup_by_slot([count // average + 1 for count in counts])
    lane = F.pmod(F.hash(id_col), lanes)
    slotted = docs.withColumn(
        "virtual_slot", compute_slot(slot_map, id_col, text_col)
    ).withColumns(
        {
            "shard": _lookup_by_slot(slot_map.owners),
            cell: F.shiftleft(F.col("virtual_slot").cast("long"), 32) + lane,
        }
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy(cell)) - F.col(
        "count"
    )
    cells = slotted.groupBy("shard", cell).count().select(cell, before.alias(first))

    number = F.row_number().over(Window.partitionBy(cell).orderBy(id_col, text_col))
    placed = slotted.join(F.broadcast(cells), cell).withColumns(
        {"position": F.col(first) + number - 1, "map_version": F.lit(slot_map.version)}
    )
    return placed.drop(cell, first)


def write_shards(placed: DataFrame, path: str) -> None:
    """Write a new folder with one ``shard=N`` per shard, each file holding a range of positions."""
    ranged = placed.repartitionByRange("shard", "position")
    ranged.sortWithinPartitions("shard", "position").write.partitionBy("shard").parquet(
        path
    )


def _hash_text(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def _lookup_by_slot(values: Sequence[int]) -> Column:
    # As JSON, thousands of values reach the JVM in one call, and are folded into a constant there.
    return F.get(
        F.from_json(F.lit(json.dumps(values)), "ARRAY<INT>"), F.col("virtual_slot")
    )
