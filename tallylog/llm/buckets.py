"""LSH candidate generation: find band keys shared by multiple texts.

Nearly every key is unique to one text, so keys are shuffled as packed arrays rather than one row
per key. Only shared keys are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylog.llm.arrays import (
    ragged_to_binary,
    binary_to_matrix,
    to_ragged_bytes,
    mix64,
    get_positions_in_row,
    find_run_offsets,
)
from tallylog.llm.frames import Batches

_KEYS_PER_PARTITION = 750_000
_PARTITION_BUFFER_BYTES = 3 << 20


def shared_buckets(
    df: DataFrame,
    key_count: int,
    compute_band_keys: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Return ``(bucket, node)`` rows for every band key shared by at least two nodes.

    ``compute_band_keys`` must yield batches with ``node`` and ``keys`` (the packed band keys).
    ``key_count`` is the estimated total number of keys. Duplicate nodes are allowed, but may
    produce duplicate output rows. Each input partition must be sorted so that a retried task
    partitions its keys deterministically.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(key_count / _KEYS_PER_PARTITION))
    packed_df = df.mapInArrow(
        lambda batches: _partition_batches(compute_band_keys(batches), num_partitions),
        "share INT, keys BINARY, nodes BINARY",
    )
    partitioned_df = packed_df.repartitionById(num_partitions, "share")
    return partitioned_df.mapInArrow(_filter_shared_keys, "bucket BIGINT, node BIGINT")


def _partition_batches(batches: Batches, num_partitions: int) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _PARTITION_BUFFER_BYTES:
            yield _partition_keys(pa.concat_batches(buffer), num_partitions)
            buffer = []
    if buffer:
        yield _partition_keys(pa.concat_batches(buffer), num_partitions)


def _partition_keys(batch: pa.RecordBatch, num_partitions: int) -> pa.RecordBatch:
    """Pack a batch's keys by target partition, salting hot keys to avoid skew.

    Up to three of a key's nodes in this batch stay unsalted, enough for the key's own partition to
    detect that it is shared. The rest are salted in groups of two or three, so each group is
    detected as shared in whichever partition receives it.
    """
    keys, nodes = _deduplicate_key_node_pairs(batch)
    salted_keys = keys.copy()
    run_lengths = np.diff(find_run_offsets(keys))
    hot_indices = np.flatnonzero(np.repeat(run_lengths > 3, run_lengths))
    offsets = find_run_offsets(keys[hot_indices])
    rank = get_positions_in_row(offsets)
    salt_groups = (
        np.minimum(rank, np.repeat(np.diff(offsets), np.diff(offsets)) - 2) // 2
    )
    first_nodes = nodes[hot_indices - rank + 2 * salt_groups].view(np.uint64)
    salted_keys[hot_indices] += np.where(salt_groups > 0, mix64(first_nodes), 0)

    partition_ids = (salted_keys % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    offsets = find_run_offsets(partition_ids[order])
    return pa.record_batch(
        {
            "share": partition_ids[order[offsets[:-1]]].astype(np.int32),
            "keys": ragged_to_binary(keys[order], offsets),
            "nodes": ragged_to_binary(nodes[order], offsets),
        }
    )


def _deduplicate_key_node_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (key, node) pairs, combining the keys from all rows of a node."""
    key_matrix = binary_to_matrix(batch["keys"])
    order = np.argsort(key_matrix, axis=None)
    keys = key_matrix.ravel()[order]
    nodes = batch["node"].to_numpy()[order // key_matrix.shape[1]]
    run_lengths = np.diff(find_run_offsets(keys))
    tie_indices = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    nodes[tie_indices] = nodes[
        tie_indices[np.lexsort([nodes[tie_indices], keys[tie_indices]])]
    ]
    first_indices = find_run_offsets(keys, nodes)[:-1]
    return keys[first_indices], nodes[first_indices]


def _filter_shared_keys(share: Batches) -> Batches:
    if not (batches := list(share)):
        return
    batch = pa.concat_batches(batches)
    keys, nodes = (
        to_ragged_bytes(batch[name])[0].view(np.int64) for name in ("keys", "nodes")
    )

    def drop_singleton_keys(order: np.ndarray) -> np.ndarray:
        run_lengths = np.diff(find_run_offsets(keys[order]))
        return order[np.repeat(run_lengths > 1, run_lengths)]

    order = drop_singleton_keys(np.argsort(keys))
    order = order[np.lexsort([nodes[order], keys[order]])]
    order = drop_singleton_keys(order[find_run_offsets(keys[order], nodes[order])[:-1]])
    yield pa.record_batch({"bucket": keys[order], "node": nodes[order]})
