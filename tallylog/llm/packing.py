"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.frames import Batches, text_of
from tallylog.llm.tokens import tokenize


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
    pool_size: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack the resulting pieces into training sequences.

    Returns the output of :func:`tokenize` plus ``ids_crc32``, ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, with its pieces contiguous from offset 0. Pieces
    are hash-partitioned into pools of up to roughly ``pool_size``, which are packed in parallel,
    longest piece first. Ties are broken by id, so the result is independent of input partitioning.
    If ``with_ids`` is false, only the packing plan is returned and no tokens are shuffled.

    A null or empty text yields one token, and long texts are split but never truncated. Duplicate
    rows and rows with a null id are all packed. Other columns are not read, and empty input
    returns an empty result.
    """
    # Every token is at least one byte, which bounds the number of pieces without tokenizing.
    max_pieces = docs.agg(
        F.sum(1 + F.floor(F.octet_length(text_of(text_col)) / capacity))
    )
    n_pools = math.ceil((max_pieces.first()[0] or 1) / pool_size)
    pieces = tokenize(
        docs,
        tokenizer_file,
        capacity=capacity,
        end_id=end_id,
        id_col=id_col,
        text_col=text_col,
    ).withColumn("ids_crc32", F.crc32("ids"))

    key_cols = id_col, "piece", "ids_crc32"
    pool = F.pmod(F.xxhash64(*key_cols), n_pools).cast("int").alias("pool")
    placeholders = (
        F.lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")
    )
    columns = [
        *pieces.drop("ids").columns,
        *placeholders,
        *(["ids"] if with_ids else []),
    ]
    pooled = pieces.select(*columns, pool).repartitionById(n_pools, "pool")
    sorted_pieces = pooled.sortWithinPartitions("pool", F.desc("length"), *key_cols)
    return sorted_pieces.mapInArrow(
        partial(_pack_batches, capacity=capacity), pooled.drop("pool").schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


class SumOfSquaresPacker:
    """Online bin packer that indexes open bins by gap (remaining capacity).

    Each item goes in the bin that minimizes the sum of squared bin counts per gap, which keeps many
    different gaps available. Ties are broken by best fit. A new bin is opened only if the item fits
    in no existing bin, since a finite input would end before the extra bins were filled.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        gaps = size + np.flatnonzero(self._counts[size:])
        if len(gaps):
            # Removing one of n bins lowers n^2 by 2n - 1. Adding a non-full bin raises it by 2n + 1.
            cost_increase = np.where(gaps > size, 2 * self._counts[gaps - size] + 1, 0)
            gap = int(gaps[np.argmin(cost_increase - 2 * self._counts[gaps])])
            bin_id = self._bins[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, bin_id = self.capacity, self.opened
            self.opened += 1
        if gap > size:
            self._bins[gap - size].append(bin_id)
            self._counts[gap - size] += 1
        return bin_id, self.capacity - gap


def _pack_batches(batches: Batches, capacity: int) -> Batches:
    packers = defaultdict(lambda: SumOfSquaresPacker(capacity))
    for batch in filter(len, batches):
        pools, lengths = (
            batch["pool"].to_numpy().astype(np.int64),
            batch["length"].to_numpy(),
        )
        placements = [
            packers[pool].place(size)
            for pool, size in zip(pools.tolist(), lengths.tolist())
        ]
        bin_ids, offsets = np.array(placements, np.int64).T
        columns = {name: batch[name] for name in batch.schema.names if name != "pool"}
        yield pa.record_batch(
            columns | {"sequence_id": pools << 32 | bin_ids, "offset": offsets}
        )
