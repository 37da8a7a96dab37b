"""Cluster similar texts from LSH buckets without materializing pairs or capping bucket sizes.

Two passes resolve every pair that shares a bucket:

1. Each text is shuffled once, to a *block* of bounded size that also holds its likely matches.
   Within a block, signatures are compared, candidate pairs are verified on full shingle sets, and
   matches are merged immediately, so pairs that are already connected skip verification.
2. A bucket is unresolved if it spans multiple blocks and multiple clusters. Its signatures are
   compared in *tiles* of bounded size, skipping pairs within its largest cluster. Candidate pairs
   are then verified in a work *unit* that covers two blocks.

The cost of a near-duplicate cluster is therefore linear in its size. Pairwise signature comparisons
are needed only for texts that share a bucket but belong to different clusters.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import (
    binary_to_matrix,
    iter_chunk_slices,
    matrix_to_binary,
    find_run_offsets,
    sorted_unique,
)
from tallylog.llm.components import connected_components
from tallylog.llm.frames import Batches, Workspace, map_groups
from tallylog.llm.minhash import MinHash, shingle_sets
from tallylog.operators.joins import bloom_prefilter

BLOCK_SETTING = "spark.tallylog.similarity.blockRows"
_DEFAULT_BLOCK_ROWS = 2048
_BLOCK_BYTES = 4 << 20
_CROSS_BLOCK_SAMPLE_INTERVAL = 8
_BLOOM_FILTER_MEGABYTES = 4
_CHUNK_BYTES = 1 << 18
_MAX_PENDING_COMPARISONS = 1 << 20


def find_similarity_groups(
    members: DataFrame, texts: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Return ``node`` and ``component`` (its cluster's smallest node) for nodes with a verified match.

    ``members`` has columns ``bucket`` and ``node``. ``texts`` has ``node`` and ``text`` and may
    contain duplicates; it is read once, and only candidate texts are shuffled.
    """
    block_rows = int(workspace.spark.conf.get(BLOCK_SETTING, str(_DEFAULT_BLOCK_ROWS)))
    members = workspace.save(members)
    candidates = workspace.save(_assign_anchor_nodes(members, texts, workspace))

    block_results = workspace.save(
        _verify_candidates(_assign_blocks(candidates, block_rows, workspace), minhash)
    )
    clusters = connected_components(_to_edges(block_results), workspace)

    primary_rows = block_results.filter(F.col("unit") == F.col("block")).join(
        clusters, "node", "left"
    )
    label = F.coalesce("component", "node").alias("label")
    labeled_nodes = workspace.save(
        primary_rows.select("node", "block", label, "signature")
    )
    assignments = map_groups(
        _assign_tiles(members, labeled_nodes, block_rows, workspace),
        "tile",
        partial(_plan_cross_block_comparisons, minhash=minhash),
        "unit BIGINT, node BIGINT, block BIGINT, label BIGINT",
    )
    cross_block_results = _verify_candidates(
        assignments.distinct().join(candidates.drop("home"), "node"), minhash
    )
    return connected_components(
        clusters.toDF("a", "b").union(_to_edges(cross_block_results)), workspace
    )


def _assign_anchor_nodes(
    members: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each candidate's text and anchor (``home``), the smallest node in any of its buckets."""
    bucket_min_nodes = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    joined = workspace.lookup(members, bucket_min_nodes, "bucket")
    anchors = workspace.save(joined.groupBy("node").agg(F.min("leader").alias("home")))
    prefiltered = bloom_prefilter(
        texts.select("node", "text"), anchors, "node", _BLOOM_FILTER_MEGABYTES
    )
    return prefiltered.distinct().join(anchors, "node")


def _assign_blocks(
    candidates: DataFrame, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Split large anchor groups into blocks, replicating a sample of rows to connect the blocks."""
    block_fraction = F.greatest(
        F.octet_length("text") / _BLOCK_BYTES, F.lit(1 / block_rows)
    )
    load = F.sum(F.least(block_fraction, F.lit(1)).cast("decimal(18, 9)"))
    block_counts = candidates.groupBy("home").agg(
        F.ceil(load).cast("long").alias("blocks")
    )
    with_block_counts = workspace.lookup(
        candidates, block_counts.filter("blocks > 1"), "home", "left"
    )

    def get_block_id(seed: int) -> Column:
        return F.xxhash64("home", F.pmod(F.xxhash64("node", F.lit(seed)), "blocks"))

    is_sampled = F.pmod(F.xxhash64("node"), _CROSS_BLOCK_SAMPLE_INTERVAL) == 0
    units = F.array_distinct(
        F.array(
            get_block_id(1),
            F.when(is_sampled, get_block_id(2)).otherwise(get_block_id(1)),
        )
    )
    return with_block_counts.select(
        F.explode(units).alias("unit"),
        "node",
        get_block_id(1).alias("block"),
        F.col("node").alias("label"),
        "text",
    )


def _assign_tiles(
    members: DataFrame, labeled_nodes: DataFrame, slice_rows: int, workspace: Workspace
) -> DataFrame:
    """Replicate each member of an unresolved bucket to every ``tile`` it must be compared in.

    Buckets are split into slices, and a tile is a pair of slices. Slices with index ``mixed`` or
    higher contain only the bucket's largest cluster, so they are not compared with each other.
    """
    labeled_members = members.join(labeled_nodes.drop("signature"), "node")
    cluster_stats = labeled_members.groupBy("bucket", "label").agg(
        F.count("*").alias("n"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("n").alias("total"),
        F.max("n").alias("most"),
        F.max_by("label", "n").alias("largest"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )
    fits_one_slice = F.col("total") <= slice_rows
    n_mixed = F.when(fits_one_slice, 1).otherwise(
        F.ceil((F.col("total") - F.col("most")) / slice_rows)
    )
    n_pure = F.when(fits_one_slice, 0).otherwise(F.ceil(F.col("most") / slice_rows))
    unresolved_buckets = bucket_stats.filter("spans_blocks AND most < total").select(
        "bucket", "largest", n_mixed.alias("mixed"), n_pure.alias("pure")
    )

    rows = workspace.lookup(members, unresolved_buckets, "bucket").join(
        labeled_nodes, "node"
    )
    n_mixed = F.col("mixed")
    n_pure = F.col("pure")
    node_hash = F.xxhash64("node")
    in_pure_slice = (n_pure > 0) & (F.col("label") == F.col("largest"))
    slice_id = F.when(in_pure_slice, n_mixed + F.pmod(node_hash, n_pure)).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    paired_slices = F.sequence(
        F.lit(0), F.when(in_pure_slice, n_mixed).otherwise(n_mixed + n_pure) - 1
    )
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return rows.withColumn("other", F.explode(paired_slices)).select(
        tile.alias("tile"), *labeled_nodes.columns
    )


def _plan_cross_block_comparisons(batch: pa.RecordBatch, minhash: MinHash) -> Batches:
    """Emit a row per text for each other block that holds a candidate match from another cluster."""
    node, block, label = (batch[name].to_numpy() for name in ("node", "block", "label"))
    blocks, block_indices = np.unique(block, return_inverse=True)
    _, first_rows, node_indices = np.unique(
        node, return_index=True, return_inverse=True
    )
    tile_offsets = find_run_offsets(batch["tile"].to_numpy())

    assignments = [np.zeros(0, np.int64)]
    n_pending = 0
    for left, right in minhash.plausible_pairs(
        binary_to_matrix(batch["signature"]), tile_offsets
    ):
        is_unresolved = (label[left] != label[right]) & (block[left] != block[right])
        left = left[is_unresolved]
        right = right[is_unresolved]
        for source, target in ((left, right), (right, left)):
            assignments.append(
                node_indices[source] * len(blocks) + block_indices[target]
            )
        n_pending += 2 * len(left)
        if n_pending > _MAX_PENDING_COMPARISONS:
            assignments = [sorted_unique(np.concatenate(assignments))]
            n_pending = 0

    source, target = np.divmod(sorted_unique(np.concatenate(assignments)), len(blocks))
    source_rows = batch.select(["node", "block", "label"]).take(first_rows[source])
    yield source_rows.add_column(
        0, "unit", pa.array(source_rows["block"].to_numpy() ^ blocks[target])
    )


def _verify_candidates(units: DataFrame, minhash: MinHash) -> DataFrame:
    schema = "unit BIGINT, node BIGINT, block BIGINT, label BIGINT, root BIGINT, signature BINARY"
    return map_groups(
        units, "unit", partial(_cluster_similar_texts, minhash=minhash), schema
    )


def _cluster_similar_texts(batch: pa.RecordBatch, minhash: MinHash) -> Batches:
    """Compute each text's signature and ``root``, the smallest label connected to it in its unit."""
    sets, signatures = [], []
    for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
        shingles = minhash.shingles(batch["text"][chunk])
        sets += shingle_sets(shingles)
        signatures.append(minhash.signatures(minhash.minima(shingles)))
    signatures = np.vstack(signatures)

    unit = batch["unit"].to_numpy()
    block = batch["block"].to_numpy()
    unit_offsets = find_run_offsets(unit)
    start = np.repeat(unit_offsets[:-1], np.diff(unit_offsets))
    end = np.repeat(unit_offsets[1:], np.diff(unit_offsets))
    root = batch["label"].to_numpy().copy()
    set_sizes = np.array(list(map(len, sets)))
    for left, right in minhash.plausible_pairs(signatures, unit_offsets):
        # Pairs from the same block are verified only in that block's own unit.
        in_scope = (block[left] != block[right]) | (block[left] == unit[left])
        smaller, larger = np.sort([set_sizes[left], set_sizes[right]], axis=0)
        passes_size_filter = 100 * smaller >= minhash.percent * larger
        should_verify = in_scope & passes_size_filter & (root[left] != root[right])
        for i, j in zip(left[should_verify].tolist(), right[should_verify].tolist()):
            if root[i] != root[j] and minhash.are_similar(sets[i], sets[j]):
                min_root, max_root = sorted((root[i], root[j]))
                unit_roots = root[start[i] : end[i]]
                unit_roots[unit_roots == max_root] = min_root

    result = batch.select(["unit", "node", "block", "label"]).append_column(
        "root", pa.array(root)
    )
    yield result.append_column("signature", matrix_to_binary(signatures))


def _to_edges(verified: DataFrame) -> DataFrame:
    return verified.select(F.col("label").alias("a"), F.col("root").alias("b"))
