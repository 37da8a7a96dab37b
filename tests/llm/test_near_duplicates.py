"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylog.llm import buckets, frames
from tallylog.llm.arrays import matrix_to_binary
from tallylog.llm.components import EDGES_SETTING, connected_components
from tallylog.llm.frames import Workspace
from tallylog.llm.linking import BLOCK_SETTING
from tallylog.llm.minhash import MinHash, shingle_sets
from tallylog.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallylog.llm.shingles import character_shingles, word_shingles
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    reference_components,
    random_text,
    settings,
    brute_force_clusters,
    shingle_set,
    split_words,
)
from tests.support import as_dict, make_df, collect_tuples

WORD_MINHASH = MinHash(
    partial(word_shingles, width=5), percent=75, bands=64, rows=5, bits=2
)


def make_corpus():
    rng = random.Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
        base.replace(" ", "\n\t"),
        *[base] * 60,
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, rng.randint(3, 25))}" for _ in range(60)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{long_text[:400_000]} {random_text(rng, 80_000)}",
    ]
    texts.append(random_text(rng, 80))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    # Sharing three of four shingles puts the Jaccard similarity exactly at the threshold.
    texts += ["s t u v w x y", "s t u v w x y z", "s t u v w x"]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_rows", ["2048", "8"])
def test_groups_match_brute_force_for_any_block_size(spark, block_rows):
    rows = make_corpus()
    shingles = {
        doc_id: shingle_set(split_words(ascii_lower(text)), 5) for doc_id, text in rows
    }
    clusters = brute_force_clusters(
        {doc_id: set(map(hash, values)) for doc_id, values in shingles.items()}, 75
    )
    with settings(spark, {BLOCK_SETTING: block_rows}):
        groups_df = near_duplicate_groups(
            make_df(spark, rows, DOCS_SCHEMA).repartition(5)
        )
    assert sorted(collect_tuples(groups_df)) == sorted(
        (i, len(shingles[i]), clusters[i], clusters[i] == i) for i in shingles
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [(2, "a b"), (1, "A  b"), (1, "A  b"), (None, "c"), (3, None), (4, None)]
    docs_df = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"kept": F.lit("mine"), "node": F.lit(0)}
    )
    deduplicated = collect_tuples(drop_near_duplicates(docs_df).sort("doc_id"))
    assert deduplicated == [
        (*row, "mine", 0) for row in [(None, "c"), (1, "A  b"), (3, None), (4, None)]
    ]


def test_shingle_counts_match_python_sets():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "x" * 17 + " " + "x" * 16,
        "abcdefg",
        "abcdefgh",
    ]
    array = pa.array(["skipped", *texts])[1:]
    word_shingle_counts = [
        len(shingle_set(split_words(ascii_lower(text)), 5)) for text in texts
    ]
    char_shingle_counts = [
        len(shingle_set(ascii_lower(text).strip(" \t\n\v\f\r"), 7)) for text in texts
    ]
    assert list(map(len, shingle_sets(word_shingles(array, 5)))) == word_shingle_counts
    assert (
        list(map(len, shingle_sets(character_shingles(array, 7))))
        == char_shingle_counts
    )


@pytest.mark.parametrize("shared, whole", [(0, 40), (3, 4), (100, 200), (300, 400)])
def test_b_bit_minhash_similarity_estimate_is_unbiased(shared, whole):
    rng = random.Random(2)
    texts = [random_text(rng, whole + 4) for _ in range(500)]
    prefixes = [" ".join(text.split()[: shared + 4]) for text in texts]
    left, right = (
        WORD_MINHASH.minima(WORD_MINHASH.shingles(pa.array(side)))
        for side in (texts, prefixes)
    )
    assert WORD_MINHASH.signatures(left).nbytes == 500 * 80
    estimates = WORD_MINHASH.estimate(
        WORD_MINHASH.signatures(left).T, WORD_MINHASH.signatures(right).T
    )
    assert estimates.mean() == pytest.approx(shared / whole, abs=0.01)
    if shared / whole >= 0.75:
        assert estimates.min() >= WORD_MINHASH.least_estimate
        assert (
            (WORD_MINHASH.band_keys(left) == WORD_MINHASH.band_keys(right))
            .any(axis=1)
            .all()
        )


def test_hot_key_is_spread_across_partitions_and_detected_as_shared():
    nodes = np.arange(10_001)
    keys = np.column_stack([np.full(len(nodes), 7), nodes + 100]).astype(np.uint64)
    partitioned = buckets._partition_keys(
        pa.record_batch({"node": nodes, "keys": matrix_to_binary(keys)}), 50
    )
    batches = [
        next(buckets._filter_shared_keys([partitioned[row : row + 1]]))
        for row in range(len(partitioned))
    ]
    assert max(map(len, batches)) < 2 * len(nodes) / 50
    assert sorted(collect_tuples(pa.Table.from_batches(batches))) == [
        (7, node) for node in nodes
    ]


def test_different_texts_with_same_id_keep_all_keys():
    nodes = np.repeat(np.arange(20), 2)
    text_keys = 100 + (nodes + np.tile([0, 1], 20)) % 20
    keys = np.column_stack([np.full(len(nodes), 7), text_keys]).astype(np.uint64)
    partitioned = buckets._partition_keys(
        pa.record_batch({"node": nodes, "keys": matrix_to_binary(keys)}), 50
    )
    batches = [
        next(buckets._filter_shared_keys([partitioned[row : row + 1]]))
        for row in range(len(partitioned))
    ]
    expected = {
        (key, node) for row, node in zip(keys.tolist(), nodes.tolist()) for key in row
    }
    assert sorted(collect_tuples(pa.Table.from_batches(batches))) == sorted(expected)


def test_near_duplicates_of_texts_with_same_id_share_one_group(spark):
    rng = random.Random(5)
    text_a = random_text(rng, 200)
    text_b = random_text(rng, 200)
    rows = [
        (1, text_a),
        (1, text_b),
        (2, apply_random_edits(rng, text_a, 1)),
        (3, apply_random_edits(rng, text_b, 1)),
    ]
    groups_df = near_duplicate_groups(make_df(spark, rows, DOCS_SCHEMA)).select(
        "doc_id", "component_id"
    )
    assert sorted(collect_tuples(groups_df)) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_groups_are_not_split_across_batches(monkeypatch):
    monkeypatch.setattr(frames, "_GROUP_BATCH_BYTES", 40)
    keys = sorted(random.Random(3).choices([*range(40), *[7] * 30], k=300))
    batches = (
        pa.record_batch({"key": keys[start : start + 23]})
        for start in range(0, 300, 23)
    )
    keys_by_batch = [
        batch["key"].to_pylist() for batch in frames._rebatch_by_group(batches, "key")
    ]
    assert sum(keys_by_batch, []) == keys and all(keys_by_batch)
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))


def test_distributed_union_find_handles_paths_hubs_and_degenerate_edges(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(300)] + [
        (2**62, -node) for node in range(1, 300)
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    edges_df = make_df(
        spark, [*edges, *edges[:9], (5000, 5000), (None, 1)], "a BIGINT, b BIGINT"
    )
    with settings(spark, {EDGES_SETTING: "60"}), Workspace(spark) as workspace:
        assert as_dict(connected_components(edges_df, workspace)) == expected
