"""Test line deduplication against an all-pairs reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tallylog.llm.buckets import shared_buckets
from tallylog.llm.line_dedup import dedup_lines
from tallylog.llm.linking import BLOCK_SETTING
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    random_text,
    settings,
    brute_force_clusters,
    shingle_set,
)
from tests.support import make_df, collect_tuples


def model(rows):
    lines = {
        (i, n): line
        for i, text in rows
        for n, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        key: shingle_set(ascii_lower(line).strip(" \t\v\f\r"), 7)
        for key, line in lines.items()
    }
    representatives = brute_force_clusters(
        {key: set(map(hash, shingles)) for key, shingles in shingle_sets.items()}, 80
    )
    for doc_id, text in rows:
        line_keys = [key for key in lines if key[0] == doc_id]
        retained_lines = [
            lines[key] for key in line_keys if representatives[key] == key
        ]
        num_nonblank = sum(bool(shingle_sets[key]) for key in line_keys)
        yield doc_id, text and "\n".join(retained_lines), num_nonblank, len(
            line_keys
        ) - len(retained_lines)


@pytest.mark.parametrize("block_rows", ["2048", "4"])
def test_keeps_first_line_of_each_cluster(spark, block_rows):
    rng = random.Random(1)
    footer = random_text(rng, 12)
    long_line = random_text(rng, 25_000)
    templates = [random_text(rng, 30) for _ in range(4)]

    def make_document():
        variants = [
            apply_random_edits(rng, rng.choice(templates), rng.randint(0, 3))
            for _ in range(3)
        ]
        return "\n".join(
            [
                random_text(rng, 9),
                *variants,
                "",
                rng.choice([footer, f" {footer.upper()}"]),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        apply_random_edits(rng, long_line, 50),
        *(make_document() for _ in range(50)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with settings(spark, {BLOCK_SETTING: block_rows}):
        result_df = dedup_lines(make_df(spark, rows, DOCS_SCHEMA).repartition(3))
    assert sorted(collect_tuples(result_df)) == sorted(model(rows))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(None, "a\nb"), (1, "a\nc"), (1, "a\nc"), (2, "d"), (2, "e\nc")]
    extra_cols = {
        name: F.lit(name) for name in ("document", "lines", "numbers", "node")
    }
    result_df = dedup_lines(
        make_df(spark, rows, DOCS_SCHEMA).withColumns(extra_cols)
    ).sort("doc_id", "text")
    assert collect_tuples(result_df.select("doc_id", "text")) == [
        (None, "b"),
        (1, "a\nc"),
        (2, "d"),
        (2, "e"),
    ]
    assert set(collect_tuples(result_df.select(*extra_cols))) == {tuple(extra_cols)}


def test_filter_on_count_columns_scales_linearly_with_line_count(spark):
    docs_df = make_df(spark, [(1, "again\n" * 200_000)], DOCS_SCHEMA).repartition(2)
    result_df = dedup_lines(docs_df).filter("n_removed_lines < n_lines")
    assert collect_tuples(result_df) == [(1, "again\n", 200_000, 199_999)]


def test_candidate_search_size_estimate_includes_duplicate_lines(spark, monkeypatch):
    key_counts = []

    def shared_buckets_spy(df, key_count, signature_fn):
        signatures_df = df.mapInArrow(signature_fn, "node BIGINT, keys BINARY")
        key_counts.append(
            (signatures_df.agg(F.sum(F.length("keys") / 8)).first()[0], key_count)
        )
        return shared_buckets(df, key_count, signature_fn)

    monkeypatch.setattr("tallylog.llm.line_dedup.shared_buckets", shared_buckets_spy)
    text_col = F.lit("the same header\nand a common footer").alias("text")
    docs_df = spark.range(4, numPartitions=4).select(
        F.col("id").alias("doc_id"), text_col
    )
    removed_counts_df = dedup_lines(docs_df).select("doc_id", "n_removed_lines")
    assert dict(removed_counts_df.collect()) == {0: 0, 1: 2, 2: 2, 3: 2}
    [(actual_count, estimated_count)] = key_counts
    assert actual_count <= estimated_count
