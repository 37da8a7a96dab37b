"""Tests for shard balance, contiguous positions and minimal data movement when rebalancing."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallylog.llm.sharding import assign_shards, write_shards
from tallylog.llm.slot_map import SlotMap
from tallylog.sources.files import Folder
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text
from tests.support import row_multiset, make_df


def make_texts(count):
    rng = random.Random(1)
    return [random_text(rng, rng.randint(1, 60)) for _ in range(count)]


def assert_balanced_and_contiguous(rows, num_shards):
    sizes, positions = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
        positions[row.shard].append(row.position)
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


@pytest.mark.parametrize("hot", ["a copy " * 40, None])
def test_small_groups_are_colocated_and_hot_key_is_spread_across_shards(
    spark, tmp_path, hot
):
    input_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *make_texts(1000),
                *make_texts(1000),
                *[hot] * 1000,
                "long " * 8000,
            ]
        )
    ]
    input_rows += [input_rows[20], (None, "no id")]
    docs_df = make_df(spark, input_rows, DOCS_SCHEMA).withColumns(
        {"cell": F.lit("a"), "count": F.lit("b")}
    )
    rows = assign_shards(docs_df.repartition(3), str(tmp_path), 8).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (*row, "a", "b") for row in input_rows
    )
    assert_balanced_and_contiguous(rows, 8)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert {text: count for text, count in shards_per_text.items() if count > 1} == {
        hot: 8
    }


def test_resharding_creates_new_map_version_and_moves_few_slots(spark, tmp_path):
    docs_df = make_df(
        spark, list(enumerate(make_texts(5000))), DOCS_SCHEMA
    ).repartition(2)
    maps_dir = Folder(spark, tmp_path / "maps")
    initial, rerun, scaled_up, scaled_down = (
        sorted(assign_shards(docs_df, maps_dir.path, num_shards).collect())
        for num_shards in (8, 8, 9, 4)
    )
    assert initial == rerun
    assert [rows[0].map_version for rows in (initial, scaled_up, scaled_down)] == [
        1,
        2,
        3,
    ]
    assert_balanced_and_contiguous(scaled_up, 9)
    assert_balanced_and_contiguous(scaled_down, 4)

    assignments = [
        (old.virtual_slot, old.shard, new.shard) for old, new in zip(initial, scaled_up)
    ]
    moved = [(slot, old, new) for slot, old, new in assignments if old != new]
    assert set(moved) == set(
        SlotMap.load(maps_dir, 1).moves_to(SlotMap.load(maps_dir, 2))
    )
    assert len(moved) < 0.13 * len(initial)
    with pytest.raises(OSError):
        SlotMap.load(maps_dir).save(maps_dir)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = make_df(
        spark, list(enumerate([*make_texts(50), "long " * 9000])), DOCS_SCHEMA
    )
    sharded_df = assign_shards(docs_df, str(tmp_path / "maps"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == row_multiset(sharded_df)
