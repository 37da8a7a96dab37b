"""Test that the automaton matches a brute-force n-gram search and spans index the original text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallylog.llm.decontamination import find_contamination, remove_spans
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_text,
    shingle_set,
)
from tests.support import make_df, collect_tuples

ITEMS = "item_id BIGINT, text STRING"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def model(text, items):
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngrams = shingle_set(tokenize(item_text), 13)
        width = min(13, len(tokenize(item_text)))
        for start in range(len(tokens) - width + 1):
            if tuple(tokens[start : start + width]) in ngrams:
                hit_positions |= set(range(start, start + width))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(tokens),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.mark.parametrize("max_item_bytes", [1 << 20, 450])
def test_matches_brute_force_with_single_or_multiple_chunks(spark, max_item_bytes):
    rng = random.Random(1)
    passages = [random_text(rng, size) for size in (40, 14, 13, 12, 3)]
    items = [
        *enumerate(passages, 8),
        (8, passages[0]),
        (2, passages[1]),
        (None, "no owner"),
    ]
    items += [(20, None), (21, "..."), (22, "a b c a"), (23, "漢字"), (24, "lone")]
    items += [
        (30 + i, " ".join(passages[0].split()[i : i + 2])) for i in range(0, 12, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "NO, owner!",
        "lone" + " x" * 19,
        "lone" + " x" * 20,
        "alone lonely",
    ]
    texts += [f"{random_text(rng, 60_000)} {passages[0]}", f"x{passages[4]}"]
    for _ in range(150):
        excerpt = (
            rng.choice(passages)
            .upper()
            .split()[rng.randrange(3) :][: rng.randint(11, 30)]
        )
        texts.append(
            f"{random_text(rng, rng.randrange(300))} {rng.choice([' ', '_', '.\n']).join(excerpt)}"
        )

    docs_df = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)
    result_df = find_contamination(
        docs_df, make_df(spark, items, ITEMS), max_item_bytes=max_item_bytes
    )
    actual_df = result_df.sort("doc_id").select(
        "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert collect_tuples(actual_df) == [model(text, items) for text in texts]


def test_question_and_answer_spans_use_original_code_point_offsets(spark):
    items_df = make_df(
        spark, [("q1", "où est-il", "ici même")], "item_id STRING, q STRING, a STRING"
    )
    text = "🙂 é  Où  EST...il? Bien: ICI\nmême"
    docs_df = make_df(spark, [(1, text), (1, text), (2, None)], DOCS_SCHEMA).withColumn(
        "spans", F.lit("old")
    )
    result_df = find_contamination(docs_df, items_df, item_text_cols=["q", "a"])
    rows = result_df.select(
        "spans", remove_spans(F.col("text"), F.col("spans"))
    ).collect()
    assert [text[span.start : span.end] for span in rows[0].spans] == [
        "Où  EST...il",
        "ICI\nmême",
    ]
    assert [row[1] for row in rows] == ["🙂 é  ? Bien: ", "🙂 é  ? Bien: ", None]


def test_empty_benchmark_matches_nothing_and_oversized_item_raises(spark):
    docs_df = make_df(spark, [(1, "a b")], DOCS_SCHEMA)
    items_df = make_df(spark, [(1, "a b")], ITEMS)
    assert collect_tuples(find_contamination(docs_df, items_df.limit(0))) == [
        (1, "a b", 2, 0, [], [], False)
    ]
    with pytest.raises(ValueError, match="max_item_bytes"):
        find_contamination(docs_df, items_df, max_item_bytes=3)
