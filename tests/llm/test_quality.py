"""Tests that text metrics match a reference implementation and thresholds are fitted per group."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallylog.llm import quality
from tallylog.llm.quality import (
    fit_thresholds,
    evaluate_quality,
    compute_text_metrics,
    sketch_signals,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text, split_words
from tests.support import as_dict, make_df, collect_tuples

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def model(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "A ", "b ", "é\n", "\n", "<#> ", "\t", "c\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    # 200,000 distinct trigrams produce 32-bit hash collisions, which must not count as repeats.
    texts += [
        random_text(rng, 200_000),
        "x " * 25 + random_text(rng, 25),
        "x " * 26 + random_text(rng, 25),
    ]
    docs_df = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA).withColumn(
        "words", F.lit("mine")
    )
    metrics_df = (
        compute_text_metrics(docs_df)
        .filter("n_repeat_words <= n_words")
        .select(*COUNTS, "words")
    )
    assert collect_tuples(metrics_df) == [(*model(text), "mine") for text in texts]


def test_outliers_are_detected_per_group(spark, monkeypatch):
    monkeypatch.setattr(quality, "_MAX_LARGE_GROUPS", 3)
    rng = random.Random(2)

    def make_symbol_text():
        return random_text(rng, 80).replace(" ", "% ")

    inliers = [(random_text(rng, 80), "en", "news") for _ in range(900)]
    inliers += [(make_symbol_text(), "en", "forum") for _ in range(60)]
    inliers += [(make_symbol_text(), None, None) for _ in range(60)] + [
        (random_text(rng, 80), "en", "tiny")
    ]
    outliers = [
        (make_symbol_text(), "en", "news"),
        (make_symbol_text(), "en", "tiny"),
        (random_text(rng, 80).upper(), "en", "news"),
    ]
    outliers += [(None, "fr", None), ("too short", "en", "news")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(outliers + inliers)]
    docs_df = make_df(spark, [*rows, rows[-1]], SCHEMA).withColumn("group", F.lit(0))

    evaluated_df = evaluate_quality(docs_df)
    assert evaluated_df.count() == len(rows) + 1
    rejected = as_dict(
        evaluated_df.filter("NOT kept").select("doc_id", "failed_signals")
    )
    assert rejected == {0: ["symbols"], 1: ["symbols"], 2: ["capitals"], 3: [], 4: []}


def test_merged_sketches_give_same_thresholds_as_full_dataset(spark):
    rng = random.Random(3)
    docs_df = make_df(
        spark,
        [(doc_id, random_text(rng, 60), "en", "a") for doc_id in range(200)],
        SCHEMA,
    )
    metrics_df = compute_text_metrics(docs_df).withColumn(
        "group", F.struct("lang", "source")
    )
    sketches_df = sketch_signals(metrics_df.filter("doc_id < 70"))
    sketches_df = sketches_df.union(sketch_signals(metrics_df.filter("doc_id >= 70")))
    merged_df, expected_df = (
        fit_thresholds(df, 0.1, 2.0, 50)
        for df in (sketches_df, sketch_signals(metrics_df))
    )
    assert merged_df.collect() == expected_df.collect()
