"""Tests for weakly supervised toxicity scoring on held-out rows, using synthetic insults and jargon."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylog.llm.label_model import fit_label_model
from tallylog.llm.toxicity import fit_toxicity, score_toxicity
from tallylog.llm.voters import Lexicon, Pattern, build_feature_matrix, extract_terms
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
)
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id BIGINT, toxic BIGINT"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(40_000) < 0.2

    def simulate_votes(true_positive_rate, false_positive_rate):
        return rng.random(len(is_toxic)) < np.where(
            is_toxic, true_positive_rate, false_positive_rate
        )

    noisy_votes = simulate_votes(0.5, 0.15)
    correlated_votes = [
        noisy_votes ^ (rng.random(len(is_toxic)) < 0.01) for _ in range(2)
    ]
    votes = np.column_stack(
        [
            *(simulate_votes(0.4 + n / 12, n / 100) for n in range(6)),
            noisy_votes,
            *correlated_votes,
        ]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[flagged].mean() for flagged in votes.T], abs=0.02
    )
    assert model.correlations[6:, 6:].min() > 0.8
    assert np.abs(model.correlations[:6] - np.eye(9)[:6]).max() < 0.05
    # Three highly correlated votes must not outweigh the accurate voters, none of which fired.
    assert model.posterior(np.array([[False] * 6 + [True] * 3]))[0] < 0.1
    assert ((model.posterior(votes) > 0.5) == is_toxic).mean() > 0.98


def test_labels_at_default_weight_calibrate_non_overlapping_voters():
    votes = np.eye(4, 3, dtype=bool)
    weights = np.outer([50, 1], [300, 200, 100, 5000]).ravel()
    labels = np.array([1, 1, 1, 0, *[np.nan] * 4])
    model = fit_label_model(np.vstack([votes, votes]), weights, labels)
    assert model.posterior(votes) == pytest.approx([1, 1, 1, 0], abs=0.1)


def test_extracts_words_and_stems_and_builds_feature_matrix():
    texts = pa.array(["“Zorbs”, ZORBÉ zorbs", "", "zorb zorbs!"])
    terms = {(0, term) for term in ("zorbs", "zorbé", "zorb*", "zorb+")}
    assert set(collect_tuples(extract_terms(texts))) == terms | {
        (2, "zorb"),
        (2, "zorbs"),
        (2, "zorb*"),
    }
    voters = [Lexicon("two", ("zorb", "zorbs"), least=2), Pattern("loud", "[A-Z]{4}")]
    features = build_feature_matrix(texts, voters, ["zorb*"])
    assert features.astype(int).tolist() == [[0, 1, 1], [0, 0, 0], [1, 0, 1]]


@pytest.mark.parametrize("with_labels", [False, True])
def test_held_out_documents_are_classified_correctly(spark, with_labels):
    rng = random.Random(2)
    jargon = [f"zyxw{suffix}" for suffix in ("a", "en", "ik", "os", "ut")]
    insults = ["idiot", "Stupid", "scum", "you fool", "vermin!"]

    def make_text(doc_id):
        vocabularies = {0: insults, 5: jargon if with_labels else insults}
        toxic_terms = (
            rng.sample(vocabularies[doc_id % 10], 2) if doc_id % 5 == 0 else []
        )
        return " ".join(
            [
                random_text(rng, 100_000 if doc_id in (900, 901) else 40, "abcdeg"),
                *toxic_terms,
            ]
        )

    docs_df = make_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000)], DOCS_SCHEMA
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels_df = make_df(
        spark, [*labels, (0, 0), (1, None), (None, 1), (-1, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        docs_df.filter("doc_id < 800"), labels_df if with_labels else None
    )
    scored_df = score_toxicity(docs_df.filter("doc_id >= 800"), model).select(
        "doc_id", "predicted"
    )
    assert collect_tuples(scored_df) == [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(800, 1000)
    ]


def test_near_duplicates_of_long_toxic_text_do_not_dominate_term_selection(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 3000, "hijklmnop")
    jargon = ["zyxwa", "qrstu", "vwzyq"]

    def make_text(doc_id):
        if doc_id % 10 == 1:
            return apply_random_edits(rng, long_text, 3)
        toxic_terms = [jargon[doc_id % 3]] if doc_id % 10 == 0 else []
        return " ".join([random_text(rng, 40, "abcdeg"), *toxic_terms])

    docs_df = make_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000)], DOCS_SCHEMA
    )
    labels = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(1000)]
    model = fit_toxicity(
        docs_df.filter("doc_id < 800"), make_df(spark, labels[:800], LABELS_SCHEMA)
    )
    shared_words_df = make_df(
        spark,
        [(1000, " ".join(w for w in long_text.split() if len(w) < 6))],
        DOCS_SCHEMA,
    )
    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 800").union(shared_words_df), model
    )
    assert collect_tuples(scored_df.select("doc_id", "predicted")) == [
        *labels[800:],
        (1000, 0),
    ]
    assert all(any(term[:4] == word[:4] for term in model.terms) for word in jargon)


def test_edge_case_rows_get_low_scores(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    docs_df = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"score": F.lit("old"), "key": F.lit("mine")}
    )
    scored_rows = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, [], LABELS_SCHEMA))
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score < 0.1 and (row.predicted, row.key) == (0, "mine")
        for row in scored_rows
    )
