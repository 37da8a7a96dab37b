"""Test language identification on held-out text in synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylog.llm.language import (
    identify_language,
    fit_language_profiles,
    trigram_vectors,
)
from tests.support import as_dict, make_df, collect_tuples

SCHEMA = "text STRING, lang STRING"
# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "ab": "ka to mi ru se",
    "ba": "ak ot im ur es",
    "cy": "жа ло ни ву ре",
    "ha": "山 川 田 木 火",
}


def make_samples(seed, samples_per_lang, num_words):
    rng = random.Random(seed)

    def make_word(lang):
        return "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))

    langs = list(SYLLABLES) * samples_per_lang
    return [
        (" ".join(make_word(lang) for _ in range(num_words)), lang) for lang in langs
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [
        (None, "ab"),
        ("123", "digits"),
        ("zzz", None),
        *[("kaka kaka", "ab")] * 100,
    ]
    return fit_language_profiles(
        make_df(spark, make_samples(1, 40, 50) + edge_cases, SCHEMA).repartition(3)
    )


def test_identifies_held_out_texts_of_any_length_and_case(spark, profiles):
    rows = make_samples(2, 50, 12) + make_samples(3, 1, 200_000)
    rows += [(text.upper(), lang) for text, lang in rows[:8]]
    predictions = (
        identify_language(make_df(spark, rows, SCHEMA), profiles).drop("text").collect()
    )
    assert profiles.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.3 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text(spark, profiles):
    text = f"{make_samples(4, 1, 3000)[0][0]} {make_samples(4, 1, 30_000)[2][0]}"
    assert (
        identify_language(make_df(spark, [(text, "")], SCHEMA), profiles)
        .first()
        .lang_pred
        == "cy"
    )


def test_handles_texts_without_letters_or_in_unknown_script(spark, profiles):
    rows = [(text, None) for text in (None, "", "12 %\n🙂", "λόγος και αριθμός")]
    docs_df = make_df(spark, rows, SCHEMA).withColumns(
        {"score": F.lit("old"), "fields": F.lit(1)}
    )
    predictions = collect_tuples(
        identify_language(docs_df, profiles).select("lang_pred", "score", "fields")
    )
    assert predictions[:3] == [("und", 0.0, 1)] * 3
    assert predictions[3][0] in SYLLABLES and predictions[3][1] < 0.08


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(spark):
    docs_df = make_df(spark, [("same", "y"), ("same", "x")], SCHEMA)
    for train_df, expected in [(docs_df, "x"), (docs_df.limit(0), "und")]:
        result_df = identify_language(docs_df, fit_language_profiles(train_df)).select(
            "lang", "lang_pred"
        )
        assert as_dict(result_df) == {"x": expected, "y": expected}


def test_permuted_trigrams_have_nearly_orthogonal_vectors():
    trigrams = [(97, 98, 99), (99, 98, 97), (98, 97, 99), (97, 97, 97), (97, 98, 0)]
    vectors = trigram_vectors(
        np.array([a << 42 | b << 21 | c for a, b, c in trigrams]), 2048
    )
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(len(trigrams))).max() < 0.1
