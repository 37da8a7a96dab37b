"""Test that the result for each text is independent of the other texts in its batch."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylog.llm import language
from tallylog.llm.minhash import MinHash
from tallylog.llm.shingles import character_shingles, word_shingles
from tallylog.llm.url_filter import UrlRule, compile_masks, find_first_matching_rules
from tallylog.llm.voters import Lexicon, Pattern, build_feature_matrix

MASKS = compile_masks([UrlRule(glob, "block", (glob,)) for glob in ("a*?", "**é", "")])
PROTOTYPES = language.trigram_vectors(np.array([97 << 21, 98 << 21]), 192).astype(float)
LABELING_FUNCTIONS = [Lexicon("words", ("ab", "aaaa*")), Pattern("line", "a\n")]


def minima(shingles, texts):
    minhash = MinHash(partial(shingles, width=3), percent=80, bands=2, rows=2, bits=1)
    return minhash.minima(minhash.shingles(texts)).tolist()


def nearest_language(texts):
    predictions = language._predict_nearest_language(
        texts, ("a", "b"), PROTOTYPES
    ).to_pylist()
    return [(row["lang_pred"], round(row["score"], 9)) for row in predictions]


STEPS = {
    "word minima": partial(minima, word_shingles),
    "character minima": partial(minima, character_shingles),
    "language": nearest_language,
    "signs": lambda texts: build_feature_matrix(
        texts, LABELING_FUNCTIONS, ["a", "aaaa+"]
    ).tolist(),
    "globs": lambda texts: find_first_matching_rules(texts, **MASKS).tolist(),
}


@pytest.mark.parametrize("step", STEPS.values(), ids=STEPS)
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("aaaAb /.\n\0éİ🙂", max_size=12), min_size=1, max_size=5))
def test_sliced_batch_matches_per_text_results(step, kind, texts):
    batch_results = step(pa.array(["before", *texts, "after"], kind)[1:-1])
    assert batch_results == [step(pa.array([text], kind))[0] for text in texts]
