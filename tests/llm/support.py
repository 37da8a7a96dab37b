"""Small synthetic test corpora and brute-force reference implementations."""

import re
import string
from contextlib import contextmanager
from itertools import combinations

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ONE",
    "1234 %%% 5678",
    "Éa\u00a0b\u2003c 漢字 🙂\x00x\x85y",
    "a b c a b c a b c\na b c\na b c\r\n",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def random_text(rng, num_words, alphabet="abcdefghijklmnop"):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def shingle_set(tokens, width):
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(sets, threshold_pct):
    """Map each key to the smallest key in its cluster, using all-pairs Jaccard similarity."""

    def are_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    pairs = combinations(sets, 2)
    return reference_components(
        sets, ((i, j) for i, j in pairs if are_similar(sets[i], sets[j]))
    )


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
