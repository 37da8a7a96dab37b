"""Tests for the URL-matching automaton against equivalent regexes. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylog.llm.queries import SITE_POLICY
from tallylog.llm.url_filter import (
    COMMON_BLOCK_RULES,
    UrlRule,
    compile_masks,
    find_first_matching_rules,
    apply_url_rules,
    build_site_rules,
)
from tests.support import make_df, collect_tuples

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
CASES = {
    "http://Example.ORG/en/12?x=/es/": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://a.b.example.org/es/#x": (
        "a.b.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://noexample.org/es/": ("noexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "x://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
    "http://É.net/a.com/de/": ("É.net", "/a.com/de/", None, "allow"),
    "http://a.net/to/http://b.org/": ("a.net", "/to/http://b.org/", None, "allow"),
    "http://casino.example.net": ("casino.example.net", "", "gambling", "block"),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://me@example.com.:80/de/": ("example.com", "/de/", "com/de/", "block"),
    f"http://a.net/{'x' * 50_000}.exe": (
        "a.net",
        f"/{'x' * 50_000}.exe",
        "binaries",
        "block",
    ),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def as_regex(glob):
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return re.compile(
        "".join(WILDCARDS.get(token, re.escape(token[-1])) for token in tokens)
    )


@pytest.mark.parametrize("seed", range(5))
def test_first_matching_rule_agrees_with_regex_reference(seed):
    rng = random.Random(seed)
    tokens = [*"aab/é?*", "**", r"\*"]
    globs = ["".join(rng.choices(tokens, k=rng.randint(5, 9))) for _ in range(80)] + [
        "ab" * 70,
        "",
    ]
    urls = [
        "".join(rng.choices("aab/é漢*", k=rng.randrange(12))) for _ in range(2000)
    ] + ["ab" * 70]
    masks = compile_masks([UrlRule(glob, "block", (glob,)) for glob in globs])
    patterns = list(enumerate(map(as_regex, globs)))
    expected = [
        next((index for index, regex in patterns if regex.fullmatch(url)), -1)
        for url in urls
    ]
    assert len(masks["initial"]) > 8 and len(set(expected)) > 10
    assert find_first_matching_rules(pa.array(urls), **masks).tolist() == expected


def test_longest_site_rule_takes_precedence_with_glob_fallback(spark):
    pages_df = make_df(
        spark, [(url, "old") for url in [*CASES, *CASES]], "url STRING, host STRING"
    )
    result_df = apply_url_rules(
        pages_df, [*build_site_rules(SITE_POLICY), *COMMON_BLOCK_RULES]
    )
    assert (
        collect_tuples(result_df)
        == [(url, *expected) for url, expected in CASES.items()] * 2
    )


def test_handles_ties_literal_wildcards_and_empty_rules(spark):
    rules = build_site_rules(
        [("allow", "a.net", ""), ("block", "a.net", ""), ("block", "b.net", "/*")]
    )
    urls = ["x://a.net", "x://a.network/", "x://b.net/*", "x://b.net/c"]
    pages_df = make_df(spark, [(url,) for url in urls], "url STRING")
    assert [row.verdict for row in apply_url_rules(pages_df, rules).collect()] == [
        "block",
        "allow",
    ] * 2
    assert (
        apply_url_rules(pages_df, [], default="block")
        .filter(F.col("verdict") == "block")
        .count()
        == 4
    )
