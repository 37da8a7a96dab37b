"""Allow or block URLs using glob rules, matched in a single pass by a Shift-And automaton.

See Baeza-Yates and Gonnet, "A New Approach to Text Searching" (1992).
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import to_ragged_bytes
from tallylog.llm.frames import make_text_udf, text_of, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# The masks take 64 bytes per state, so this caps their broadcast size at 64 MB.
_MAX_STATES = 1 << 20
_STATE_WORDS_PER_BATCH = 1 << 16
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs whose concatenated host and path match any of the ``globs``.

    ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``. ``**`` matches
    any sequence of characters, and a backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


# Site categories and file types commonly excluded from text corpora.
COMMON_BLOCK_RULES = (
    UrlRule("adult", BLOCK, ("*porn**", "*xxx**", "adult-**", "*.adult-**")),
    UrlRule("gambling", BLOCK, ("*casino**", "*poker**", "*betting**", "*-bets.**")),
    UrlRule("pills", BLOCK, ("*viagra**", "*-pills.**")),
    UrlRule("advertising", BLOCK, ("ads.**", "*.ads.**", "ads-**", "*.ads-**")),
    UrlRule("spam", BLOCK, ("spam-**", "*.spam-**")),
    UrlRule(
        "accounts",
        BLOCK,
        ("**/wp-admin/**", "**/wp-login.php", "**/login", "**/checkout"),
    ),
    UrlRule(
        "binaries", BLOCK, ("*/**.exe", "*/**.zip", "*/**.jpg", "*/**.png", "*/**.mp4")
    ),
)


def build_site_rules(rules: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from ``(verdict, host, path)``, sorted longest first with block rules winning ties.

    Each rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    """
    site_rules = []
    for verdict, host, path in rules:
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", host + path)
        suffixes = ["**"] if path else ["", "/**"]
        globs = tuple(
            f"{prefix}{escaped}{suffix}" for prefix in ("", "*.") for suffix in suffixes
        )
        site_rules.append(UrlRule(host + path, verdict, globs))
    return sorted(
        site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule] = COMMON_BLOCK_RULES,
    *,
    url_col: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Add ``host``, ``path``, the name of the first matching ``rule``, and the ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path extends from there to ``?``, ``#`` or the end. ``bare_hosts`` also strips the user info,
    port and trailing dot. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are matched in full in
    linear time, and no shuffle is needed. Rows are evaluated independently, so duplicate rows and
    empty DataFrames need no special handling. Raises ``ValueError`` if the globs total more than
    about a million bytes.
    """
    url = text_of(url_col)
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if bare_hosts:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")

    masks = compile_masks(rules)
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default])
    outcomes = pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])
    broadcast_rules = pages.sparkSession.sparkContext.broadcast((masks, outcomes))

    def match_urls(urls: pa.Array) -> pa.Array:
        masks, outcomes = broadcast_rules.value
        return outcomes.take(find_first_matching_rules(urls, **masks) % len(outcomes))

    batch_size = max(1, _STATE_WORDS_PER_BATCH // len(masks["initial"]))
    match_udf = make_text_udf(
        match_urls, "rule STRING, verdict STRING", max_rows=batch_size
    )
    parsed = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(parsed, match_udf(F.concat("host", "path")))


def compile_masks(rules: Sequence[UrlRule]) -> dict[str, np.ndarray]:
    """Compile all globs into Shift-And bitmasks, with a start bit per glob and a bit per byte to match.

    ``advance[c]`` holds the states entered from the previous state on byte c, and ``stay[c]`` holds
    those with a wildcard self-loop on c. ``owner`` maps each accepting state to its rule index.
    """
    max_states = sum(1 + len(glob.encode()) for rule in rules for glob in rule.globs)
    if max_states > _MAX_STATES:
        raise ValueError(
            f"The rules need up to {max_states} states, but the limit is {_MAX_STATES}"
        )
    num_words = max_states // 64 + 1
    advance, stay = np.zeros((2, 256, num_words), np.uint64)
    initial, accepting = np.zeros((2, num_words), np.uint64)
    owner = np.zeros(64 * num_words, np.int32)
    byte_values = np.arange(256)
    is_non_slash = byte_values != ord("/")
    is_utf8_continuation = byte_values & 0xC0 == 0x80

    def set_state_bit(mask: np.ndarray, *byte_indices: np.ndarray | int) -> None:
        mask[*byte_indices, state // 64] |= np.uint64(1 << state % 64)

    state = -1
    for rule_index, rule in enumerate(rules):
        for glob in rule.globs:
            state += 1
            set_state_bit(initial)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token in ("*", "**"):
                    set_state_bit(stay, is_non_slash if token == "*" else byte_values)
                elif token == "?":
                    state += 1
                    set_state_bit(advance, is_non_slash & ~is_utf8_continuation)
                    set_state_bit(stay, is_utf8_continuation)
                else:
                    for byte in token[-1].encode():
                        state += 1
                        set_state_bit(advance, byte)
            set_state_bit(accepting)
            owner[state] = rule_index
    return dict(
        initial=initial, advance=advance, stay=stay, accepting=accepting, owner=owner
    )


def find_first_matching_rules(
    urls: pa.Array,
    initial: np.ndarray,
    advance: np.ndarray,
    stay: np.ndarray,
    accepting: np.ndarray,
    owner: np.ndarray,
) -> np.ndarray:
    """Return the index of the first matching rule for each URL, or -1. Vectorized across URLs."""
    data, offsets = to_ragged_bytes(urls)
    order = np.argsort(np.diff(offsets))
    starts = offsets[order]
    sizes = np.diff(offsets)[order]
    states = np.tile(initial, (len(urls), 1))
    for position in range(sizes.max(initial=0)):
        active_rows = slice(np.searchsorted(sizes, position, "right"), None)
        active_states = states[active_rows]
        byte_values = data[starts[active_rows] + position]
        shifted = active_states << 1
        shifted[:, 1:] |= active_states[:, :-1] >> 63
        active_states &= stay[byte_values]
        active_states |= shifted & advance[byte_values]

    states &= accepting
    word_indices = (states != 0).argmax(axis=1)
    bits = states[np.arange(len(urls)), word_indices]
    first_match_states = 64 * word_indices + np.bitwise_count(~bits & (bits - 1)) % 64
    rule_indices = np.empty(len(urls), np.int64)
    rule_indices[order] = np.where(bits != 0, owner[first_match_states], -1)
    return rule_indices
