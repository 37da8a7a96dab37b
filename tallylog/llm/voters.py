"""Cheap, noisy labeling functions for toxicity: lexicons and patterns that each cast one vote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylog.llm.arrays import ragged_to_binary, to_ragged_bytes
from tallylog.llm.shingles import PUNCTUATION_SPLIT_TABLE

_STEM_LENGTHS = range(4, 9)
_DENSITY_THRESHOLD = 1 / 500
_UNICODE_PUNCTUATION = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"


@dataclass(frozen=True)
class Lexicon:
    """A voter that flags texts containing ``least`` or more distinct ``terms``.

    A term is a lowercase word or a stem of four to eight characters. ``stem*`` matches any longer
    word with that prefix. ``stem+`` requires at least two distinct such words that together make up
    at least 1/500 of the tokens, which prevents chance matches in long texts.
    """

    name: str
    terms: tuple[str, ...]
    least: int = 1


@dataclass(frozen=True)
class Pattern:
    """A voter that flags texts containing a match for ``regex``. Uses RE2, so it runs in linear time."""

    name: str
    regex: str


Voter = Lexicon | Pattern

# Common abusive words, grouped by category and language.
_NAME_CALLING_TERMS = tuple(
    "idiot idiots moron morons imbecile cretin loser losers jerk fool clown".split()
)
_SCORN_TERMS = tuple(
    "stupid dumb pathetic worthless disgusting brainless repulsive".split()
)
_DEHUMANIZING_TERMS = tuple(
    "scum trash filth vermin subhuman parasites lowlife".split()
)
_PROFANITY_TERMS = tuple(
    "fuck fuck* shit shitty bullshit bitch bitch* asshole bastard".split()
)
_GERMAN_TERMS = tuple(
    "arschloch dummkopf vollidiot abschaum scheiße mistkerl trottel".split()
)
_FRENCH_TERMS = tuple("connard connasse salaud abruti ordure merde crétin".split())
_SPANISH_TERMS = tuple(
    "idiota imbécil estúpido gilipollas cabrón mierda escoria".split()
)
_INSULT_TERMS = _NAME_CALLING_TERMS + _SCORN_TERMS + _DEHUMANIZING_TERMS
_INSULT_PATTERN = "|".join(_INSULT_TERMS)

COMMON_VOTERS: tuple[Voter, ...] = (
    Lexicon("name_calling", _NAME_CALLING_TERMS),
    Lexicon("scorn", _SCORN_TERMS),
    Lexicon("dehumanizing", _DEHUMANIZING_TERMS),
    Lexicon("profanity", _PROFANITY_TERMS),
    Lexicon("several_insults", _INSULT_TERMS + _PROFANITY_TERMS, least=2),
    Lexicon("german", _GERMAN_TERMS),
    Lexicon("french", _FRENCH_TERMS),
    Lexicon("spanish", _SPANISH_TERMS),
    Pattern(
        "personal_attack",
        rf"(?i)\byou(?:'re| are)? (?:\w+ ){{0,2}}(?:{_INSULT_PATTERN})\b",
    ),
    Pattern(
        "shouted_insult", rf"\b(?:{_INSULT_PATTERN.upper()})\b|\b(?:{_INSULT_PATTERN})!"
    ),
    Pattern("threat", r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|beat|destroy) you\b"),
    Pattern("death_wish", r"(?i)\b(?:kill yourself|go die|hope you die|drop dead)\b"),
    Pattern("dismissal", r"(?i)\b(?:shut up|go to hell|nobody (?:likes|wants) you)\b"),
    Pattern(
        "masked_word",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|1d[i1][o0]t)",
    ),
)


def extract_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> pa.Table:
    """Return ``row`` and ``term`` for each text's distinct terms, limited to ``vocabulary`` if given."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    )
    data, offsets = to_ragged_bytes(normalized)
    cleaned = np.frombuffer(data.tobytes().translate(PUNCTUATION_SPLIT_TABLE), np.uint8)
    token_lists = pc.ascii_split_whitespace(
        ragged_to_binary(cleaned, offsets).view(pa.string())
    )
    tokens = token_lists.flatten().dictionary_encode()
    unique_tokens = tokens.dictionary
    lengths = pc.utf8_length(tokens.dictionary).to_numpy()
    row_token_keys = (
        pc.list_parent_indices(token_lists).to_numpy() << 32 | tokens.indices.to_numpy()
    )
    row_token_keys, counts = np.unique(row_token_keys, return_counts=True)
    rows, token_ids = np.divmod(row_token_keys, 1 << 32)
    frequencies = counts / token_lists.value_lengths().to_numpy()[rows]

    def build_term_table(
        terms: pa.Array, row_indices: np.ndarray, term_ids: np.ndarray
    ) -> pa.Table:
        is_included = (
            pc.not_equal(terms, "")
            if vocabulary is None
            else pc.is_in(terms, vocabulary)
        )
        mask = is_included.to_numpy(zero_copy_only=False)[term_ids]
        return pa.table({"row": row_indices[mask], "term": terms.take(term_ids[mask])})

    tables = [build_term_table(unique_tokens, rows, token_ids)]
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(unique_tokens, 0, stem_length)
        has_stem = lengths > stem_length
        if vocabulary is not None:
            has_stem &= pc.is_in(prefixes, pc.ascii_rtrim(vocabulary, "*+")).to_numpy(
                False
            )
        stems = prefixes.filter(has_stem).dictionary_encode()
        stem_mask = has_stem[token_ids]
        stem_ids = stems.indices.to_numpy()[
            np.cumsum(has_stem)[token_ids[stem_mask]] - 1
        ]
        row_stem_keys, group_ids = np.unique(
            rows[stem_mask] << 32 | stem_ids, return_inverse=True
        )
        is_dense = (np.bincount(group_ids) > 1) & (
            np.bincount(group_ids, frequencies[stem_mask]) >= _DENSITY_THRESHOLD
        )
        for suffix, matched_keys in (
            ("*", row_stem_keys),
            ("+", row_stem_keys[is_dense]),
        ):
            stem_terms = pc.binary_join_element_wise(stems.dictionary, suffix, "")
            tables.append(
                build_term_table(stem_terms, *np.divmod(matched_keys, 1 << 32))
            )
    return pa.concat_tables(tables)


def build_feature_matrix(
    texts: pa.Array, voters: Sequence[Voter], terms: Sequence[str] = ()
) -> np.ndarray:
    """Return a boolean matrix with a row per text and a column per voter, followed by one per term."""
    features = np.zeros((len(texts), len(voters) + len(terms)), bool)
    features[extract_sparse_features(texts, voters, terms)] = True
    return features


def extract_sparse_features(
    texts: pa.Array, voters: Sequence[Voter], terms: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nonzero (row, column) indices of :func:`build_feature_matrix`.

    The dense matrix is never materialized.
    """
    lexicon_terms = (
        term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms
    )
    term_to_column = {
        term: index
        for index, term in enumerate(dict.fromkeys([*terms, *lexicon_terms]))
    }
    vocabulary = pa.array(list(term_to_column), pa.string())
    occurrences = extract_terms(texts, vocabulary)
    rows = occurrences["row"].to_numpy()
    columns = pc.index_in(occurrences["term"], vocabulary).to_numpy()

    def apply_voter(voter: Voter) -> np.ndarray:
        if isinstance(voter, Pattern):
            return pc.match_substring_regex(texts, voter.regex).to_numpy(
                zero_copy_only=False
            )
        in_lexicon = np.isin(columns, [term_to_column[term] for term in voter.terms])
        return np.bincount(rows[in_lexicon], minlength=len(texts)) >= voter.least

    packed_indices = [
        np.flatnonzero(apply_voter(voter)) << 32 | index
        for index, voter in enumerate(voters)
    ]
    packed_indices.append((rows << 32 | columns + len(voters))[columns < len(terms)])
    return np.divmod(np.sort(np.concatenate(packed_indices)), 1 << 32)
