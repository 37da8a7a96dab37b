"""Language identification with hyperdimensional character trigram profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them. Texts and languages are sums of their trigram vectors.
See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import (
    RaggedArray,
    iter_chunk_slices,
    to_code_points,
    mix64,
    deterministic_random_uint64,
    offsets_to_row_indices,
    find_run_offsets,
)
from tallylog.llm.frames import Batches, make_text_udf, text_of, with_struct_fields

UNDETERMINED = "und"

_MAX_LANGUAGES = 2048
_LETTER_BITS = 21
_CHUNK_BYTES, _CHUNK_ROWS = 1 << 20, 256
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles: the sorted ``languages``, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = 2048,
) -> LanguageProfiles:
    """Fit one prototype per language by summing the trigram vectors of its texts.

    Trigrams are weighted by the square root of their count, so heavily duplicated texts do not
    dominate a profile. Rows with a null language or no letters are ignored, duplicate rows are all
    counted, and empty input yields no languages. More than 2,048 languages raises ``ValueError``,
    which bounds the data that is collected and broadcast.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    lang = F.col(lang_col).cast("string")
    text = text_of(text_col)
    labeled_docs = docs.filter(lang.isNotNull()).select(
        lang.alias("lang"), text.alias("text")
    )
    counts = labeled_docs.mapInArrow(
        _count_trigrams, "lang STRING, trigram BIGINT, n BIGINT"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))

    # Each language has at most 32 partial sums, however many trigrams its script has.
    partial_sums = totals.repartition(
        min(32, docs.sparkSession.sparkContext.defaultParallelism)
    )
    partial_sums = partial_sums.mapInArrow(
        partial(_sum_language_vectors, dimensions=dimensions),
        "lang STRING, part ARRAY<DOUBLE>",
    )
    prototype = F.aggregate(
        F.collect_list("part"),
        F.array_repeat(F.lit(0.0), dimensions),
        lambda acc, vector: F.zip_with(acc, vector, lambda x, y: x + y),
    )
    profiles = partial_sums.groupBy("lang").agg(prototype.alias("prototype"))
    profiles = profiles.orderBy("lang").limit(_MAX_LANGUAGES + 1).toArrow()
    if len(profiles) > _MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {_MAX_LANGUAGES} values")
    prototypes = (
        pc.list_flatten(profiles["prototype"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageProfiles(tuple(profiles["lang"].to_pylist()), prototypes)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, its cosine similarity from 0 to 1.

    Texts are read in full, without a shuffle. Null texts and texts with no letters get ``und`` and
    a score of 0, as do all texts if ``profiles`` is empty. Ties go to the first language by name.
    Rows are scored independently, so duplicate rows and empty input need no special handling.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )
    predict_udf = make_text_udf(
        lambda texts: _predict_nearest_language(texts, *broadcast_profiles.value),
        "lang_pred STRING, score DOUBLE",
        max_bytes=_CHUNK_BYTES,
        max_rows=_CHUNK_ROWS,
    )
    return with_struct_fields(docs, predict_udf(text_of(text_col)))


def _extract_trigrams(texts: pa.Array) -> RaggedArray:
    """Return the lowercase trigram centered on each letter, with non-letters encoded as 0."""
    code_points, offsets = to_code_points(texts)
    letter_lookup = np.zeros(code_points.max(initial=0) + 1, np.int64)
    for code_point in pc.unique(pa.array(code_points)).to_pylist():
        if chr(code_point).isalpha():
            letter_lookup[code_point] = ord(chr(code_point).lower()[0])
    letters = letter_lookup[np.insert(code_points, offsets, 0)]
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    letter_indices = np.flatnonzero(letters[1:-1] != 0)
    return trigrams[letter_indices], np.searchsorted(
        letter_indices, offsets + np.arange(len(offsets))
    )


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a vector of +1 and -1, using XOR on sign bits for multiplication."""
    seeds = deterministic_random_uint64(dimensions // 64)
    signs = np.zeros((len(trigrams), len(seeds)), np.uint64)
    for position in range(3):
        letters = (trigrams >> position * _LETTER_BITS) % (1 << _LETTER_BITS)
        signs ^= np.roll(
            mix64(mix64(letters.astype(np.uint64))[:, None] + seeds), position, axis=1
        )
    return (1 - 2 * np.unpackbits(signs.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _sum_trigram_vectors(
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the weighted sum of trigram vectors per output row. Equal trigrams must be adjacent.

    Weights are rounded to integers, so the sums do not depend on how texts are batched.
    """
    sums = np.zeros(shape)
    offsets = find_run_offsets(trigrams)
    for start in range(0, len(offsets) - 1, _TRIGRAM_BATCH_SIZE):
        bounds = offsets[start : start + _TRIGRAM_BATCH_SIZE + 1]
        chunk = slice(bounds[0], bounds[-1])
        weights = np.zeros((shape[0], len(bounds) - 1), np.float32)
        weights[row_indices[chunk], offsets_to_row_indices(bounds)] = np.rint(
            2 * np.sqrt(counts[chunk])
        )
        sums += weights @ trigram_vectors(trigrams[bounds[:-1]], shape[1])
    return sums


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = [
                pc.value_counts(pa.array(_extract_trigrams(texts[chunk])[0]))
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES // 4)
            ]
            table = pa.Table.from_struct_array(pa.concat_arrays(counts))
            table = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = [
                pa.repeat(lang, len(table)),
                table["values"],
                table["counts_sum"],
            ]
            yield from pa.table(columns, ["lang", "trigram", "n"]).to_batches()


def _sum_language_vectors(batches: Batches, dimensions: int) -> Batches:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        batch = batch.sort_by("trigram")
        langs = batch["lang"].dictionary_encode()
        columns = (
            column.to_numpy()
            for column in (langs.indices, batch["trigram"], batch["n"])
        )
        vectors = _sum_trigram_vectors(*columns, (len(langs.dictionary), dimensions))
        for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
            totals[lang] = totals.get(lang, 0) + vector
    if totals:
        yield pa.record_batch({"lang": list(totals), "part": list(totals.values())})


def _predict_nearest_language(
    texts: pa.Array, languages: tuple[str, ...], prototypes: np.ndarray
) -> pa.Array:
    trigrams, offsets = _extract_trigrams(texts)
    best_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        encoded = pa.array(trigrams).dictionary_encode()
        pair_keys = encoded.indices.to_numpy() * np.int64(
            len(texts)
        ) + offsets_to_row_indices(offsets)
        pair_keys.sort()
        bounds = find_run_offsets(pair_keys)
        trigram_indices, row_indices = np.divmod(pair_keys[bounds[:-1]], len(texts))
        shape = len(texts), prototypes.shape[1]
        vectors = _sum_trigram_vectors(
            row_indices,
            encoded.dictionary.to_numpy()[trigram_indices],
            np.diff(bounds),
            shape,
        )
        norm_products = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        similarities = vectors @ prototypes.T / np.maximum(norm_products, 1)
        best_indices = np.where(
            np.diff(offsets) > 0, similarities.argmax(axis=1), best_indices
        )
        scores = similarities.max(axis=1).clip(0, 1)
    predictions = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])
