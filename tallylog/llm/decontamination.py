"""Detect test-set contamination in documents using an Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallylog.llm.arrays import sizes_to_offsets
from tallylog.llm.frames import (
    make_text_udf,
    get_unused_column_name,
    text_of,
    with_struct_fields,
)
from tallylog.llm.shingles import PUNCTUATION_SPLIT_TABLE, find_word_spans
from tallylog.sources.scratch import materialize

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "start_word", "end_word"], pa.int64())
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)

# Word count and source item ids for each pattern in the automaton.
_Patterns = list[tuple[int, tuple[str, ...]]]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    max_item_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` columns.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. Each n-gram of
    ``window`` words in any of an item's ``item_text_cols`` (e.g. question and answer) is a pattern;
    a shorter text forms a single pattern. ``n_hit`` counts the words covered by a match. A document
    is contaminated if it has a match and at least ``percent`` percent of its words are covered.
    ``item_ids`` lists the matched items, sorted as strings. ``spans`` holds the ranges of matched
    words as end-exclusive offsets, both in code points of the original text and in words.

    Each text is scanned once in full, without shuffling documents. Every Python worker holds the
    automaton (about 500 bytes per byte of item data), so at most ``max_item_bytes`` are collected
    at a time. Larger test sets give the same result but need one pass per partition of the items.

    Null texts have no words. Items without words match nothing, items with a null id match but are
    not listed, and duplicate items count once. Documents are scored independently, so duplicate
    rows and empty input need no special handling. If ``items`` is empty, nothing matches.
    """
    item_text = F.explode(F.array(*map(text_of, item_text_cols))).alias("text")
    items = items.select(
        F.col(item_id_col).cast("string").alias("id"), item_text
    ).where("text != ''")
    text = text_of(text_col)
    result_col = get_unused_column_name(docs, "findings")
    partitions = _parts(items, max_item_bytes)
    docs = docs.withColumn(result_col, _build_scan_udf(next(partitions), window)(text))
    for partition in partitions:
        partial_col = get_unused_column_name(docs, "more")
        docs = materialize(docs).withColumn(
            partial_col, _build_scan_udf(partition, window)(text)
        )
        docs = docs.withColumn(
            result_col, _merge_match_results(F.col(result_col), F.col(partial_col))
        ).drop(partial_col)

    result_df = with_struct_fields(docs, F.col(result_col)).drop(result_col)
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return result_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * n_words)
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from the text, so a document can be cleaned instead of dropped."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


def _parts(items: DataFrame, max_bytes: int, depth: int = 0) -> Iterator[DataFrame]:
    """Recursively hash-partition the distinct items until each partition fits in ``max_bytes``."""
    item_bytes = F.octet_length(F.concat_ws("", "id", "text"))
    total_bytes, largest_bytes = (
        items.distinct().agg(F.sum(item_bytes), F.max(item_bytes)).first()
    )
    if not total_bytes or total_bytes <= max_bytes:
        yield items.distinct()
    elif largest_bytes > max_bytes:
        raise ValueError(
            f"One item has {largest_bytes} bytes, but max_item_bytes is {max_bytes}"
        )
    else:
        partition_id = F.pmod(F.xxhash64(F.lit(depth), "id", "text"), 2)
        for i in range(2):
            yield from _parts(items.where(partition_id == i), max_bytes, depth + 1)


def _build_scan_udf(items: DataFrame, window: int) -> Callable[[Column], Column]:
    broadcast_automaton = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.collect(), window)
    )

    def scan(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_scan_text(text, *broadcast_automaton.value) for text in encoded_texts],
            _MATCH_RESULT_TYPE,
        )

    return make_text_udf(scan, from_arrow_type(_MATCH_RESULT_TYPE).simpleString())


def _merge_match_results(left: Column, right: Column) -> Column:
    """Combine the results of two item partitions, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        merged_span = last_span
        for name in ("end", "end_word"):
            merged_span = merged_span.withField(
                name, F.greatest(last_span[name], span[name])
            )
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        should_merge = span["start_word"] <= last_span["end_word"]
        return F.when(should_merge, extended).otherwise(F.array_append(acc, span))

    sorted_spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    spans = F.aggregate(sorted_spans, F.slice(sorted_spans, 1, 0), merge_span)
    sizes = F.transform(spans, lambda span: span["end_word"] - span["start_word"])
    n_hit = F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, size: acc + size)
    item_ids = F.sort_array(F.array_union(left["item_ids"], right["item_ids"]))
    return (
        left.withField("n_hit", n_hit)
        .withField("item_ids", item_ids)
        .withField("spans", spans)
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(PUNCTUATION_SPLIT_TABLE).split()


def _to_match_string(words: list[bytes]) -> str:
    """Join words, one character per byte, padding with spaces so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Sequence[tuple[str | None, str]], window: int
) -> tuple[ahocorasick.Automaton | None, _Patterns]:
    ids_by_pattern: dict[str, set[str | None]] = defaultdict(set)
    for item_id, text in items:
        if words := _split_words(text.encode()):
            for start in range(max(1, len(words) - window + 1)):
                ids_by_pattern[_to_match_string(words[start : start + window])].add(
                    item_id
                )
    if not ids_by_pattern:
        return None, []
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(ids_by_pattern):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return automaton, [
        (key.count(" ") - 1, tuple(ids - {None})) for key, ids in ids_by_pattern.items()
    ]


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton | None, patterns: _Patterns
) -> tuple:
    words = _split_words(text)
    matches = list(automaton.iter(_to_match_string(words))) if patterns else []
    if not matches:
        return len(words), 0, [], []

    # A match ends on the space after its last word, so its end offset maps to a word index.
    data, starts, sizes, _ = find_word_spans(
        pa.array([text], pa.large_binary()), PUNCTUATION_SPLIT_TABLE
    )
    match_ends = np.searchsorted(
        sizes_to_offsets(sizes + 1), [end for end, _ in matches]
    )
    match_starts = match_ends - [patterns[pattern_id][0] for _, pattern_id in matches]
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(words) + 1)
        for indices in (match_starts, match_ends)
    )
    is_hit = np.cumsum(start_counts - end_counts) > 0
    start_words, end_words = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )

    char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
    span_starts = char_offsets[starts[start_words]]
    span_ends = char_offsets[(starts + sizes)[end_words - 1]]
    item_ids = {
        item_id
        for pattern_id in {pattern_id for _, pattern_id in matches}
        for item_id in patterns[pattern_id][1]
    }
    spans = list(
        zip(
            *(
                bound.tolist()
                for bound in (span_starts, span_ends, start_words, end_words)
            )
        )
    )
    return len(words), int(is_hit.sum()), sorted(item_ids), spans
