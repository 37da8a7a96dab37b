"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import iter_chunk_slices, matrix_to_binary
from tallylog.llm.buckets import shared_buckets
from tallylog.llm.frames import (
    Batches,
    Workspace,
    get_unused_column_name,
    with_columns_no_pushdown,
    deduplicate_documents,
)
from tallylog.llm.linking import find_similarity_groups
from tallylog.llm.minhash import MinHash
from tallylog.llm.shingles import character_shingles

_CHUNK_BYTES = 1 << 17


def dedup_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 7,
    percent: int = 80,
    bands: int = 24,
    rows: int = 5,
) -> DataFrame:
    """Keep one line per cluster of near-duplicates, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on ``\\n``. Two lines match if their sets of ``width``-character shingles have a
    Jaccard similarity of at least ``percent`` / 100, ignoring surrounding whitespace and ASCII case.
    Candidate pairs share one of ``bands`` MinHash bands of ``rows`` values and are verified on the
    full sets. With the defaults, recall is 99.99% at the threshold and higher above it. Each
    connected component keeps its earliest line in the document with the smallest id. Exact
    duplicates are detected by a 64-bit hash.

    Blank lines are always kept and are not counted. Null texts stay null, and a document with every
    line removed is kept with just its blank lines. Long texts and lines are not truncated. Rows with
    the same id and text are deduplicated; other rows sharing an id are separate documents, ordered
    by text hash. Null ids sort last. Empty input gives an empty result.
    """
    minhash = MinHash(
        partial(character_shingles, width=width), percent, bands, rows, bits=4
    )
    docs = deduplicate_documents(docs, id_col, text_col)
    doc_key = F.struct(
        F.col(id_col).isNull().alias("is_anonymous"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(doc_key.alias("document"), F.col(text_col).alias("text"))
        lines_to_keep = workspace.keep(_select_lines_to_keep(texts, minhash, workspace))

    key_col, indices_col, lines_col = (
        get_unused_column_name(docs, name) for name in ("document", "numbers", "lines")
    )
    joined = docs.join(
        lines_to_keep.toDF(key_col, indices_col), doc_key == F.col(key_col), "left"
    )
    joined = joined.withColumns(
        {
            lines_col: _split_lines(text_col),
            indices_col: F.coalesce(indices_col, F.array()),
        }
    )
    all_indices = F.sequence(F.lit(0), F.size(lines_col) - 1)
    blank_indices = F.filter(all_indices, lambda i: _is_blank(F.get(lines_col, i)))
    output_lines = F.transform(
        F.sort_array(F.concat(indices_col, blank_indices)),
        lambda i: F.get(lines_col, i),
    )
    n_lines = (F.size(lines_col) - F.size(blank_indices)).cast("long")
    is_unchanged = F.col(text_col).isNull() | (F.size(indices_col) == F.size(lines_col))
    output_columns = {
        text_col: F.when(is_unchanged, F.col(text_col)).otherwise(
            F.array_join(output_lines, "\n")
        ),
        "n_lines": n_lines,
        "n_removed_lines": n_lines - F.size(indices_col),
    }
    return with_columns_no_pushdown(joined, output_columns).drop(
        key_col, indices_col, lines_col
    )


def _split_lines(text_col: str) -> Column:
    # Splitting also replaces invalid UTF-8 bytes.
    return F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\v\f\r")) == ""


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "document", F.posexplode_outer(_split_lines("text")).alias("number", "text")
    )
    return lines.filter(~_is_blank(F.col("text"))).withColumn(
        "node", F.xxhash64("text")
    )


def _select_lines_to_keep(
    texts: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Return, per document, the indices of the lines that occur first in their clusters.

    Every step is an aggregation, so a line that appears in all documents costs one row per task.
    """
    first_position = F.min(F.struct("document", "number")).alias("place")
    line_counts = workspace.save(
        _explode_lines(texts)
        .groupBy("node")
        .agg(first_position, F.count("*").alias("copies"))
    )
    # Duplicates in different batches each emit band keys, so all of them count toward a task's load.
    first_occurrences = line_counts.drop("copies")
    n_lines = line_counts.agg(F.sum("copies")).first()[0] or 0
    sorted_lines = _explode_lines(
        texts.sortWithinPartitions("document.content")
    ).select("node", "text")
    compute_keys = partial(_compute_band_keys, minhash=minhash)
    members = shared_buckets(sorted_lines, n_lines * minhash.bands, compute_keys)
    clusters = find_similarity_groups(
        members, _explode_lines(texts), minhash, workspace
    )
    representatives = (
        first_occurrences.join(clusters, "node")
        .groupBy("component")
        .agg(F.min("place"))
    )
    positions = (
        first_occurrences.join(clusters, "node", "left_anti")
        .union(representatives)
        .select("place.*")
    )
    return (
        positions.repartition("document")
        .groupBy("document")
        .agg(F.collect_list("number"))
    )


def _compute_band_keys(batches: Batches, minhash: MinHash) -> Batches:
    for batch in filter(len, batches):
        nodes, first_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        texts = batch["text"].take(first_indices)
        keys = [
            minhash.band_keys(minhash.minima(minhash.shingles(texts[chunk])))
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        ]
        yield pa.record_batch(
            {"node": nodes, "keys": matrix_to_binary(np.vstack(keys))}
        )
