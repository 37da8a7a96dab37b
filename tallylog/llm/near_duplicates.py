"""Near-duplicate document detection using b-bit MinHash over word shingles."""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import iter_chunk_slices, matrix_to_binary
from tallylog.llm.buckets import shared_buckets
from tallylog.llm.frames import Batches, Workspace, text_of, deduplicate_documents
from tallylog.llm.linking import find_similarity_groups
from tallylog.llm.minhash import MinHash, shingle_sets
from tallylog.llm.shingles import word_shingles

_CHUNK_BYTES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    bands: int = 64,
    rows: int = 5,
    bits: int = 2,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the minimum id in the connected component, and that
    document is marked ``kept``. Candidate pairs share one of ``bands`` LSH bands of ``rows`` MinHash
    values. They are prefiltered by counting equal ``bits``-bit values in packed signatures, then
    verified against the full shingle sets. With the defaults, the false negative rate for pairs
    exactly at the threshold is about one in a million.

    Null, empty and blank texts have no shingles and never match. A text with fewer than ``width``
    words yields one shingle, and long texts are not truncated. Duplicate rows get the same result.
    Different texts with the same id share their matches. A row with a null id joins the component
    of an identical shingle set if one exists; otherwise it is kept, with a null ``component_id``.
    Other columns are not read, and empty input returns an empty result.
    """
    minhash = MinHash(partial(word_shingles, width=width), percent, bands, rows, bits)
    texts = docs.select(
        F.col(id_col).cast("long").alias("node"), text_of(text_col).alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        schema = "node BIGINT, n_shingles BIGINT, digest BINARY, keys BINARY"
        signatures = workspace.save(
            texts.mapInArrow(partial(_sign, minhash=minhash), schema)
        )
        # Collapse exact duplicates before any shuffle, and match only one representative of each.
        by_digest = signatures.filter("n_shingles > 0 AND node IS NOT NULL").groupBy(
            "digest"
        )
        min_node = F.min("node").alias("node")
        representatives = by_digest.agg(min_node, F.any_value("keys").alias("keys"))
        representatives = representatives.sortWithinPartitions("digest").drop("digest")
        bucket_members = shared_buckets(representatives, signatures.count() * bands)
        groups = find_similarity_groups(bucket_members, texts, minhash, workspace)

        component = F.coalesce("component", "node")
        digest_components = by_digest.agg(min_node).join(groups, "node", "left")
        digest_components = digest_components.select(
            "digest", component.alias("component")
        )
        result = workspace.lookup(
            signatures.drop("keys"), digest_components, "digest", "left"
        ).select(
            F.col("node").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            F.col("node").eqNullSafe(component).alias("kept"),
        )
        return workspace.keep(result)


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, with all of their columns.

    Rows are first deduplicated by id and text. Rows with a null id are never dropped as duplicates
    of other documents.
    """
    docs = deduplicate_documents(docs, id_col, text_col)
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    duplicate_ids = groups.filter(~F.col("kept")).select(id_col)
    return docs.join(duplicate_ids, docs[id_col] == duplicate_ids[id_col], "left_anti")


def _sign(batches: Batches, minhash: MinHash) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            shingles = minhash.shingles(batch["text"][chunk])
            unique_shingles = shingle_sets(shingles)
            yield pa.record_batch(
                {
                    "node": batch["node"][chunk],
                    "n_shingles": [len(hashes) for hashes in unique_shingles],
                    "digest": [
                        hashlib.sha256(hashes).digest()[:16]
                        for hashes in unique_shingles
                    ],
                    "keys": matrix_to_binary(
                        minhash.band_keys(minhash.minima(shingles))
                    ),
                }
            )
