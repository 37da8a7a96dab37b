"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages but
the last preserve their input columns, regardless of column names. Every stage processes the full
text of each document and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.llm.decontamination import find_contamination
from tallylog.llm.frames import use_small_batches
from tallylog.llm.language import UNDETERMINED, identify_language, fit_language_profiles
from tallylog.llm.line_dedup import dedup_lines
from tallylog.llm.near_duplicates import drop_near_duplicates
from tallylog.llm.packing import pack_documents
from tallylog.llm.queries import default_tokenizer, read_corpus_table
from tallylog.sources.files import Folder
from tallylog.sources.scratch import materialize
from tallylog.sources.tables import repartition_if_needed

# Text in a script that no language uses scores about 0, with a standard deviation of 0.022.
MIN_LANGUAGE_SCORE = 0.08

_REQUIRED_COLUMNS = "doc_id", "text"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the ``lang`` labels and drop documents that match none of them.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are still
    classified by their text; if every ``lang`` is null, the result is empty. Duplicate rows are
    either all kept or all dropped.
    """
    use_small_batches(spark)
    scored_df = identify_language(
        _alias_passthrough_columns(docs), fit_language_profiles(docs)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_column_names(scored_df.filter(is_known), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped; those that had none (e.g. null text) are kept.
    Duplicate rows are collapsed into one.
    """
    deduped_df = dedup_lines(_alias_passthrough_columns(docs))
    should_keep = (F.col("n_lines") == 0) | (
        F.col("n_removed_lines") < F.col("n_lines")
    )
    filtered_df = _restore_column_names(deduped_df.filter(should_keep), docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents with no words or no ID are kept. Duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table by 5% or more.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Every row is packed, including duplicates. A null text produces only the end token.
    """
    use_small_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``<sf_dir>/documents.parquet`` and return the packed chunks.

    Each stage is materialized as Parquet for the next to read, in ``<output>/<stage>`` or, without
    ``output``, in session-scoped scratch space. Stages already present in ``output`` are skipped,
    so an interrupted run can be resumed; use a new directory for new documents.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        compute = partial(stage, spark, repartition_if_needed(docs), sf_dir)
        docs = (
            _materialize_stage(Folder(spark, output) / name, compute)
            if output
            else materialize(compute())
        )
    return docs


def _materialize_stage(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    folder.build_once(lambda staging_dir: compute().write.parquet(staging_dir.path))
    return folder.spark.read.parquet(folder.path)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns positional aliases so that operators cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in _REQUIRED_COLUMNS else f"column_{i}"
            for i, name in indexed_columns
        )
    )


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
