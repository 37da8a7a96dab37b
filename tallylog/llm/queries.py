"""Jobs that run each operator with our standard settings on a directory of ``<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.llm.decontamination import find_contamination
from tallylog.llm.language import identify_language, fit_language_profiles
from tallylog.llm.line_dedup import dedup_lines
from tallylog.llm.near_duplicates import near_duplicate_groups
from tallylog.llm.packing import pack_documents
from tallylog.llm.quality import evaluate_quality
from tallylog.llm.sharding import assign_shards, document_weight
from tallylog.llm.toxicity import fit_toxicity, score_toxicity
from tallylog.llm.url_filter import (
    ALLOW,
    BLOCK,
    COMMON_BLOCK_RULES,
    apply_url_rules,
    build_site_rules,
)
from tallylog.llm.warc import (
    PAGE_ID_HEADER,
    quarantine_gaps,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tallylog.sources.output import Output
from tallylog.sources.tables import repartition_if_needed

# Crawl policy as (verdict, host, path) rules.
SITE_POLICY = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_pieces(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document piece within 2,048-token training sequences."""
    docs = _read_documents(spark, tables)
    return pack_documents(docs, tokenizer_file or default_tokenizer(), with_ids=False)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(_read_documents(spark, tables))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` for evaluation."""
    docs = _read_documents(spark, tables)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        docs, read_corpus_table(spark, tables, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's URL filter verdict.

    The longest matching site policy ``rule`` takes precedence over a blocked ``category``.
    """
    site_rules = build_site_rules(SITE_POLICY)
    pages = read_corpus_table(spark, tables, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    return apply_url_rules(
        pages, [*site_rules, *COMMON_BLOCK_RULES], bare_hosts=False
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("category"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    return evaluate_quality(read_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``<output>/warc``, then read them back and summarize each record."""
    out = Output(spark, output)
    write_warc(read_corpus_table(spark, tables, "pages"), out.path("warc"))
    entries = read_warc(spark, out.path("warc")).withColumns(
        {
            "page_id": F.col("headers")[PAGE_ID_HEADER.lower()].cast("long"),
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    records = quarantine_gaps(entries.drop("headers", "payload", "url"), out)
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def document_shards(
    spark: SparkSession, tables: str, output: str | None = None, shards: int = 8
) -> DataFrame:
    """Return each document's ``shard`` and its position within that shard (``slot``).

    Slot maps are saved to ``<output>/slot_map``. ``law`` names the sharding strategy, which balances
    shards by bytes. A document's assignment after adding a shard therefore depends on all other
    documents, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, tables, "documents")
    return assign_shards(docs, Output(spark, output).path("slot_map"), shards).select(
        "doc_id",
        document_weight("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    docs = _read_documents(spark, tables)
    held_out = _in_fold(2, of=4)
    profiles = fit_language_profiles(docs.filter(~held_out))
    return identify_language(docs, profiles).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from each document any line that is a near-duplicate of an earlier corpus line."""
    docs = _read_documents(spark, tables).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    items = read_corpus_table(spark, tables, "benchmark")
    return find_contamination(_read_documents(spark, tables), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, tables, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold).alias(
        "held_out"
    )
