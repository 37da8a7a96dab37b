"""End-to-end tests for the corpus jobs and pipeline. All text generated here is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylog.llm import queries, queries_sql
from tallylog.sources.scratch import materialize
from tests.llm.support import random_text
from tests.support import as_dict, row_multiset, to_arrow

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
}
STATEMENTS = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}
JOBS = [
    *STATEMENTS,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.document_shards,
    queries.document_languages,
    queries.deduplicated_lines,
    corpus_pipeline.run,
]


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, medium_tables, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(medium_tables, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(STATEMENTS[job]).to_arrow_table()
    actual_df = job(spark, medium_tables)
    assert actual_df.columns == expected.column_names
    assert row_multiset(actual_df) == row_multiset(expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job, truth, is_right, least",
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
    ],
)
def test_held_out_accuracy(spark, medium_tables, job, truth, is_right, least):
    labels_df = queries.read_corpus_table(spark, medium_tables, truth)
    held_out_df = job(spark, medium_tables).filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("job", [queries.quality_verdicts, queries.document_shards])
def test_native_jobs_do_not_start_python_workers(
    spark, small_tables, job, monkeypatch, capsys
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    result_df = job(spark, small_tables)
    assert len(result_df.collect()) == 200
    result_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    footer = random_text(rng, 12)
    question = random_text(rng, 30)
    original = random_text(rng, 300)
    texts = {doc_id: f"{random_text(rng, 80)}\n{footer}" for doc_id in range(20)}
    texts |= {
        20: None,
        21: "12 34",
        22: "λόγος και αριθμός",
        23: texts[3],
        24: original,
    }
    # A copy rewrapped into short lines passes line deduplication but is caught at the word level.
    texts |= {
        25: re.sub(r"((?:\w+ ){9}\w+) ", "\\1\n", original),
        26: random_text(rng, 3000),
    }
    texts |= {27: f"{random_text(rng, 50)} {question.upper()}"}
    rows = [(i, text, "xx" if i < 19 else None, None, -1) for i, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[5]], benchmark=[(1, question)]
    )

    extra_cols = {
        name: F.lit(name) for name in ("score", "n_lines", "kept", "spans", "column_2")
    }
    docs_df = input_df = queries.read_corpus_table(
        spark, corpus_dir, "documents"
    ).withColumns(extra_cols)
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {23}, {25}, {27}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert set(docs_df.select("doc_id", *extra_cols).collect()) == {
            (i, *extra_cols) for i in remaining_ids
        }

    cleaned_texts = as_dict(
        docs_df.filter("n_chars = length(text)").select("doc_id", "text")
    )
    assert cleaned_texts == {
        i: texts[i].removesuffix(f"\n{footer}") if i else texts[i]
        for i in remaining_ids
    }
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
    assert row_multiset(packed_df) == row_multiset(
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids
