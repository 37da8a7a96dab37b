"""Toxicity scoring with weak supervision.

Lexicons and regex patterns act as labeling functions (voters) on every document. A label model
estimates each voter's reliability from the counts of vote patterns, and a linear classifier is
trained on its posteriors. Labels are optional. When provided, they anchor the label model and are
used to learn additional lexicons for languages and jargon that the given voters do not cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.arrays import iter_chunk_slices, sizes_to_offsets
from tallylog.llm.frames import Batches, Workspace, make_text_udf, text_of
from tallylog.llm.label_model import LabelModel, fit_label_model, logistic
from tallylog.llm.voters import (
    COMMON_VOTERS,
    Lexicon,
    Voter,
    build_feature_matrix,
    extract_sparse_features,
    extract_terms,
)

# With 20 voters and three label values (0, 1, null), there are at most about three million patterns.
_MAX_GIVEN_VOTERS, _LEARNED_LEXICONS = 14, 6
# Minimum log-likelihood ratio for a term to be significant (p < 1/5,000).
_MIN_EVIDENCE_SCORE = 8.5
_HIGH_PRECISION_THRESHOLD = 0.8
_CHUNK_BYTES = 2 << 20
_TRAINING_STEPS = 400
_STEP_SIZE = 1.0
_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per voter, followed by one per term."""

    voters: tuple[Voter, ...]
    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    label_model: LabelModel


class _SparseFeatures(NamedTuple):
    """Example keys and targets, with the nonzero indices of :func:`build_feature_matrix`."""

    keys: np.ndarray
    targets: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Sequence[Voter] = COMMON_VOTERS,
    max_examples: int = 20_000,
    label_weight: float = 50.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model from the votes on ``docs`` and optional 0/1 ``labels`` keyed by id.

    The label model is fitted on all documents, with labeled ones weighted by ``label_weight``. The
    lexicons and the classifier are each fitted on at most ``max_examples`` distinct texts, sampled
    by hash. Half of the classifier's sample is reserved for texts with at least one vote. All terms
    in the sample are scored, and each toxic text contributes its best one, with no vocabulary cap.

    Null labels and labels with null or unknown ids are ignored. Conflicting labels resolve to 1.
    Null text is treated as empty. Duplicate rows each count in the label model. If there are no
    documents, or none appear toxic, the model gives every text a low score.
    """
    if not 0 < len(voters) <= _MAX_GIVEN_VOTERS:
        raise ValueError(f"Give from 1 to {_MAX_GIVEN_VOTERS} voters")
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))

    def with_label(df: DataFrame) -> DataFrame:
        if labels is None:
            return df.withColumn("label", F.lit(None).cast("double"))
        label = F.max(F.col(label_col).cast("double")).alias("label")
        return df.join(
            labels.groupBy(F.col(id_col).alias("id")).agg(label), "id", "left"
        )

    with Workspace(docs.sparkSession) as workspace:
        labeled = with_label(texts.drop("text")).filter("label IS NOT NULL")
        labeled = _sample_distinct_texts(
            labeled.withColumn("votes", F.lit(0)), max_examples
        )
        examples = _build_training_examples(
            texts, labeled["key"], labeled["label"].to_numpy(), workspace
        )
        voters = (*voters, *_learn_lexicons(examples, voters))

        vote_udf = make_text_udf(
            lambda chunk: _pack_votes(chunk, voters), "INT", max_bytes=_CHUNK_BYTES
        )
        votes = workspace.save(
            with_label(texts.select("id", "key", vote_udf("text").alias("votes")))
        )
        pattern_counts = votes.groupBy("votes", "label").count().toArrow()
        pattern_counts = pattern_counts.sort_by(
            [("votes", "ascending"), ("label", "ascending")]
        )
        gold_labels = pattern_counts["label"].to_numpy()
        weighted_counts = pattern_counts["count"].to_numpy() * np.where(
            np.isnan(gold_labels), 1, label_weight
        )
        label_model = fit_label_model(
            _unpack_votes(pattern_counts, voters), weighted_counts, gold_labels
        )

        strata = votes.filter("votes = 0"), votes.filter("votes != 0")
        sample = pa.concat_tables(
            _sample_distinct_texts(stratum, max_examples // 2) for stratum in strata
        )
        gold_labels = sample["label"].to_numpy()
        posteriors = label_model.posterior(_unpack_votes(sample, voters))
        examples = _build_training_examples(
            texts,
            sample["key"],
            np.where(np.isnan(gold_labels), posteriors, gold_labels),
            workspace,
        )
        terms = _select_predictive_terms(examples, least_precision=0.5)
        weights, bias = _fit_logistic_regression(
            _collect_features(examples, voters, terms), len(voters) + len(terms)
        )
    return ToxicityModel(voters, terms, weights, bias, label_model)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on the row's full text, so no shuffle is needed. Null or empty text
    scores the same as text with no active features. Rows are scored independently, so duplicate
    rows and empty DataFrames need no special handling.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, columns = extract_sparse_features(texts, model.voters, model.terms)
        return pa.array(
            logistic(model.bias + np.bincount(rows, model.weights[columns], len(texts)))
        )

    score_udf = make_text_udf(score_batch, "DOUBLE", max_bytes=_CHUNK_BYTES)
    scored = docs.withColumn("score", score_udf(text_of(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _pack_votes(texts: pa.Array, voters: Sequence[Voter]) -> pa.Array:
    return pa.array(
        build_feature_matrix(texts, voters) @ (1 << np.arange(len(voters))), pa.int32()
    )


def _unpack_votes(table: pa.Table, voters: Sequence[Voter]) -> np.ndarray:
    return (table["votes"].to_numpy()[:, None] >> np.arange(len(voters))) % 2 == 1


def _sample_distinct_texts(df: DataFrame, max_rows: int) -> pa.Table:
    deduplicated = df.groupBy("key", "votes").agg(F.max("label").alias("label"))
    return deduplicated.orderBy("key").limit(max_rows).toArrow()


def _build_training_examples(
    texts: DataFrame, keys: pa.ChunkedArray, targets: np.ndarray, workspace: Workspace
) -> DataFrame:
    """Return one ``text`` and ``target`` per key. ``keys`` must be small enough to broadcast."""
    targets_df = workspace.spark.createDataFrame(
        pa.table({"key": keys, "target": targets})
    )
    return workspace.save(
        texts.drop("id").join(F.broadcast(targets_df), "key").distinct()
    )


def _select_predictive_terms(
    examples: DataFrame, least_precision: float
) -> tuple[str, ...]:
    """Return non-redundant terms that are significantly more common in toxic texts, best first.

    A term is selected only if it is the top-ranked term of some toxic example. This excludes
    benign words that appear in toxic texts by chance, or because one toxic text has many
    near-duplicates. As a result, there are never more terms than examples.
    """
    base_rate = examples.agg(F.avg("target")).first()[0]
    if not base_rate or base_rate >= 1:
        return ()
    partial_counts = examples.mapInArrow(
        _count_terms, "term STRING, n BIGINT, toxic DOUBLE"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    precision = F.round("toxic", 6) / F.col("n")
    non_toxic_component = F.coalesce(
        (1 - precision) * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    log_likelihood_ratio = F.col("n") * (
        precision * F.log(precision / base_rate) + non_toxic_component
    )
    is_precise = precision >= base_rate + least_precision * (1 - base_rate)
    candidates = totals.filter(
        is_precise & (log_likelihood_ratio >= _MIN_EVIDENCE_SCORE)
    )
    # Break ties by length: the longest term is the least likely to also match a benign word.
    rank = F.struct(-log_likelihood_ratio, -F.length("term"), "term").alias("rank")
    occurrences = examples.filter("target > 0.5").mapInArrow(
        _extract_batch_terms, "key BIGINT, term STRING"
    )
    ranked = occurrences.join(candidates.select("term", rank), "term")
    top_ranked = (
        ranked.groupBy("key").agg(F.min("rank").alias("rank")).select("rank").distinct()
    )
    return tuple(row.rank.term for row in sorted(top_ranked.collect()))


def _extract_batch_terms(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            occurrences = extract_terms(batch["text"][chunk])
            keys = batch["key"][chunk].take(occurrences["row"])
            yield from pa.table({"key": keys, "term": occurrences["term"]}).to_batches()


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            occurrences = extract_terms(batch["text"][chunk])
            occurrences = occurrences.append_column(
                "target", batch["target"][chunk].take(occurrences["row"])
            )
            per_term = occurrences.group_by("term", use_threads=False)
            totals = per_term.aggregate([("target", "count"), ("target", "sum")])
            yield from totals.rename_columns(["term", "n", "toxic"]).to_batches()


def _collect_features(
    examples: DataFrame, voters: Sequence[Voter], terms: Sequence[str]
) -> _SparseFeatures:
    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        rows, columns = extract_sparse_features(texts, voters, terms)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, columns.astype(np.int32))

    features = make_text_udf(
        extract_feature_indices, "ARRAY<INT>", max_bytes=_CHUNK_BYTES
    )("text").alias("signs")
    table = examples.select("key", "target", features).toArrow().sort_by("key")
    rows = pc.list_parent_indices(table["signs"])
    columns = pc.list_flatten(table["signs"])
    return _SparseFeatures(
        *(array.to_numpy() for array in (table["key"], table["target"], rows, columns))
    )


def _learn_lexicons(examples: DataFrame, voters: Sequence[Voter]) -> list[Lexicon]:
    """Learn lexicons for the toxic examples that no high-precision voter covers."""
    keys, targets, rows, columns = _collect_features(examples, voters, ())
    true_positives, vote_counts = (
        np.bincount(columns, weights, len(voters)) for weights in (targets[rows], None)
    )
    covered_keys = keys[
        np.unique(
            rows[
                (true_positives >= _HIGH_PRECISION_THRESHOLD * vote_counts)[columns]
                & (targets[rows] == 1)
            ]
        )
    ]
    covered_df = examples.sparkSession.createDataFrame(pa.table({"key": covered_keys}))
    examples = examples.join(F.broadcast(covered_df), "key", "left_anti")
    new_terms = _select_predictive_terms(examples, _HIGH_PRECISION_THRESHOLD)
    term_groups = (
        tuple(new_terms[offset::_LEARNED_LEXICONS])
        for offset in range(_LEARNED_LEXICONS)
    )
    return [
        Lexicon(f"learned_{index}", terms)
        for index, terms in enumerate(term_groups)
        if terms
    ]


def _fit_logistic_regression(
    features: _SparseFeatures, width: int
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression on soft targets using AdaGrad.

    Weights are constrained to be non-negative, so padding an insult with other words cannot hide it.
    """
    _, targets, rows, columns = features
    weights = np.zeros(width)
    bias = float(np.log((targets.sum() + 0.01) / (len(targets) + 1)))
    grad_sq_sum = np.full(width, 1e-6)
    bias_grad_sq_sum = 1e-6
    for _ in range(_TRAINING_STEPS):
        errors = (
            logistic(bias + np.bincount(rows, weights[columns], len(targets))) - targets
        )
        grad = np.bincount(columns, errors[rows], width) + _PENALTY * weights
        # One non-toxic pseudo-example with no features keeps the bias low if all examples are toxic.
        bias_grad = errors.sum() + logistic(bias)
        grad_sq_sum += grad**2
        bias_grad_sq_sum += bias_grad**2
        weights = np.maximum(weights - _STEP_SIZE * grad / np.sqrt(grad_sq_sum), 0)
        bias -= _STEP_SIZE * bias_grad / np.sqrt(bias_grad_sq_sum)
    return weights, float(bias)
