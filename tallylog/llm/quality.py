"""Quality rules whose limits adapt to each language and source. Built-in functions only.

What is normal differs from group to group: words are longer in German, and symbols more common on a
programming site. So each group's signals are summed up in KLL quantile sketches, and a document
fails if it lies far outside its own group's bulk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.llm.frames import (
    get_unused_column_name,
    text_of,
    with_columns_no_pushdown,
)
from tallylog.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW = 3
_SKETCH_SIZE = 4096
_MAX_LARGE_GROUPS = 10_000


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two counts. Its spread in a group is taken to be at least ``least_spread``.

    Without that, a group in which nearly all documents score 0 would reject every other value.
    """

    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, has_lower_limit=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.05),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.15),
}


def evaluate_quality(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    tail: float = 0.1,
    reach: float = 2.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Per input row: its id, the counts of :func:`measure`, ``failed_signals`` and ``kept``.

    A document is kept unless it is ``base_failed`` or a signal is beyond the limits that
    :func:`fit_limits` finds for its language and source. Texts are read once and never shuffled.

    A null or empty text has no words, so it is ``base_failed``. Long texts are measured whole. A
    null language or source is a group like any other, a value on a limit passes, and repeated rows
    count each time. Other columns are not read, and an empty table gives an empty result.
    """
    group = F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    needed = docs.select(id_col, text_col, group).toDF("id", "text", "group")
    measured = materialize(compute_text_metrics(needed).drop("text"))
    limits = fit_thresholds(sketch_signals(measured), tail, reach, min_group_size)
    return (
        apply_thresholds(measured, limits).drop("group").withColumnRenamed("id", id_col)
    )


def compute_text_metrics(
    docs: DataFrame,
    text_col: str = "text",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add exact counts of each whole text, and ``base_failed`` if it is too short or repetitive.

    Words are split at ASCII white space. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an
    earlier one, and ``n_repeat_words`` the words in any run of three that occurs more than once.
    """
    stems = "words", "lines", "marks", "windows", "starts"
    words, lines, marks, windows, starts = helpers = [
        get_unused_column_name(docs, stem) for stem in stems
    ]
    text = text_of(text_col)

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(_WINDOW)]

    def mark(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32) + start

    def spelled_out(mark: Column) -> Column:
        start = mark.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    # Sorting numbers that pack a hash and a position leaves few windows to be compared as text.
    heads = F.slice(words, 1, F.greatest(F.size(words) - _WINDOW + 1, F.lit(0)))
    suspects = _find_adjacent_duplicates(marks, lambda mark: F.shiftright(mark, 32))
    repeats = _find_adjacent_duplicates(windows, lambda window: window["words"])
    newly_covered = F.transform(
        starts, lambda start, at: F.least(F.lit(_WINDOW), start - F.get(starts, at - 1))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.aggregate(
            newly_covered, F.lit(0), lambda total, more: total + more
        ),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    prepared = (
        docs.withColumn(
            words, F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
        )
        .withColumn(
            lines,
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
        )
        .withColumn(marks, F.sort_array(F.transform(heads, mark)))
        .withColumn(windows, F.sort_array(F.transform(suspects, spelled_out)))
        .withColumn(starts, F.sort_array(repeats["start"]))
    )
    counted = with_columns_no_pushdown(
        prepared, {name: n.cast("long") for name, n in counts.items()}
    )
    is_short = F.col("n_words") < min_words
    return counted.withColumn("base_failed", is_short | is_repetitive).drop(*helpers)


def sketch_signals(measured: DataFrame) -> DataFrame:
    """Per ``group``: ``n_docs``, and a sketch per signal of the ``n_sketched`` not yet failed.

    Each task sketches its own rows, so a hot group sends one row per task. Tables from several
    crawls can be stored and given to :func:`fit_limits` together.
    """
    counts = ~F.col("base_failed")
    return measured.groupBy("group").agg(
        F.count("*").alias("n_docs"),
        F.count_if(counts).alias("n_sketched"),
        *(
            F.kll_sketch_agg_double(F.when(counts, signal.value), _SKETCH_SIZE).alias(
                name
            )
            for name, signal in SIGNALS.items()
        ),
    )


def fit_thresholds(
    sketches: DataFrame, tail: float, reach: float, min_group_size: int
) -> DataFrame:
    """Per ``group``: ``n_docs`` and ``limits``, a ``low`` and a ``high`` for each signal.

    A group's bulk runs from the ``tail`` quantile to the one at 1 - ``tail``, and the limits lie
    ``reach`` times its width further out. Unlike a plain quantile, they reject nothing in a group
    without outliers. A group of fewer than ``min_group_size`` takes the merged sketches of its
    language. Quantiles are exact up to 4,096 documents, and beyond that within about 0.1% in rank,
    so a document very near a limit may fall on either side of it in different runs.
    """

    def limits_by(key: Column) -> DataFrame:
        merged = sketches.groupBy(key).agg(
            *(F.sum(count).alias(count) for count in ("n_docs", "n_sketched")),
            *(
                F.kll_merge_agg_double(name, _SKETCH_SIZE).alias(name)
                for name in SIGNALS
            ),
        )
        limits = F.struct(
            *(_compute_thresholds(name, tail, reach).alias(name) for name in SIGNALS)
        )
        return merged.withColumn(
            "limits", F.when(F.col("n_sketched") > 0, limits)
        ).drop(*SIGNALS)

    language = F.struct("group.lang")
    wider = limits_by(language.alias("language")).select(
        "language", F.col("limits").alias("wider")
    )
    chosen = F.coalesce(
        F.when(F.col("n_sketched") >= min_group_size, F.col("limits")), "wider"
    )
    both = limits_by(F.col("group")).join(wider, language == F.col("language"))
    return both.select("group", "n_docs", chosen.alias("limits"))


def apply_thresholds(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``failed_signals`` and ``kept``. A group without limits fails no signal.

    Groups with a ten-thousandth of all documents or more, of which there cannot be over 10,000,
    are joined by broadcast. The others are joined by a shuffle, in which no key is then hot.
    """
    limits = materialize(limits)
    total = limits.agg(F.sum("n_docs")).first()[0] or 0
    large = F.broadcast(limits.filter(F.col("n_docs") * _MAX_LARGE_GROUPS >= total))
    others = measured.join(large, "group", "left_anti").join(limits, "group", "left")
    joined = measured.join(large, "group").unionByName(others)

    def failure(name: str) -> Column:
        value = SIGNALS[name].value
        limit = F.col("limits")[name]
        return F.when((value < limit["low"]) | (value > limit["high"]), name)

    judged = joined.withColumn(
        "failed_signals", F.array_compact(F.array(*map(failure, SIGNALS)))
    )
    kept = ~F.col("base_failed") & (F.size("failed_signals") == 0)
    return judged.withColumn("kept", kept).drop("n_docs", "limits")


def _find_adjacent_duplicates(ordered: str, key: Callable[[Column], Column]) -> Column:
    def has_one(element: Column, at: Column) -> Column:
        before, after = (key(F.get(ordered, at + step)) for step in (-1, 1))
        return (key(element) == before) | (key(element) == after)

    return F.filter(ordered, has_one)


def _compute_thresholds(name: str, tail: float, reach: float) -> Column:
    signal = SIGNALS[name]
    low, high = (
        F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (tail, 1 - tail)
    )
    margin = reach * F.greatest(high - low, F.lit(signal.least_spread))
    lower_limit = F.when(F.lit(signal.has_lower_limit), low - margin)
    return F.struct(lower_limit.alias("low"), (high + margin).alias("high"))
