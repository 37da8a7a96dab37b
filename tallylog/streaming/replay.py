"""Replay stored logs through a streaming job one segment at a time, reading them in place.

The files of a stored log are unordered, and a file stream cannot stop partway through a file. This
module therefore streams a folder of segment IDs and joins each ID with its segment's rows.
Released IDs stay in that folder, so an interrupted run resumes where it stopped. For a job that
can process all input in a single batch, use
:func:`tallylog.sources.tables.stream_table` instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallylog.errors import StateMismatchError
from tallylog.functions.times import instant, in_time_range
from tallylog.operators.joins import broadcast_if_small
from tallylog.operators.offsets import PARTITION_COLUMNS
from tallylog.operators.upserts import with_effective_time
from tallylog.session import TIMESTAMP_SETTINGS, preferring
from tallylog.sources.files import Folder
from tallylog.sources.tables import with_origin
from tallylog.streaming.job import Job

SEGMENT = "segment"

_PLAN_FILE = "_plan.json"
_FILES_PER_SEGMENT = 8
_TASKS_PER_CORE = 2

AnyJob = TypeVar("AnyJob", bound=Job)


@dataclass(frozen=True)
class SegmentedLog:
    """Rows with a ``segment`` ID. If split by ranges of ``column``, ``starts`` holds the bounds."""

    rows: DataFrame
    column: str | None = None
    starts: Sequence[Column] = ()

    @classmethod
    def at(cls, log: DataFrame, column: str, starts: Sequence[Column]) -> SegmentedLog:
        """Split a log on ``column``, beginning a new segment at each value in ``starts``."""
        boundary_flags = ((F.col(column) >= start).cast("int") for start in starts)
        return cls(
            log.withColumn(SEGMENT, sum(boundary_flags, F.lit(0))), column, starts
        )

    def only(self, segment_id: int) -> DataFrame:
        """Return one segment, with range predicates that enable file and row group skipping."""
        df = self.rows.filter(F.col(SEGMENT) == segment_id)
        if 0 < segment_id <= len(self.starts):
            df = df.filter(F.col(self.column) >= self.starts[segment_id - 1])
        if segment_id < len(self.starts):
            df = df.filter(F.col(self.column) < self.starts[segment_id])
        return df


class Replay:
    """Replays logs in segments numbered from 0, tracking progress in ``folder``.

    Each factory method rejects a folder previously used with different files or cutoffs.
    """

    def __init__(self, folder: Folder, logs: Sequence[SegmentedLog], num_segments: int):
        self._logs = logs
        self._segments = num_segments
        self._released = (folder / "released").create()
        # Resume at the last released segment, which may not have been fully processed.
        self._next = max(
            (int(n) for n in self._released.children() if n.isdigit()), default=0
        )

    @classmethod
    def in_time_order(
        cls,
        folder: Folder,
        facts: DataFrame,
        upserts: DataFrame,
        cutoffs: Sequence[datetime] = (),
        runs: int = 1,
    ) -> Replay:
        """Split facts by ``ts`` and upserts by effective time at the given ``cutoffs``.

        Data after the last cutoff is split evenly into ``runs`` segments. Computing effective times
        requires a sort, so the upserts are staged once; the facts are read in place.
        """
        cutoffs = sorted(cutoffs)
        remaining_facts = facts.filter(
            in_time_range("ts", cutoffs[-1] if cutoffs else None, None)
        )
        request = f"time order, cut at {[cutoff.isoformat() for cutoff in cutoffs]}, then {runs} runs"
        boundaries = _load_or_create_plan(
            folder,
            [facts, upserts],
            request,
            lambda: _quantiles(remaining_facts, "ts", runs),
        )
        starts = [
            *map(instant, cutoffs),
            *(F.timestamp_micros(F.lit(start)) for start in boundaries),
        ]

        def stage_upserts(temp_folder: Folder) -> None:
            segmented = SegmentedLog.at(
                with_effective_time(upserts), "effective_ts", starts
            ).rows
            with preferring(folder.spark, TIMESTAMP_SETTINGS):
                segmented.drop("effective_ts").write.partitionBy(SEGMENT).parquet(
                    temp_folder.path
                )

        reader = folder.spark.read.schema(upserts.withColumn(SEGMENT, F.lit(0)).schema)
        staged = reader.parquet((folder / "upserts").build_once(stage_upserts).path)
        return cls(
            folder,
            [SegmentedLog.at(facts, "ts", starts), SegmentedLog(staged)],
            len(starts) + 1,
        )

    @classmethod
    def in_order_of(
        cls, folder: Folder, log: DataFrame, column: str, runs: int
    ) -> Replay:
        """Split a log into roughly equal segments by an increasing integer or timestamp column."""
        boundaries = _load_or_create_plan(
            folder, [log], f"{runs} by {column}", lambda: _quantiles(log, column, runs)
        )
        starts = [F.lit(start) for start in boundaries]
        if log.schema[column].dataType == TimestampType():
            starts = [F.timestamp_micros(start) for start in starts]
        return cls(folder, [SegmentedLog.at(log, column, starts)], len(starts) + 1)

    @classmethod
    def in_any_order(cls, folder: Folder, log: DataFrame, runs: int) -> Replay:
        """Hash-partition a stored log by file path, or by row index if it has few files."""
        _load_or_create_plan(folder, [log], f"{runs} in any order", list)
        has_many_files = len(log.inputFiles()) >= _FILES_PER_SEGMENT * runs
        hash_key = log.metadataColumn("_metadata")[
            "file_path" if has_many_files else "row_index"
        ]
        segment_col = F.pmod(F.hash(hash_key), runs)
        return cls(folder, [SegmentedLog(log.withColumn(SEGMENT, segment_col))], runs)

    @classmethod
    def in_offset_order(
        cls,
        folder: Folder,
        logs: Mapping[str, DataFrame],
        cutoffs: Mapping[str, DataFrame],
    ) -> Replay:
        """Replay named logs in broker delivery order, one offset range per partition and segment.

        Each DataFrame in ``cutoffs`` has a ``cut_seq`` per ``log_name`` and ``part_no``. A row goes
        to the segment of the first cutoff above its offset, or to a final segment if there is none.
        The cutoffs are persisted so that later offset commits cannot change them.
        """
        _load_or_create_plan(
            folder, list(logs.values()), f"offset order, cut {list(cutoffs)}", list
        )

        def save_cutoffs(temp_folder: Folder) -> None:
            numbered = (
                df.withColumn("number", F.lit(n))
                for n, df in enumerate(cutoffs.values())
            )
            partitions = reduce(DataFrame.union, numbered).groupBy(PARTITION_COLUMNS)
            bounds = F.collect_list(F.struct("number", "cut_seq")).alias("bounds")
            partitions.agg(bounds).write.parquet(temp_folder.path)

        cutoffs_folder = (folder / "cuts").build_once(save_cutoffs)
        bounds = broadcast_if_small(folder.spark.read.parquet(cutoffs_folder.path))
        upper_bounds = F.filter("bounds", lambda bound: F.col("seq") < bound["cut_seq"])
        segment_col = F.coalesce(
            F.array_min(upper_bounds["number"]), F.lit(len(cutoffs))
        ).alias(SEGMENT)

        def assign_segments(name: str) -> SegmentedLog:
            joined = logs[name].join(
                bounds.filter(F.col("log_name") == name), "part_no", "left"
            )
            return SegmentedLog(joined.select(*logs[name].columns, segment_col))

        return cls(folder, [assign_segments(name) for name in logs], len(cutoffs) + 1)

    def streams(self, segment_id: int | None = None) -> list[DataFrame]:
        """Return one stream per log. Given the upcoming ``segment_id``, scan only that segment."""
        reader = self._released.spark.readStream.schema(f"{SEGMENT} INT")
        segment_ids = reader.json(self._released.path, multiLine=True)
        if segment_id is not None:
            error_message = f"The job has not read the segments before {segment_id}"
            segment_ids = segment_ids.filter(
                F.assert_true(F.col(SEGMENT) == segment_id, error_message).isNull()
            )
        logs = (
            log.rows if segment_id is None else log.only(segment_id)
            for log in self._logs
        )
        joined = (
            log.join(F.broadcast(segment_ids), SEGMENT).drop(SEGMENT) for log in logs
        )
        return [with_origin(log, self._released.uri()) for log in joined]

    def run(
        self, job_factory: Callable[..., AnyJob], until: int | None = None
    ) -> AnyJob | None:
        """For each remaining segment before ``until``, build a job on the streams and drain it.

        Returns the last job, or None if an earlier run has already passed ``until``.
        """
        # Spark sizes scan partitions from the whole log. If the files are ordered by segment, one
        # segment's rows would be skewed into a few tasks, leaving the other cores idle.
        num_cores = self._released.spark.sparkContext.defaultParallelism
        scan_settings = {
            "spark.sql.files.minPartitionNum": str(
                _TASKS_PER_CORE * num_cores * self._segments
            )
        }
        job = None
        for segment_id in range(self._next, self._segments if until is None else until):
            job = job_factory(*self.streams(segment_id))
            self._release(segment_id)
            job.drain(scan_settings)
            self._next = segment_id + 1
        return job

    def take_first(self) -> list[DataFrame]:
        """Return segment 0 of each log for a batch job. The streams then start at segment 1."""
        self._next = max(self._next, 1)
        return [log.only(0).drop(SEGMENT) for log in self._logs]

    def __iter__(self) -> Iterator[int]:
        """Release the remaining segments to a running job, one per iteration."""
        for segment_id in range(self._next, self._segments):
            self._release(segment_id)
            yield segment_id
            self._next = segment_id + 1

    def _release(self, segment_id: int) -> None:
        if not (self._released / str(segment_id)).exists():
            self._released.write_note(str(segment_id), {SEGMENT: segment_id})


def _load_or_create_plan(
    folder: Folder,
    logs: Sequence[DataFrame],
    request: str,
    compute_boundaries: Callable[[], list[int]],
) -> list[int]:
    """Return the segment boundaries for this request and these files, saving them on first use."""
    files = "\n".join(sorted(file for log in logs for file in log.inputFiles()))
    fingerprint = {
        "request": request,
        "files": hashlib.sha256(files.encode()).hexdigest(),
    }
    if not (plan := folder.read_note(_PLAN_FILE)):
        folder.write_note(
            _PLAN_FILE, plan := {**fingerprint, "starts": compute_boundaries()}
        )
    if changed_fields := [
        field for field in fingerprint if fingerprint[field] != plan[field]
    ]:
        raise StateMismatchError(
            f"{folder.path} already holds a replay that differs in its {' and '.join(changed_fields)}"
            f" ({plan['request']}); choose a new folder"
        )
    return plan["starts"]


def _quantiles(log: DataFrame, column: str, num_segments: int) -> list[int]:
    if num_segments < 2:
        return []
    is_timestamp = log.schema[column].dataType == TimestampType()
    probabilities = [i / num_segments for i in range(1, num_segments)]
    quantiles = F.percentile_approx(
        F.unix_micros(column) if is_timestamp else column, probabilities, 100
    )
    return log.select(quantiles).first()[0] or []
