"""Stored logs and tables, always read with an explicit schema.

All logs share the same envelope columns: ``part_no`` and ``seq`` (partition and offset, which
together identify a record), ``ts`` (the producer timestamp), ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylog.sources.files import Folder

POSITION = ("part_no", "seq", "ts")
ENVELOPE = (*POSITION, "msg_key", "msg_value")

_POSITION_SCHEMA = "part_no BIGINT, seq BIGINT, ts TIMESTAMP"
TEXT_LOG_SCHEMA = f"{_POSITION_SCHEMA}, msg_key STRING, msg_value STRING"
BINARY_LOG_SCHEMA = f"{_POSITION_SCHEMA}, msg_key BINARY, msg_value BINARY"

SCHEMAS = {
    "booking_log": TEXT_LOG_SCHEMA,
    "item_ref_log": TEXT_LOG_SCHEMA,
    "click_log": TEXT_LOG_SCHEMA,
    "published_counts": BINARY_LOG_SCHEMA,
    "store_changelog": f"store STRING, {_POSITION_SCHEMA}, msg_key STRING, msg_value BINARY",
    "handoff_log": f"stage STRING, {_POSITION_SCHEMA}, msg_key STRING, msg_value BINARY",
    "store_backup": (
        "store STRING, part_no BIGINT, upto_seq BIGINT, msg_key STRING, msg_value BINARY"
    ),
    "offset_commits": "log_name STRING, part_no BIGINT, committed_at TIMESTAMP, next_seq BIGINT",
    "store_renames": "old_name STRING, new_name STRING, reason STRING",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, props STRING",
}

# By default Spark silently skips late-arriving files over a week older than the latest one.
_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a stream."""
    return stream_files(spark, f"{tables_dir}/{name}.parquet", SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str = TEXT_LOG_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, passing ``options`` to the file source."""
    location = Folder(spark, path)
    if location.is_file():
        # The file source accepts only directories and glob patterns.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).options(**{**_STREAM_OPTIONS, **options})
    return with_origin(reader.parquet(path), location.uri())


def with_origin(log_df: DataFrame, origin: str) -> DataFrame:
    """Record the source in the ``seq`` column metadata. Saved offsets apply only to that source."""
    return log_df.withMetadata("seq", {"origin": origin})


def get_origin(log_df: DataFrame) -> str | None:
    """Return a stream's source identifier, or None if this library did not open it."""
    return (
        log_df.schema["seq"].metadata.get("origin") if "seq" in log_df.columns else None
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan for expensive per-row work if at least half the cores would be idle.

    Only small inputs, or those with very few partitions, are shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
