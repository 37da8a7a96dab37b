"""Spark session setup with the recommended settings for these jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column slows down planning in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and restarted queries run the same plans, and can share their compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# The default INT96 is slow to write and has no row group statistics for predicate pushdown.
TIMESTAMP_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC", **TIMESTAMP_SETTINGS}
_SETTINGS_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``.

    These settings do not affect results: every job also runs on a caller-provided session.
    """
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys.

    Another thread may unset them early, so use this only for performance tuning.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults under a lock while a query or cache copies the session config."""
    with _SETTINGS_LOCK, preferring(spark, defaults):
        yield
