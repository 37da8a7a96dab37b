"""The booking payload schema and jobs that parse, validate, re-key and archive the booking log."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.binary import decode_text
from tallylog.functions.json_records import (
    IntField,
    RecordFormat,
    TextField,
    fail_on_invalid,
    reporting_invalid_records,
)
from tallylog.operators.enrich import rekey
from tallylog.plans.deployment import Deployment
from tallylog.sources.output import Output
from tallylog.sources.scratch import materialize, scratch_scope
from tallylog.sources.tables import (
    ENVELOPE,
    POSITION,
    read_table,
    repartition_if_needed,
)
from tallylog.streaming.archive import ArchiveJob
from tallylog.streaming.replay import Replay

# Payload fields, in the order that consumers expect.
BOOKING_FORMAT = RecordFormat(
    TextField("deliveryId", "delivery_id"),
    TextField("truckId", "truck_id"),
    IntField("numberOfTires", "number_of_tires", fault="bad_tires"),
    TextField("destination", "destination"),
    TextField("item", "item"),
)
BOOKING_ID_FORMAT = BOOKING_FORMAT.only("delivery_id")
BOOKING_COLUMNS = (*POSITION, *BOOKING_FORMAT.columns)
QUARANTINE_TABLE = "booking_quarantine"


def valid_bookings(log: DataFrame, payload: RecordFormat = BOOKING_FORMAT) -> DataFrame:
    """Return the valid rows of a booking log with the parsed payload fields added."""
    return payload.parse(log).filter(F.col("reason").isNull()).drop("reason")


def booked_deliveries(log: DataFrame) -> DataFrame:
    """Return valid rows with a non-null ``delivery_id``, the only payload field lookups need."""
    return valid_bookings(log, BOOKING_ID_FORMAT).filter(
        F.col("delivery_id").isNotNull()
    )


@contextmanager
def checked_bookings(
    log: DataFrame,
    out: Output,
    columns: Sequence[str] = BOOKING_COLUMNS,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Parse a booking log once, quarantine invalid rows, and yield ``columns`` of the valid rows.

    With ``strict``, an invalid row raises ``InvalidRecordError`` before the block is entered.
    """
    parsed = BOOKING_FORMAT.only(*columns).parse(repartition_if_needed(log))
    if strict:
        with scratch_scope():
            with reporting_invalid_records():
                bookings = materialize(fail_on_invalid(parsed).select(*columns))
            yield bookings
    else:
        with out.quarantining(QUARANTINE_TABLE, parsed, ENVELOPE, columns) as bookings:
            yield bookings


def booking_json_parse(
    spark: SparkSession, tables: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Parse the JSON booking log into a typed table and quarantine invalid rows.

    Valid rows are written to the ``is_valid=true`` partition of ``bookings``. A ``strict`` run
    validates all rows before overwriting it.
    """
    out = Output(spark, output)
    log = read_table(spark, tables, "booking_log")
    if not strict:
        parsed = BOOKING_FORMAT.parse(repartition_if_needed(log))
        return out.save_valid(
            "bookings", QUARANTINE_TABLE, parsed, ENVELOPE, BOOKING_COLUMNS
        )
    with checked_bookings(log, out, strict=True) as bookings:
        validated = bookings.withColumn("is_valid", F.lit(True))
        return out.save("bookings", validated, "is_valid").drop("is_valid")


def booking_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine the raw booking messages that would fail a strict job, with the failure reason."""
    parsed = BOOKING_FORMAT.only().parse(
        repartition_if_needed(read_table(spark, tables, "booking_log"))
    )
    invalid_records = parsed.filter(F.col("reason").isNotNull()).select(
        *ENVELOPE, "reason"
    )
    return Output(spark, output).save(QUARANTINE_TABLE, invalid_records)


def booking_rekey_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write bookings keyed by delivery ID, serialized as the canonical JSON bytes consumers read.

    Null values are preserved; other invalid messages are quarantined. The returned ``payload``
    column holds the written value decoded as text.
    """
    out = Output(spark, output)
    parsed = BOOKING_FORMAT.parse(
        repartition_if_needed(read_table(spark, tables, "booking_log"))
    )
    has_value = F.col("msg_value").isNotNull()
    parsed = parsed.withColumns(
        {"has_value": has_value, "reason": F.when(has_value, F.col("reason"))}
    )
    with out.quarantining(
        QUARANTINE_TABLE, parsed, ENVELOPE, [*BOOKING_COLUMNS, "has_value"]
    ) as bookings:
        value = F.when(F.col("has_value"), BOOKING_FORMAT.to_json().cast("binary"))
        records = rekey(bookings, "delivery_id").withColumn("msg_value", value)
        written = out.save("bookings_by_delivery", records.select(*ENVELOPE))
    return written.select(
        *POSITION, "msg_key", decode_text("msg_value").alias("payload")
    )


def booking_field_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile payload fields to find those not in the booking schema and when they first appear."""
    bookings = BOOKING_FORMAT.with_field_names(
        repartition_if_needed(read_table(spark, tables, "booking_log"))
    )
    is_declared = F.col("field").isin([field.name for field in BOOKING_FORMAT.fields])
    return (
        bookings.select(F.explode("field_names").alias("field"), "ts")
        .groupBy("field")
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def booking_log_archive_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Archive the raw booking stream by day, over several runs, and summarize the archive."""
    deployment = Deployment(spark, output, "booking-archive")
    log = read_table(spark, tables, "booking_log")
    job_factory = partial(
        ArchiveJob,
        deployment.app,
        path=deployment.out.path("archive"),
        name="BOOKING_ARCHIVE",
    )
    job = Replay.in_order_of(deployment.replay, log, "ts", runs).run(job_factory)
    return (
        job.read()
        .groupBy("day", "part_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
            F.count_if(F.isnull("msg_key")).alias("null_keys"),
            F.count_if(F.isnull("msg_value")).alias("null_values"),
            F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
        )
    )
