"""Shared test helpers: sample logs, a row-by-row reference lookup and DuckDB comparison utilities."""

import json
import uuid
from collections import Counter, namedtuple
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallylog.sources.tables import SCHEMAS, TEXT_LOG_SCHEMA, stream_files

START = datetime(2024, 1, 1, tzinfo=UTC)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

Record = namedtuple("Record", "part_no seq ts msg_key msg_value")


def at(seconds):
    return START + timedelta(seconds=seconds)


def record(seq, seconds, key, value, part_no=0):
    return Record(part_no, seq, at(seconds), key, value)


def booking(seq, seconds, delivery_id, **fields):
    return record(
        seq, seconds, "depot", json.dumps({"deliveryId": delivery_id, **fields})
    )


SAMPLE_REFERENCES = [
    record(0, 2, "D1", "winter"),
    record(1, 5, "D2", "winter"),
    record(2, 6, "D1", "summer"),
    record(3, 8, "D2", None),
    record(4, 12, "D3", "winter"),
    record(
        5, 11, "D3", "summer"
    ),  # The higher offset takes precedence despite the older timestamp.
]
SAMPLE_BOOKINGS = [
    booking(
        0, 1, "D1"
    ),  # Precedes the first upsert and is never matched retroactively.
    booking(1, 3, "D1", item="stale"),
    booking(2, 4, "D1"),
    booking(3, 5, "D2"),  # Matches the upsert with the same timestamp.
    booking(4, 7, "D1"),
    booking(5, 9, "D2"),  # Its delivery has been deleted.
    booking(6, 10, None),
    booking(7, 13, "D3"),
]
SAMPLE_COUNTS = {"winter": 3, "summer": 2}


def to_arrow(rows, schema):
    fields = [column.split() for column in schema.split(", ")]
    columns = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES[sql_type])
        for index, (name, sql_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark, rows, schema=TEXT_LOG_SCHEMA):
    return spark.createDataFrame(to_arrow(rows, schema))


def write_tables(directory, **tables):
    Path(directory).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow(rows, SCHEMAS[name]), Path(directory, f"{name}.parquet")
        )
    return str(directory)


def collect_tuples(table):
    """Collect a DataFrame or Arrow table as tuples with timezone-aware timestamps."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def row_multiset(table):
    return Counter(collect_tuples(table))


def as_dict(table):
    rows = collect_tuples(table)
    assert len(dict(rows)) == len(rows), "a key is repeated"
    return dict(rows)


def run_duckdb(tables, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(tables, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def in_log_order(records, key):
    key_records = {r for r in records if key is not None and r.msg_key == key}
    return sorted(key_records, key=lambda r: (r.seq, r.part_no))


def value_at(upserts, key, as_of, value=None):
    """Replay a key's upserts in log order, stopping before the first one later than ``as_of``."""
    for upsert in in_log_order(upserts, key):
        if upsert.ts > as_of:
            break
        value = upsert.msg_value
    return value


def random_log(rng, size, keys, values, seconds=40):
    """Generate a log with tied and out-of-order timestamps, keys spanning partitions and many duplicates."""
    positions = rng.sample(
        [(partition, seq) for partition in range(3) for seq in range(size)], size
    )
    log = []
    for partition, seq in positions:
        event_seconds = seq * seconds // size + rng.randint(-4, 4)
        log.append(
            record(seq, event_seconds, rng.choice(keys), rng.choice(values), partition)
        )
    hot_record = next(r for r in log if r.msg_key == keys[0])
    log += [hot_record] * (size // 3) + rng.sample(log, size // 10)
    rng.shuffle(log)
    return log


class FileStreamSource:
    """A streaming source backed by a directory that receives log records one file at a time."""

    def __init__(self, spark, directory, schema=TEXT_LOG_SCHEMA):
        directory.mkdir()
        self.path = str(directory)
        self.schema = schema
        self.stream = stream_files(spark, self.path, schema)

    def send(self, rows):
        name = f"{uuid.uuid4().hex}.parquet"
        staging_path = Path(self.path, f"_{name}")
        pq.write_table(to_arrow(rows, self.schema), staging_path)
        return staging_path.rename(staging_path.with_name(name))


def drop_last_commit(stage):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(stage.state.checkpoint.path, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
