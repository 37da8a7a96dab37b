"""DuckDB SQL for the expected results of :mod:`tallylog.plans.item_counts`."""

from tallylog.plans.lookups_sql import LOOKUP

BOOKINGS_PER_ITEM = (
    f"WITH {LOOKUP} SELECT item, count(*) AS n FROM matched GROUP BY item"
)

COUNT_RECORDS = f"""
SELECT hex(encode(item)) AS key_hex, printf('%016X', n) AS value_hex FROM ({BOOKINGS_PER_ITEM})"""

COUNT_UPDATES = f"""
WITH {LOOKUP}
SELECT item, row_number() OVER (PARTITION BY item ORDER BY ts, part_no, seq) AS n, part_no, seq, ts
FROM matched"""

COUNT_INFLATION = f"""
WITH {LOOKUP}
SELECT item, count(*) AS n_rows, count(DISTINCT (part_no, seq)) AS n_records,
       count(DISTINCT (ts, msg_key, msg_value)) AS n_messages,
       count(DISTINCT delivery_id) AS n_deliveries
FROM matched GROUP BY item"""

COUNTS_WITH_RUNS = f"""
WITH {LOOKUP},
runs AS (
    SELECT item, CASE WHEN ts < TIMESTAMPTZ '2024-03-11 00:00:00+00' THEN 1
                      WHEN ts < TIMESTAMPTZ '2024-03-21 00:00:00+00' THEN 2 ELSE 3 END AS run
    FROM matched)
SELECT item, count(*) AS n, min(run) AS first_run, max(run) AS last_run FROM runs GROUP BY item"""
