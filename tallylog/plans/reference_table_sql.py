"""DuckDB SQL for the expected results of :mod:`tallylog.plans.reference_table`."""

from tallylog.plans.bookings_sql import utc_day

REFERENCES = """
reference_records AS (
    SELECT *, max(ts) OVER in_order AS effective_ts, lag(msg_value) OVER in_order AS old_value
    FROM (SELECT DISTINCT * FROM item_ref_log WHERE msg_key IS NOT NULL)
    WINDOW in_order AS (PARTITION BY msg_key ORDER BY seq, part_no)),
versions AS (
    SELECT msg_key, effective_ts, msg_value FROM reference_records
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, effective_ts ORDER BY seq DESC, part_no DESC) = 1),
periods AS (
    SELECT msg_key AS delivery_id, effective_ts AS valid_from,
           lead(effective_ts) OVER (PARTITION BY msg_key ORDER BY effective_ts) AS valid_to,
           msg_value AS item
    FROM (SELECT * FROM versions
          QUALIFY msg_value IS DISTINCT FROM
                  lag(msg_value) OVER (PARTITION BY msg_key ORDER BY effective_ts))
    QUALIFY item IS NOT NULL),
current_items AS (
    SELECT msg_key AS delivery_id, msg_value AS item, seq, ts FROM reference_records
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, part_no DESC) = 1
        AND msg_value IS NOT NULL)"""

CURRENT_ITEM_RECORDS = f"WITH {REFERENCES} SELECT * FROM current_items"

CURRENT_ITEMS = f"WITH {REFERENCES} SELECT delivery_id, item FROM current_items"

ITEM_PERIODS = f"WITH {REFERENCES} SELECT * FROM periods"

CURRENT_DELIVERIES_PER_ITEM = f"""
WITH {REFERENCES} SELECT item, count(*) AS n_deliveries FROM current_items GROUP BY item"""

DAILY_GROWTH = f"""
WITH {REFERENCES},
daily AS (
    SELECT {utc_day("effective_ts")} AS day,
           count(*) FILTER (old_value IS NULL AND msg_value IS NOT NULL) AS inserted,
           count(*) FILTER (old_value <> msg_value) AS updated,
           count(*) FILTER (old_value IS NOT NULL AND msg_value IS NULL) AS deleted,
           count(*) FILTER (old_value IS NOT DISTINCT FROM msg_value) AS unchanged
    FROM reference_records GROUP BY day)
SELECT *, CAST(sum(inserted - deleted) OVER (ORDER BY day) AS BIGINT) AS live_keys FROM daily"""

SPLIT_KEYS = """
WITH endings AS (
    SELECT msg_key, count(DISTINCT seq) AS records, arg_max([msg_value], seq) AS ending
    FROM item_ref_log WHERE msg_key IS NOT NULL GROUP BY msg_key, part_no)
SELECT msg_key AS delivery_id, count(*) AS n_partitions, CAST(sum(records) AS BIGINT) AS n_records,
       count(DISTINCT ending) > 1 AS conflicting
FROM endings GROUP BY msg_key HAVING count(*) > 1"""
