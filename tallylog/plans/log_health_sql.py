"""DuckDB SQL for the exact results that :mod:`tallylog.plans.log_health` computes or estimates."""

from tallylog.plans.bookings_sql import BOOKINGS, utc_day

CUTOFFS = """
cuts AS (
    SELECT log_name, part_no, next_seq AS cut_seq FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY log_name, part_no ORDER BY committed_at DESC, next_seq DESC) = 1)"""

_RECORDS = """
records AS (
    SELECT log_name, part_no, seq, ts, count(*) AS copies FROM (
        SELECT 'booking_log' AS log_name, part_no, seq, ts FROM booking_log
        UNION ALL SELECT 'item_ref_log', part_no, seq, ts FROM item_ref_log
        UNION ALL SELECT 'click_log', part_no, seq, ts FROM click_log)
    GROUP BY ALL)"""

BACKLOG = f"""
WITH {CUTOFFS}, {_RECORDS}
SELECT log_name, part_no, cut_seq, max(seq) AS max_seq,
       count(*) FILTER (seq < cut_seq) AS consumed,
       count(*) FILTER (cut_seq IS NULL OR seq >= cut_seq) AS pending,
       min(ts) FILTER (cut_seq IS NULL OR seq >= cut_seq) AS oldest_pending_ts
FROM records LEFT JOIN cuts USING (log_name, part_no) GROUP BY log_name, part_no, cut_seq"""

ORDER_AUDIT = f"""
WITH {_RECORDS},
late AS (
    SELECT *, epoch_us(max(ts) OVER so_far) - epoch_us(ts) AS us
    FROM records WINDOW so_far AS (PARTITION BY log_name, part_no ORDER BY seq))
SELECT log_name, part_no, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_records,
       count(*) FILTER (us > 0) AS late_records,
       count(*) FILTER (us > 3600000000) AS late_over_hour,
       max(us) AS max_late_us
FROM late GROUP BY log_name, part_no"""

EXACT_CUMULATIVE_KEYS = f"""
WITH keys AS (
    SELECT kind, state_key, {utc_day("ts")} AS day FROM (
        SELECT 'delivery' AS kind, msg_key AS state_key, ts FROM item_ref_log
        UNION ALL SELECT 'item', msg_value, ts FROM item_ref_log
        UNION ALL SELECT 'visitor', msg_key, ts FROM click_log)
    WHERE state_key IS NOT NULL),
daily AS (
    SELECT kind, day, count(*) AS n_rows, count(DISTINCT state_key) FILTER (day = first_day) AS new
    FROM (SELECT *, min(day) OVER (PARTITION BY kind, state_key) AS first_day FROM keys)
    GROUP BY kind, day)
SELECT kind, day, n_rows, CAST(sum(new) OVER (PARTITION BY kind ORDER BY day) AS BIGINT) AS n_keys
FROM daily"""

EXACT_ROWS_PER_KEY = f"""
WITH {BOOKINGS}
SELECT kind, hot_key, count(*) AS n_rows,
       CAST(sum(count(*)) OVER (PARTITION BY kind) AS BIGINT) AS total_rows
FROM (SELECT 'delivery' AS kind, delivery_id AS hot_key FROM bookings
      UNION ALL SELECT 'visitor', msg_key FROM click_log WHERE msg_value IS NOT NULL)
WHERE hot_key IS NOT NULL GROUP BY kind, hot_key"""
