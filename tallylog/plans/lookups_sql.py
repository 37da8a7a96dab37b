"""DuckDB SQL for the expected results of :mod:`tallylog.plans.lookups`."""

from tallylog.plans.bookings_sql import BOOKINGS, utc_day
from tallylog.plans.reference_table_sql import REFERENCES

LOOKUP = f"""
{BOOKINGS}, {REFERENCES},
looked_up AS (
    SELECT b.* EXCLUDE (item, reason), b.item AS payload_item, v.msg_value AS item,
           CASE WHEN b.reason IS NOT NULL THEN 'invalid'
                WHEN b.delivery_id IS NULL THEN 'no_id'
                WHEN v.msg_value IS NOT NULL THEN 'counted'
                WHEN v.msg_key IS NOT NULL THEN 'deleted'
                WHEN b.delivery_id IN (SELECT msg_key FROM versions) THEN 'not_yet'
                ELSE 'unknown' END AS outcome
    FROM parsed b
    ASOF LEFT JOIN versions v ON b.delivery_id = v.msg_key AND b.ts >= v.effective_ts),
matched AS (SELECT * FROM looked_up WHERE outcome = 'counted')"""

ENRICHED_AS_OF = f"""
WITH {LOOKUP}
SELECT part_no, seq, ts, delivery_id, truck_id, number_of_tires, destination, item FROM matched"""

ENRICHED_FROM_FINAL_TABLE = f"""
WITH {BOOKINGS}, {REFERENCES}
SELECT b.part_no, b.seq, b.ts, delivery_id, truck_id, number_of_tires, destination, c.item
FROM bookings b JOIN current_items c USING (delivery_id)"""

DROPPED_BOOKINGS = f"""
WITH {LOOKUP}
SELECT part_no, seq, ts, delivery_id, outcome AS reason
FROM looked_up WHERE outcome NOT IN ('invalid', 'counted')"""

DAILY_OUTCOMES = f"""
WITH {LOOKUP}
SELECT {utc_day("ts")} AS day, count(*) AS n_rows,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'no_id') AS no_id,
       count(*) FILTER (outcome = 'unknown') AS unknown_id,
       count(*) FILTER (outcome = 'not_yet') AS not_yet,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (outcome = 'counted') AS counted
FROM looked_up GROUP BY day"""

RECOVERED_BOOKINGS = f"""
WITH {LOOKUP}
SELECT b.part_no, b.seq, b.ts, b.delivery_id, p.item, p.valid_from AS matched_at
FROM looked_up b ASOF JOIN periods p ON b.delivery_id = p.delivery_id AND b.ts < p.valid_from
WHERE b.item IS NULL AND epoch_us(p.valid_from) - epoch_us(b.ts) <= 86400000000"""

FINAL_TABLE_DRIFT = f"""
WITH {LOOKUP},
pairs AS (
    SELECT b.item AS then_item, c.item AS final_item
    FROM looked_up b LEFT JOIN current_items c USING (delivery_id))
SELECT item,
       count(*) FILTER (item = then_item) AS n_as_of,
       count(*) FILTER (item = final_item) AS n_final,
       count(*) FILTER (item IS DISTINCT FROM final_item) AS lost,
       count(*) FILTER (item IS DISTINCT FROM then_item) AS gained
FROM (SELECT *, unnest(list_distinct([then_item, final_item])) AS item FROM pairs)
GROUP BY item"""

OVERWRITTEN_ITEMS = f"""
WITH {LOOKUP}
SELECT payload_item, item, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM matched WHERE payload_item <> item GROUP BY payload_item, item"""

EXACT_WAIT_TIMES = f"""
WITH {BOOKINGS},
first_entries AS (
    SELECT msg_key, ts FROM item_ref_log
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq, part_no) = 1)
SELECT epoch_us(f.ts) - epoch_us(b.ts) AS wait_us
FROM bookings b JOIN first_entries f ON b.delivery_id = f.msg_key AND f.ts > b.ts
ORDER BY wait_us"""
