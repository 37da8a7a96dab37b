"""DuckDB SQL for expected results of :mod:`tallylog.plans.live_counts` with no batch equivalent."""

from tallylog.plans.bookings_sql import BOOKINGS, PAYLOAD
from tallylog.plans.lookups_sql import ENRICHED_FROM_FINAL_TABLE, LOOKUP


def _with_batch(relation: str, log_name: str) -> str:
    return f"""
    SELECT *, (SELECT coalesce(min(number), 3) FROM cuts c
               WHERE log_name = '{log_name}' AND c.part_no = r.part_no AND r.seq < cut_seq) AS batch
    FROM {relation} r"""


BOOKINGS_PER_FINAL_ITEM = f"""
SELECT item, count(*) AS n FROM ({ENRICHED_FROM_FINAL_TABLE}) GROUP BY item"""

STAGED_COUNTS = f"""
WITH {LOOKUP} SELECT item, count(*) AS staged, count(*) AS n FROM matched GROUP BY item"""

EXACT_DELIVERIES_PER_ITEM = f"""
WITH {LOOKUP}
SELECT item, count(*) AS n, count(DISTINCT delivery_id) AS deliveries FROM matched GROUP BY item"""

BOOKINGS_PER_ITEM_BY_OFFSET = f"""
WITH {BOOKINGS},
cuts AS (
    SELECT log_name, part_no, number, max(next_seq) AS cut_seq
    FROM offset_commits JOIN (VALUES (0, 17), (1, 19), (2, 22)) days(number, day)
        ON committed_at < make_timestamptz(2024, 3, day, 0, 0, 0, 'UTC')
    GROUP BY ALL),
facts AS (SELECT *, row_number() OVER () AS id FROM ({_with_batch("bookings", "booking_log")})),
upserts AS (
    SELECT *, max(ts) OVER (PARTITION BY msg_key, batch ORDER BY seq, part_no) AS effective_ts
    FROM ({_with_batch("(SELECT DISTINCT * FROM item_ref_log)", "item_ref_log")})),
seen AS (
    SELECT max((u.seq, u.part_no, u.msg_value))[3] AS item
    FROM facts f JOIN upserts u ON f.delivery_id = u.msg_key
    WHERE u.batch < f.batch OR (u.batch = f.batch AND u.effective_ts <= f.ts)
    GROUP BY f.id)
SELECT item, count(*) AS n FROM seen WHERE item IS NOT NULL GROUP BY item"""

HANDOFF_BOOKINGS = f"""
WITH {LOOKUP}
SELECT 'JOIN_DELIVERY_BOOKED_ITEM' AS stage, part_no, seq, ts, delivery_id AS msg_key,
       {PAYLOAD} AS payload
FROM bookings WHERE delivery_id IS NOT NULL
UNION ALL SELECT 'GROUP_BY_ITEM', part_no, seq, ts, item, {PAYLOAD} FROM matched"""
