"""DuckDB SQL for the expected results of :mod:`tallylog.plans.takeovers`."""

from tallylog.plans.log_health_sql import CUTOFFS
from tallylog.plans.lookups_sql import LOOKUP
from tallylog.plans.saved_state_sql import store_changes_query

_CUTOVER_TS = "TIMESTAMPTZ '2024-03-18 00:00:00+00'"

STATE_AROUND_NAMING = f"""
WITH {LOOKUP}, {CUTOFFS},
carried AS (
    SELECT msg_key AS delivery_id, msg_value AS carried_item FROM versions
    WHERE effective_ts < {_CUTOVER_TS}
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY effective_ts DESC) = 1
        AND msg_value IS NOT NULL)
SELECT 'ITEM_REF_STORE' AS store, delivery_id AS state_key, carried_item, item,
       CAST(NULL AS BIGINT) AS carried_n, CAST(NULL AS BIGINT) AS n
FROM carried FULL JOIN current_items USING (delivery_id)
UNION ALL
SELECT 'ITEM_COUNT_STORE', item, NULL, NULL, count(*) FILTER (ts < {_CUTOVER_TS}), count(*)
FROM matched GROUP BY item
UNION ALL
SELECT 'CLICK_COUNT_STORE', msg_key, NULL, NULL, count(*) FILTER (seq < cut_seq), count(*)
FROM click_log c LEFT JOIN cuts ON log_name = 'click_log' AND c.part_no = cuts.part_no
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL GROUP BY msg_key"""

# Record positions and timestamps are omitted because the job assigns them.
OWN_CHANGELOG_VALUES = f"""
SELECT store, state_key AS msg_key,
       (row_number() OVER (PARTITION BY store, state_key ORDER BY batch_no))::INT AS change_no,
       coalesce(hex(encode(item)), lpad(hex(n), 16, '0')) AS value_hex
FROM ({store_changes_query([f"2024-03-{day:02}" for day in range(4, 29, 4)])})"""
