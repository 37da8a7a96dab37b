"""DuckDB SQL for the expected results of :mod:`tallylog.plans.saved_state`."""

from collections.abc import Sequence

from tallylog.plans.bookings_sql import BOOKINGS
from tallylog.plans.log_health_sql import CUTOFFS
from tallylog.plans.lookups_sql import LOOKUP
from tallylog.plans.upgrades_sql import counts_around_query


def store_changes_query(cutoff_dates: Sequence[str]) -> str:
    """Build a query for both stores' changes per batch, split at midnight UTC on each date."""

    def batch_no_expr(ts_column: str) -> str:
        return " + ".join(
            f"CAST({ts_column} >= TIMESTAMPTZ '{day} 00:00:00+00' AS INT)"
            for day in cutoff_dates
        )

    return f"""
    WITH {LOOKUP},
    entries AS (
        SELECT msg_key, {batch_no_expr("effective_ts")} AS batch_no, msg_value FROM versions
        QUALIFY row_number() OVER (PARTITION BY msg_key, batch_no ORDER BY effective_ts DESC) = 1),
    additions AS (
        SELECT item, {batch_no_expr("ts")} AS batch_no, count(*) AS n FROM matched GROUP BY ALL)
    SELECT 'ITEM_REF_STORE' AS store, msg_key AS state_key, batch_no, msg_value IS NULL AS deleted,
           msg_value AS item, CAST(NULL AS BIGINT) AS n
    FROM entries
    QUALIFY msg_value IS DISTINCT FROM lag(msg_value) OVER (PARTITION BY msg_key ORDER BY batch_no)
    UNION ALL
    SELECT 'ITEM_COUNT_STORE', item, batch_no, false, NULL,
           CAST(sum(n) OVER (PARTITION BY item ORDER BY batch_no) AS BIGINT)
    FROM additions"""


def _consumed_records_query(log_name: str) -> str:
    return f"""
    SELECT l.* FROM {log_name} l JOIN cuts USING (part_no) WHERE log_name = '{log_name}' AND seq < cut_seq"""


STORE_CONTENTS = f"""
WITH {LOOKUP}
SELECT 'ITEM_REF_STORE' AS store, delivery_id AS state_key, item, CAST(NULL AS BIGINT) AS n
FROM current_items
UNION ALL SELECT 'ITEM_COUNT_STORE', item, NULL, count(*) FROM matched GROUP BY item"""

STORE_CONTENTS_AT_COMMITS = f"""
WITH {CUTOFFS},
consumed_bookings AS ({_consumed_records_query("booking_log")}),
consumed_references AS ({_consumed_records_query("item_ref_log")})
SELECT * FROM (
    WITH booking_log AS (FROM consumed_bookings), item_ref_log AS (FROM consumed_references)
    SELECT * FROM ({STORE_CONTENTS}))"""

COUNTS_AROUND_COMMITS = f"""
WITH {CUTOFFS}, {BOOKINGS},
stored AS (
    SELECT * FROM ({_consumed_records_query("item_ref_log")})
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, part_no DESC) = 1),
later AS (
    SELECT * FROM (
        SELECT *, max(ts) OVER (PARTITION BY msg_key ORDER BY seq, part_no) AS effective_ts
        FROM item_ref_log ANTI JOIN ({_consumed_records_query("item_ref_log")}) USING (part_no, seq))
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, effective_ts ORDER BY seq DESC, part_no DESC) = 1),
pending AS (FROM bookings ANTI JOIN ({_consumed_records_query("booking_log")}) USING (part_no, seq)),
parts AS (
    SELECT state_key AS item, n AS earlier, n FROM ({STORE_CONTENTS_AT_COMMITS}) WHERE n > 0
    UNION ALL
    SELECT CASE WHEN l.seq IS NULL THEN s.msg_value
                WHEN s.seq IS NULL OR (l.seq, l.part_no) > (s.seq, s.part_no) THEN l.msg_value
                ELSE s.msg_value END, 0, 1
    FROM pending b
    ASOF LEFT JOIN later l ON b.delivery_id = l.msg_key AND b.ts >= l.effective_ts
    LEFT JOIN stored s ON b.delivery_id = s.msg_key)
SELECT item, CAST(sum(earlier) AS BIGINT) AS n_at_commits, CAST(sum(n) AS BIGINT) AS n
FROM parts WHERE item IS NOT NULL GROUP BY item"""

STORE_CHANGES = store_changes_query(["2024-03-08", "2024-03-15", "2024-03-22"])

COUNTS_AROUND_BACKFILL = counts_around_query("2024-03-22", "n_backfilled")
