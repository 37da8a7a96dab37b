"""DuckDB SQL for the expected results of :mod:`tallylog.plans.migration`."""

from tallylog.plans.bookings_sql import build_parse_query, decode_utf8
from tallylog.plans.changelogs_sql import COUNT_VALUE, IS_COUNT_OR_DELETE, RENAMED
from tallylog.plans.lookups_sql import LOOKUP

_ORDER = "seq DESC, part_no DESC"


def stored_counts_query(
    store: str, changelog: str = "store_changelog", order: str = _ORDER
) -> str:
    """Build a query for the latest count ``n`` per ``msg_key`` in a count store."""
    return f"""
    SELECT msg_key, {COUNT_VALUE} AS n FROM {changelog}
    WHERE store = '{store}' AND {IS_COUNT_OR_DELETE}
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY {order}) = 1 AND n IS NOT NULL"""


def _stored_items_query(
    store: str, changelog: str = "store_changelog", order: str = _ORDER
) -> str:
    return f"""
    SELECT msg_key, {decode_utf8("msg_value")} AS item FROM {changelog} WHERE store = '{store}'
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY {order}) = 1
        AND msg_value IS NOT NULL"""


COLD_START_LOSSES = f"""
WITH {LOOKUP}, {RENAMED},
old_items AS ({_stored_items_query("ITEM_REF_STORE", "renamed", f"{_ORDER}, old_store DESC")}),
old_counts AS ({stored_counts_query("ITEM_COUNT_STORE", "renamed", f"{_ORDER}, old_store DESC")}),
parts AS (
    SELECT item, 1 AS cold, 0 AS history, 0 AS rescued FROM matched
    UNION ALL SELECT msg_key, 0, n, 0 FROM old_counts
    UNION ALL
    SELECT o.item, 0, 0, 1 FROM looked_up b JOIN old_items o ON b.delivery_id = o.msg_key
    WHERE outcome IN ('unknown', 'not_yet'))
SELECT item, CAST(sum(cold + history + rescued) AS BIGINT) AS n_migrated,
       CAST(sum(cold) AS BIGINT) AS n_cold, CAST(sum(history) AS BIGINT) AS lost_history,
       CAST(sum(rescued) AS BIGINT) AS lost_matches
FROM parts GROUP BY item"""

MIGRATED_COUNTS = f"""
SELECT item, lost_history AS carried, n_migrated AS n FROM ({COLD_START_LOSSES})"""

DECODED_HANDOFFS = f"""
SELECT stage, part_no, seq, msg_key,
       CASE WHEN reason IS NULL THEN 'ok' WHEN reason IN ('no_value', 'blank') THEN 'none'
            ELSE 'invalid' END AS status,
       delivery_id, truck_id, number_of_tires, destination, item
FROM ({build_parse_query("handoff_log", decode_utf8("msg_value"))})"""

MIGRATED_HANDOFFS = """
SELECT coalesce(new_name, h.stage) AS stage, h.stage AS old_stage,
       part_no, seq, ts, msg_key, hex(msg_value) AS value_hex
FROM handoff_log h LEFT JOIN store_renames ON h.stage = old_name AND reason = 'named'"""

DRAINED_COUNTS = f"""
WITH waiting AS (SELECT * FROM ({DECODED_HANDOFFS}) WHERE status = 'ok' AND msg_key IS NOT NULL),
parts AS (
    SELECT msg_key AS item, n AS carried, 0 AS drained
    FROM ({stored_counts_query("auto-count-0000000014")})
    UNION ALL SELECT msg_key, 0, 1 FROM waiting WHERE stage = 'auto-group-0000000014'
    UNION ALL
    SELECT t.item, 0, 1
    FROM waiting JOIN ({_stored_items_query("auto-table-0000000004")}) t USING (msg_key)
    WHERE stage = 'auto-rekey-0000000002')
SELECT item, CAST(sum(carried) AS BIGINT) AS carried, CAST(sum(drained) AS BIGINT) AS drained,
       CAST(sum(carried + drained) AS BIGINT) AS n
FROM parts GROUP BY item"""
