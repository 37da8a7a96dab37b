"""DuckDB SQL for the expected results of :mod:`tallylog.plans.published_counts`."""

from tallylog.plans.bookings_sql import decode_utf8
from tallylog.plans.changelogs_sql import COUNT_VALUE, IS_COUNT_OR_DELETE
from tallylog.plans.migration_sql import stored_counts_query

_PUBLISHED = f"""
records AS (
    SELECT DISTINCT part_no, seq, ts, {decode_utf8("msg_key")} AS item, {COUNT_VALUE} AS n
    FROM published_counts WHERE msg_key IS NOT NULL AND {IS_COUNT_OR_DELETE}),
steps AS (
    SELECT *, lag(n) OVER (PARTITION BY item ORDER BY seq, part_no) AS previous_n
    FROM records WHERE n IS NOT NULL)"""

CURRENT_COUNTS = f"""
WITH {_PUBLISHED}
SELECT item, n, ts FROM records
QUALIFY row_number() OVER (PARTITION BY item ORDER BY seq DESC, part_no DESC) = 1
    AND n IS NOT NULL"""

COUNT_DIFFERENCES = f"""
SELECT coalesce(s.msg_key, p.item) AS item,
       CASE WHEN p.n IS NULL THEN 'unpublished' WHEN s.n IS NULL THEN 'stale'
            ELSE 'differs' END AS status,
       s.n AS stored, p.n AS published
FROM ({stored_counts_query("auto-count-0000000014")}) s
FULL JOIN ({CURRENT_COUNTS}) p ON s.msg_key = p.item
WHERE s.n IS DISTINCT FROM p.n"""

COUNT_DROPS = f"""
WITH {_PUBLISHED} SELECT part_no, seq, ts, item, previous_n, n FROM steps WHERE n < previous_n"""

REPAIRED_COUNTS = f"""
WITH {_PUBLISHED}
SELECT part_no, seq, item, n, count(*) FILTER (n < previous_n) OVER so_far AS restarts,
       CAST(n + sum(if(n < previous_n, previous_n, 0)) OVER so_far AS DECIMAL(38, 0)) AS repaired_n
FROM steps WINDOW so_far AS (PARTITION BY item ORDER BY seq, part_no)"""
