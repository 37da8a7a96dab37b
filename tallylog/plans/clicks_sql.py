"""DuckDB reference queries for :mod:`tallylog.plans.clicks`."""

from tallylog.plans.log_health_sql import CUTOFFS
from tallylog.plans.migration_sql import stored_counts_query

_CLICKS = """
clicks AS (
    SELECT *, starts_with(msg_value, '/') AS is_valid FROM click_log
    WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL)"""

CLICK_COUNTS = f"""
WITH {_CLICKS}
SELECT msg_key, count(*) AS n_total, count(*) FILTER (is_valid) AS n_valid
FROM clicks GROUP BY msg_key"""

TOTAL_CLICKS = (
    f"WITH {_CLICKS} SELECT msg_key, count(*) AS n FROM clicks GROUP BY msg_key"
)

VALID_CLICKS = f"""
WITH {_CLICKS} SELECT msg_key, count(*) AS n FROM clicks WHERE is_valid GROUP BY msg_key"""

DISTINCT_CLICKS = f"""
WITH {_CLICKS} SELECT msg_key, count(DISTINCT (part_no, seq)) AS n FROM clicks GROUP BY msg_key"""

CLICK_COUNT_UPDATES = f"""
WITH {_CLICKS}
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY seq, part_no) AS n,
       part_no, seq, ts
FROM clicks"""

CLICKS_AROUND_EDIT = f"""
WITH {_CLICKS}, {CUTOFFS}
SELECT msg_key, count(*) FILTER (seq < cut_seq) AS n_at_stop, count(*) AS n
FROM clicks c LEFT JOIN cuts ON log_name = 'click_log' AND c.part_no = cuts.part_no
WHERE seq < cut_seq OR is_valid GROUP BY msg_key"""

CLICKS_WITH_CARRYOVER = f"""
WITH {_CLICKS}
SELECT msg_key, CAST(sum(carried) AS BIGINT) AS carried, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT msg_key, n AS carried, n FROM ({stored_counts_query("auto-count-0000000006")})
      UNION ALL SELECT msg_key, 0, 1 FROM clicks WHERE is_valid)
GROUP BY msg_key"""
