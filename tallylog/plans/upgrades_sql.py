"""DuckDB SQL for the expected results of :mod:`tallylog.plans.upgrades`."""

from tallylog.plans.lookups_sql import LOOKUP


def counts_around_query(cutoff_date: str, before_alias: str) -> str:
    """Build a query for each item's count before midnight UTC on ``cutoff_date``, and its total."""
    return f"""
    WITH {LOOKUP}
    SELECT item, count(*) FILTER (ts < TIMESTAMPTZ '{cutoff_date} 00:00:00+00') AS {before_alias}, count(*) AS n
    FROM matched GROUP BY item"""


COUNTS_AROUND_EDIT = counts_around_query("2024-03-15", "n_at_stop")

COUNTS_AROUND_HANDOVER = counts_around_query("2024-03-11", "carried")

COUNTS_WITH_QUARANTINED = f"""
WITH {LOOKUP}
SELECT item, count(*) AS n, (SELECT count(reason) FROM parsed) AS quarantined
FROM matched GROUP BY item"""

BOOKINGS_PER_DESTINATION = f"""
WITH {LOOKUP}
SELECT destination, count(*) AS n FROM matched WHERE destination IS NOT NULL GROUP BY destination"""
