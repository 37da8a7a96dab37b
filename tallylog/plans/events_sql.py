"""DuckDB SQL for the expected result of :mod:`tallylog.plans.events`."""

EVENTS_PER_SIGNUP = """
WITH signups AS (
    SELECT user_id, props, max(ts) OVER in_order AS effective_ts, row_number() OVER in_order AS step
    FROM events WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_id, ts, props NULLS FIRST)),
versions AS (
    SELECT * FROM signups QUALIFY step = max(step) OVER (PARTITION BY user_id, effective_ts)),
facts AS (SELECT * FROM events WHERE event_type IN ('purchase', 'view') AND ts IS NOT NULL)
SELECT event_type, v.props AS signup_props, count(*) AS n
FROM facts f ASOF JOIN versions v ON f.user_id = v.user_id AND f.ts >= v.effective_ts
GROUP BY ALL HAVING count(v.props) > 0"""
