"""DuckDB SQL for the expected forecast and baseline of :mod:`tallylog.plans.predictions`."""

from tallylog.plans.bookings_sql import utc_day
from tallylog.plans.lookups_sql import LOOKUP

WEEK_AHEAD_FORECAST = f"""
WITH {LOOKUP},
daily AS (SELECT item, {utc_day("ts")} AS day, count(*) AS n FROM matched GROUP BY ALL),
span AS (SELECT min(day) AS first_day, max(day) - min(day) + 1 AS days FROM daily),
grid AS (
    SELECT item, CAST(unnest(range((SELECT days + 7 FROM span WHERE days >= 14))) AS INT) AS x
    FROM (SELECT DISTINCT item FROM daily)),
dated AS (
    SELECT *, (SELECT first_day FROM span) + x AS day, x < (SELECT days FROM span) AS past
    FROM grid),
centred AS (
    SELECT item, day, past, coalesce(n, 0) AS y,
           x - avg(x) FILTER (past) OVER weekday AS dx,
           avg(coalesce(n, 0)) FILTER (past) OVER weekday AS level
    FROM dated LEFT JOIN daily USING (item, day)
    WINDOW weekday AS (PARTITION BY item, dayofweek(day))),
slopes AS (SELECT item, sum(dx * y) / sum(dx * dx) AS slope FROM centred WHERE past GROUP BY item)
SELECT item, day, round(greatest(level + slope * dx, 0), 4) AS forecast
FROM centred JOIN slopes USING (item) WHERE NOT past"""

BASELINE_PREDICTIONS = f"""
WITH {LOOKUP},
marked AS (
    SELECT *, item IS NOT NULL AND ts < TIMESTAMPTZ '2024-03-22 00:00:00+00' AS trains
    FROM looked_up WHERE outcome <> 'invalid'),
favourites AS (
    SELECT destination, item AS favourite FROM marked WHERE trains GROUP BY destination, item
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY count(*) DESC, item) = 1)
SELECT part_no, seq, item AS actual_item,
       coalesce(favourite, (SELECT item FROM marked WHERE trains
                            GROUP BY item ORDER BY count(*) DESC, item LIMIT 1)) AS guessed_item
FROM marked LEFT JOIN favourites USING (destination) WHERE NOT trains"""
