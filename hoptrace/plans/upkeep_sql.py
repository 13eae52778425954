"""Reference SQL (DuckDB dialect) stating what the nightly run and its look-back report return."""

from hoptrace.plans import segmentation_sql as sq
from hoptrace.plans.reports_sql import LEGS_VALUES, WITH_LONG

UPDATE_STORED_SEGMENTS_SQL = "WITH " + sq.LABELLED_CTE + """,
split AS (SELECT *, coalesce(written_at < TIMESTAMP '2026-03-09 00:00:00', false) AS older FROM lab_traced)
SELECT flow, sequence, trace_start, count(*) FILTER (WHERE NOT older) AS new_records,
       CASE count(DISTINCT step) FILTER (WHERE older) WHEN 0 THEN 'absent' WHEN 8 THEN 'complete' ELSE 'incomplete' END AS before,
       CASE count(DISTINCT step) WHEN 8 THEN 'complete' ELSE 'incomplete' END AS after
FROM split GROUP BY flow, sequence, trace_start HAVING bool_or(NOT older)
"""

LOOKBACK_REPORT_SQL = WITH_LONG + f"""
, spans AS (SELECT unnest([5, 60, 1440]) AS minutes),
recent AS (SELECT minutes, leg, value FROM long JOIN spans ON start >= (SELECT max(start) FROM segments) - minutes * 60000000::BIGINT)
SELECT s.minutes AS lookback_minutes, l.leg, median(value / 1000.0) AS median_ms, stddev_samp(value / 1000.0) AS stddev_ms, count(value) AS count
FROM spans s CROSS JOIN {LEGS_VALUES} LEFT JOIN recent r ON r.minutes = s.minutes AND r.leg = l.leg GROUP BY ALL
"""
