"""Reference SQL (DuckDB dialect) stating what the loss reports return."""

from hoptrace.plans import segmentation_sql as sq

RECORD_RECONCILIATION_SQL = "WITH " + sq.LABELLED_CTE.replace("FROM probe_records r", "FROM kept r").replace("r.epoch IS NOT NULL", "true").replace("roles AS", r"""
counted AS (SELECT *, count(*) AS copies FROM probe_records GROUP BY ALL),
checked AS (
    SELECT *, NOT coalesce(regexp_full_match(sequence, '\d+/\d+') AND TRY_CAST(split_part(sequence, '/', 1) AS BIGINT) BETWEEN 0 AND 65535
                           AND TRY_CAST(split_part(sequence, '/', 2) AS BIGINT) BETWEEN 0 AND 65535 AND isfinite(epoch), false) AS malformed
    FROM counted
),
kept AS (SELECT * FROM checked WHERE NOT malformed),
roles AS""", 1) + r""",
judged AS (
    SELECT *, count(DISTINCT step) OVER (PARTITION BY flow, sequence, trace_start) AS n_steps,
           row_number() OVER (PARTITION BY flow, sequence, trace_start, step ORDER BY t, written_at NULLS FIRST) AS place
    FROM lab_traced
),
fates AS (
    SELECT written_at, probe, 'malformed' AS fate, copies AS n FROM checked WHERE malformed
    UNION ALL SELECT written_at, probe, 'repeat', copies - 1 FROM kept
    UNION ALL SELECT written_at, probe, 'unlabelled', 1 FROM kept
    UNION ALL SELECT written_at, probe, 'unlabelled', -1 FROM lab
    UNION ALL SELECT written_at, probe, CASE WHEN n_steps < (SELECT count(DISTINCT step) FROM path_steps) THEN 'incomplete'
                                             WHEN place = 1 THEN 'used' ELSE 'surplus' END, 1 FROM judged
)
SELECT CAST(written_at AS DATE) AS day, probe, fate, CAST(sum(n) AS BIGINT) AS records FROM fates GROUP BY 1, 2, 3 HAVING sum(n) > 0
"""

TRACE_LOSS_BY_STEP_SQL = "WITH " + sq.LABELLED_CTE + r""",
seen AS (
    SELECT flow, sequence, trace_start, list(DISTINCT step) AS steps, max(step) AS last_seen FROM lab_traced
    GROUP BY ALL HAVING bool_or(step NOT IN (1, 6))
)
SELECT CAST(make_timestamp(trace_start) AS DATE) AS day, CAST(k AS INTEGER) AS step, count(*) AS traces,
       count(*) FILTER (WHERE NOT list_contains(steps, k)) AS lost, count(*) FILTER (WHERE last_seen = k - 1) AS stopped
FROM seen CROSS JOIN range(8) r(k) GROUP BY 1, 2
"""
