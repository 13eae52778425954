"""Reference SQL (DuckDB dialect) stating what the reports on pings return."""

from hoptrace.plans import segmentation_sql as sq

SESSION_QUALITY_SQL = "WITH " + sq.LABELLED_CTE + "," + sq.STEP_TIMES_CTE + r""",
pings AS (SELECT flow, sequence, s0 AS t, s7 - s0 AS rtt FROM step_times WHERE s0 IS NOT NULL),
gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY flow ORDER BY t, sequence) > 1800000000, true) AS fresh FROM pings),
sessions AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY flow ORDER BY t, sequence ROWS UNBOUNDED PRECEDING) AS session FROM gaps),
runs AS (SELECT *, count(rtt) OVER (PARTITION BY flow, session ORDER BY t, sequence ROWS UNBOUNDED PRECEDING) AS run FROM sessions),
lost AS (SELECT flow, session, max(n) AS longest FROM (SELECT flow, session, run, count(*) FILTER (WHERE rtt IS NULL) AS n FROM runs GROUP BY ALL) GROUP BY ALL),
changes AS (SELECT flow, session, avg(change) / 1000.0 AS jitter FROM (
    SELECT flow, session, abs(rtt - lag(rtt) OVER (PARTITION BY flow, session ORDER BY t, sequence)) AS change FROM sessions WHERE rtt IS NOT NULL) GROUP BY ALL)
SELECT s.flow, min(t) AS session_start, count(*) AS sent, count(rtt) AS answered, any_value(l.longest) AS longest_loss,
       median(rtt / 1000.0) AS median_rtt_ms, any_value(c.jitter) AS jitter_ms
FROM sessions s JOIN lost l ON l.flow = s.flow AND l.session = s.session LEFT JOIN changes c ON c.flow = s.flow AND c.session = s.session
GROUP BY s.flow, s.session
"""

PING_CLOCK_OFFSETS_SQL = sq.WITH_SEGMENTS + r""",
hourly AS (SELECT d.ue_addr, date_trunc('hour', o.ts) AS hour, median(o.offset_us) AS logged FROM offsets o JOIN dev d ON d.host = o.host GROUP BY 1, 2),
fastest AS (SELECT ue_addr, date_trunc('hour', make_timestamp(start)) AS hour, count(*) AS traces, (min(ue_xran) - min(xran_ue)) / 2.0 AS offset_us FROM segments GROUP BY 1, 2)
SELECT f.ue_addr, f.hour, f.traces, f.offset_us AS ping_offset_us, h.logged AS log_offset_us
FROM fastest f LEFT JOIN hourly h ON h.ue_addr = f.ue_addr AND h.hour = f.hour
"""

DISCOVER_PATH_SQL = "WITH " + sq.LABELLED_CTE.split("steps AS")[0] + r"""
named AS (
    SELECT r.flow, r.sequence, r.probe, coalesce(s.role, 'OTHER') AS src_role, coalesce(d.role, 'OTHER') AS dst_role, CAST(round(r.epoch * 1000000) AS BIGINT) AS t
    FROM probe_records r LEFT JOIN roles s ON s.addr = r.src LEFT JOIN roles d ON d.addr = r.dst
),
gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY flow, sequence ORDER BY t) > 5000000, true) AS fresh FROM named),
traced AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY flow, sequence ORDER BY t ROWS UNBOUNDED PRECEDING) AS trace FROM gaps),
seen AS (SELECT flow, sequence, trace, (probe, src_role, dst_role) AS link, min(t) AS t FROM traced GROUP BY ALL),
totals AS (SELECT link, count(*) AS traces FROM seen GROUP BY link),
pairs AS (
    SELECT a.link, b.link AS other, count(*) AS held, count(*) FILTER (WHERE b.t < a.t) AS earlier
    FROM seen a JOIN seen b ON b.flow = a.flow AND b.sequence = a.sequence AND b.trace = a.trace AND b.link <> a.link GROUP BY ALL
)
SELECT s.link[1] AS probe, s.link[2] AS src_role, s.link[3] AS dst_role, s.traces,
       CAST((SELECT count(*) FROM pairs p WHERE p.link = s.link AND 2 * p.held > s.traces AND 2 * p.earlier > p.held) AS INTEGER) AS position
FROM totals s
"""
