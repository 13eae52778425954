"""Reference SQL (DuckDB dialect) stating what the segmentation jobs return.

Each constant is one statement over the stored tables registered as views
under their own names. They are written the simple way (a global window per
packet key), which is fine for checking results on small tables; the Spark
jobs compute the same values with skew-safe plans.
"""

# Address roles, path steps, labelled sightings with t in µs.
LABELLED_CTE = r"""
roles AS (
    SELECT addr, min(role) AS role FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL GROUP BY addr
    UNION ALL
    SELECT DISTINCT ue_addr AS addr, 'UE' AS role FROM devices
    WHERE ue_addr IS NOT NULL AND ue_addr NOT IN (SELECT addr FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL)
),
steps AS (
    SELECT probe, src_role, dst_role, min(step) AS step FROM path_steps WHERE step IS NOT NULL
    GROUP BY probe, src_role, dst_role
),
lab AS (
    SELECT r.flow, r.sequence, r.probe, r.src, r.dst, s.step,
           CAST(round(r.epoch * 1000000) AS BIGINT) AS t, r.written_at
    FROM probe_records r
    JOIN roles rs ON rs.addr = r.src
    JOIN roles rd ON rd.addr = r.dst
    JOIN steps s ON s.probe = r.probe AND s.src_role = rs.role AND s.dst_role = rd.role
    WHERE r.epoch IS NOT NULL
),
lab_gap AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 5000000 THEN 1 ELSE 0 END AS new_trace
    FROM lab WINDOW w AS (PARTITION BY flow, sequence ORDER BY t)
),
lab_sess AS (
    SELECT *, sum(new_trace) OVER (PARTITION BY flow, sequence ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
    FROM lab_gap
),
lab_traced AS (
    SELECT *, min(t) OVER (PARTITION BY flow, sequence, sid) AS trace_start FROM lab_sess
)
"""

# Trace step times (earliest per step) and complete traces as wide rows.
STEP_TIMES_CTE = r"""
step_times AS (
    SELECT flow, sequence, trace_start,
           min(t) FILTER (WHERE step = 0) AS s0, min(t) FILTER (WHERE step = 1) AS s1,
           min(t) FILTER (WHERE step = 2) AS s2, min(t) FILTER (WHERE step = 3) AS s3,
           min(t) FILTER (WHERE step = 4) AS s4, min(t) FILTER (WHERE step = 5) AS s5,
           min(t) FILTER (WHERE step = 6) AS s6, min(t) FILTER (WHERE step = 7) AS s7,
           min({'t': t, 'src': src}) FILTER (WHERE step = 0).src AS ue_addr,
           list_sort(list_distinct(list(probe))) AS probes_seen,
           max(written_at) AS last_written
    FROM lab_traced GROUP BY flow, sequence, trace_start
),
seg_raw AS (
    SELECT flow, sequence, ue_addr, s0 AS start, s7 AS "end",
           s1 - s0 AS ue_xran, s2 - s1 AS xran_epc, s3 - s2 AS epc_cloudlet, s4 - s3 AS cloudlet_proc,
           s5 - s4 AS cloudlet_epc, s6 - s5 AS epc_xran, s7 - s6 AS xran_ue, s7 - s0 AS rtt, trace_start, last_written
    FROM step_times
    WHERE s0 IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL
      AND s4 IS NOT NULL AND s5 IS NOT NULL AND s6 IS NOT NULL AND s7 IS NOT NULL
)
"""

# Clock offsets, one row per (host, ts).
OFFSETS_CTE = r"""
clk AS (
    SELECT *, string_split_regex(trim(line), '\s+') AS tok FROM clock_lines
),
clk_lin AS (
    SELECT host, ostype, ntpserver, received_at, line_no,
           CAST(try_strptime(tok[1], '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
           tok[8] AS o1, trim(regexp_extract(line, '\[([^\]]*)\]', 1)) AS o2, tok[len(tok)] AS e1
    FROM clk WHERE upper(ostype) <> 'WINDOWS' AND len(tok) >= 11
),
clk_lin_v AS (
    SELECT host, ts, ostype, ntpserver, received_at, line_no,
           CASE WHEN regexp_full_match(trim(o1), '[+-]?(\d+\.?\d*|\.\d+)(ns|us|ms|s)') THEN
               CASE regexp_extract(trim(o1), '(ns|us|ms|s)$', 1)
                   WHEN 'ns' THEN TRY_CAST(regexp_extract(trim(o1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) / 1000.0
                   WHEN 'us' THEN TRY_CAST(regexp_extract(trim(o1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE)
                   WHEN 'ms' THEN TRY_CAST(regexp_extract(trim(o1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) * 1000.0
                   ELSE TRY_CAST(regexp_extract(trim(o1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) * 1000000.0 END
           END AS offset_us,
           CASE WHEN regexp_full_match(trim(o2), '[+-]?(\d+\.?\d*|\.\d+)(ns|us|ms|s)') THEN
               CASE regexp_extract(trim(o2), '(ns|us|ms|s)$', 1)
                   WHEN 'ns' THEN TRY_CAST(regexp_extract(trim(o2), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) / 1000.0
                   WHEN 'us' THEN TRY_CAST(regexp_extract(trim(o2), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE)
                   WHEN 'ms' THEN TRY_CAST(regexp_extract(trim(o2), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) * 1000.0
                   ELSE TRY_CAST(regexp_extract(trim(o2), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) * 1000000.0 END
           END AS offset2_us,
           CASE WHEN regexp_full_match(trim(e1), '[+-]?(\d+\.?\d*|\.\d+)(ns|us|ms|s)') THEN
               CASE regexp_extract(trim(e1), '(ns|us|ms|s)$', 1)
                   WHEN 'ns' THEN TRY_CAST(regexp_extract(trim(e1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) / 1000.0
                   WHEN 'us' THEN TRY_CAST(regexp_extract(trim(e1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE)
                   WHEN 'ms' THEN TRY_CAST(regexp_extract(trim(e1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) * 1000.0
                   ELSE TRY_CAST(regexp_extract(trim(e1), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) * 1000000.0 END
           END AS error_us
    FROM clk_lin WHERE ts IS NOT NULL
),
clk_win AS (
    SELECT host, ostype, ntpserver, received_at, line_no,
           CAST(timezone('UTC', timezone('America/New_York',
               try_strptime(CAST(log_date AS VARCHAR) || ' ' || trim(split_part(line, ',', 1)), '%Y-%m-%d %H:%M:%S')))
               AS TIMESTAMP) AS ts,
           TRY_CAST(trim(regexp_extract(line, 'o:([^s]*)s', 1)) AS DOUBLE) * 1000000.0 AS offset_us,
           CAST(NULL AS DOUBLE) AS offset2_us, CAST(NULL AS DOUBLE) AS error_us
    FROM clock_lines
    WHERE upper(ostype) = 'WINDOWS' AND NOT contains(line, 'error')
      AND regexp_full_match(trim(split_part(line, ',', 1)), '\d{2}:\d{2}:\d{2}')
),
clk_all AS (
    SELECT host, ts, ostype, ntpserver, offset_us, offset2_us, error_us, received_at, line_no FROM clk_lin_v
    UNION ALL
    SELECT host, ts, ostype, ntpserver, offset_us, offset2_us, error_us, received_at, line_no FROM clk_win
    WHERE ts IS NOT NULL AND offset_us IS NOT NULL
),
offsets AS (
    SELECT host, ts, ostype, ntpserver, offset_us, offset2_us, error_us FROM (
        SELECT *, row_number() OVER (PARTITION BY host, ts ORDER BY received_at DESC, line_no DESC) AS rn
        FROM clk_all WHERE host IS NOT NULL
    ) WHERE rn = 1
)
"""

# Complete traces with range-scoped offsets and adjusted legs.
SEGMENTS_CTE = r"""
dev AS (SELECT ue_addr, arg_min(host, device_id) AS host FROM devices WHERE ue_addr IS NOT NULL GROUP BY ue_addr),
ranges AS (
    SELECT s.ue_addr, d.host, min(s.start) AS lo, max(s.start) AS hi
    FROM seg_raw s LEFT JOIN dev d ON d.ue_addr = s.ue_addr GROUP BY s.ue_addr, d.host
),
dev_offset AS (
    SELECT r.ue_addr,
           CASE WHEN NOT EXISTS (SELECT 1 FROM offsets o WHERE o.host = r.host) THEN 0.0
                ELSE (SELECT median(o.offset_us) FROM offsets o
                      WHERE o.host = r.host AND epoch_us(o.ts) BETWEEN r.lo AND r.hi) END AS "offset"
    FROM ranges r
),
segments AS (
    SELECT s.flow, s.sequence, s.ue_addr, s.start, s."end", s.ue_xran, s.xran_epc, s.epc_cloudlet, s.cloudlet_proc,
           s.cloudlet_epc, s.epc_xran, s.xran_ue, s.rtt, o."offset",
           s.ue_xran - o."offset" AS ue_xran_adjust, s.xran_ue + o."offset" AS xran_ue_adjust,
           s.trace_start, s.last_written
    FROM seg_raw s LEFT JOIN dev_offset o ON o.ue_addr = s.ue_addr
)
"""

SEGMENT_COLUMNS = (
    'flow, sequence, ue_addr, start, "end", ue_xran, xran_epc, epc_cloudlet, cloudlet_proc, cloudlet_epc, '
    'epc_xran, xran_ue, rtt, "offset", ue_xran_adjust, xran_ue_adjust'
)

WITH_SEGMENTS = "WITH " + ",".join([LABELLED_CTE, STEP_TIMES_CTE, OFFSETS_CTE, SEGMENTS_CTE])

SEGMENT_LATENCY_SQL = WITH_SEGMENTS + f"SELECT {SEGMENT_COLUMNS} FROM segments"

LABEL_STEPS_SQL = r"""
WITH roles AS (
    SELECT addr, min(role) AS role FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL GROUP BY addr
    UNION ALL
    SELECT DISTINCT ue_addr AS addr, 'UE' AS role FROM devices
    WHERE ue_addr IS NOT NULL AND ue_addr NOT IN (SELECT addr FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL)
),
steps AS (
    SELECT probe, src_role, dst_role, arg_min(step, step) AS step, arg_min(direction, step) AS direction,
           arg_min(leg, step) AS leg
    FROM path_steps WHERE step IS NOT NULL GROUP BY probe, src_role, dst_role
)
SELECT r.probe, r.src, r.dst, r.flow, r.sequence, r.epoch, rs.role AS src_role, rd.role AS dst_role,
       s.step, s.direction, coalesce(s.leg, 'unknown') AS leg
FROM probe_records r
LEFT JOIN roles rs ON rs.addr = r.src
LEFT JOIN roles rd ON rd.addr = r.dst
LEFT JOIN steps s ON s.probe = r.probe AND s.src_role = rs.role AND s.dst_role = rd.role
"""

TRACE_SESSIONS_SQL = "WITH " + LABELLED_CTE + "SELECT flow, sequence, step, t, trace_start FROM lab_traced"

SEGMENT_BY_DIRECTION_SQL = WITH_SEGMENTS + r"""
SELECT flow, sequence, start, 'uplink' AS direction, ue_xran, ue_xran_adjust, xran_epc, epc_cloudlet,
       CAST(0 AS BIGINT) AS cloudlet_proc, "offset", rtt,
       ue_xran + xran_epc + epc_cloudlet + cloudlet_proc + cloudlet_epc + epc_xran + xran_ue AS stepsum
FROM segments
UNION ALL
SELECT flow, sequence, start, 'downlink', xran_ue, xran_ue_adjust, epc_xran, cloudlet_epc, cloudlet_proc, "offset", rtt,
       ue_xran + xran_epc + epc_cloudlet + cloudlet_proc + cloudlet_epc + epc_xran + xran_ue
FROM segments
"""

# Traces over every row of a key (labelled or not).
ALL_ROWS_TRACED_CTE = r"""
all_t AS (
    SELECT *, CAST(round(epoch * 1000000) AS BIGINT) AS t FROM probe_records WHERE epoch IS NOT NULL
),
all_gap AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 5000000 THEN 1 ELSE 0 END AS new_trace
    FROM all_t WINDOW w AS (PARTITION BY flow, sequence ORDER BY t)
),
all_sess AS (
    SELECT *, sum(new_trace) OVER (PARTITION BY flow, sequence ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
    FROM all_gap
),
all_traced AS (
    SELECT * EXCLUDE (new_trace, sid), min(t) OVER (PARTITION BY flow, sequence, sid) AS trace_start FROM all_sess
)
"""

TRACE_SIZES_SQL = "WITH " + ",".join([ALL_ROWS_TRACED_CTE, r"""
roles AS (
    SELECT addr, min(role) AS role FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL GROUP BY addr
    UNION ALL
    SELECT DISTINCT ue_addr AS addr, 'UE' AS role FROM devices
    WHERE ue_addr IS NOT NULL AND ue_addr NOT IN (SELECT addr FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL)
),
steps AS (
    SELECT probe, src_role, dst_role, min(step) AS step FROM path_steps WHERE step IS NOT NULL
    GROUP BY probe, src_role, dst_role
),
labelled AS (
    SELECT a.*, s.step FROM all_traced a
    LEFT JOIN roles rs ON rs.addr = a.src
    LEFT JOIN roles rd ON rd.addr = a.dst
    LEFT JOIN steps s ON s.probe = a.probe AND s.src_role = rs.role AND s.dst_role = rd.role
)
"""]) + r"""
SELECT flow, sequence, trace_start, count(*) AS records, CAST(count(DISTINCT step) AS INTEGER) AS steps,
       CAST(count(DISTINCT probe) AS INTEGER) AS probes,
       count(DISTINCT step) = (SELECT count(DISTINCT step) FROM path_steps) AS complete
FROM labelled GROUP BY flow, sequence, trace_start
"""

REJECTED_TRACES_SQL = "WITH " + ",".join([LABELLED_CTE, STEP_TIMES_CTE]) + r"""
SELECT flow, sequence, trace_start,
       list_filter([CASE WHEN s0 IS NULL THEN 0 END, CASE WHEN s1 IS NULL THEN 1 END, CASE WHEN s2 IS NULL THEN 2 END,
                    CASE WHEN s3 IS NULL THEN 3 END, CASE WHEN s4 IS NULL THEN 4 END, CASE WHEN s5 IS NULL THEN 5 END,
                    CASE WHEN s6 IS NULL THEN 6 END, CASE WHEN s7 IS NULL THEN 7 END], lambda x: x IS NOT NULL) AS missing_steps,
       CASE WHEN len(list_filter((SELECT list(DISTINCT probe) FROM path_steps), lambda p: NOT list_contains(probes_seen, p))) > 0
            THEN 'missing_probe' ELSE 'missing_step' END AS reason
FROM step_times
WHERE s0 IS NULL OR s1 IS NULL OR s2 IS NULL OR s3 IS NULL OR s4 IS NULL OR s5 IS NULL OR s6 IS NULL OR s7 IS NULL
"""

STEP_DELTAS_SQL = "WITH " + ",".join([LABELLED_CTE, r"""
per_step AS (
    SELECT flow, sequence, trace_start, step, min(t) AS t FROM lab_traced GROUP BY flow, sequence, trace_start, step
)
"""]) + r"""
SELECT flow, sequence, trace_start, step, t,
       lag(t) OVER w AS prev_t, t - lag(t) OVER w AS delta
FROM per_step WINDOW w AS (PARTITION BY flow, sequence, trace_start ORDER BY step)
"""

STEP_TIME_MATRIX_SQL = "WITH " + LABELLED_CTE + r"""
SELECT flow, sequence, trace_start,
       avg(t) FILTER (WHERE step = 0) AS s0, avg(t) FILTER (WHERE step = 1) AS s1,
       avg(t) FILTER (WHERE step = 2) AS s2, avg(t) FILTER (WHERE step = 3) AS s3,
       avg(t) FILTER (WHERE step = 4) AS s4, avg(t) FILTER (WHERE step = 5) AS s5,
       avg(t) FILTER (WHERE step = 6) AS s6, avg(t) FILTER (WHERE step = 7) AS s7
FROM lab_traced GROUP BY flow, sequence, trace_start
"""

PAIRED_DIRECTIONS_SQL = WITH_SEGMENTS + r"""
, stored AS (SELECT * FROM segments WHERE last_written < TIMESTAMP '2026-03-09 00:00:00')
SELECT flow, sequence, start, 'uplink' AS direction, ue_xran, ue_xran_adjust, xran_epc, epc_cloudlet,
       CAST(0 AS BIGINT) AS cloudlet_proc, "offset", rtt,
       ue_xran + xran_epc + epc_cloudlet + cloudlet_proc + cloudlet_epc + epc_xran + xran_ue AS stepsum
FROM stored
UNION ALL
SELECT flow, sequence, start, 'downlink', xran_ue, xran_ue_adjust, epc_xran, cloudlet_epc, cloudlet_proc, "offset", rtt,
       ue_xran + xran_epc + epc_cloudlet + cloudlet_proc + cloudlet_epc + epc_xran + xran_ue
FROM stored
"""

# Segments over records stored before the cutoff, as a stored segments table would hold them.
_STORED_RECORDS = "(SELECT * FROM probe_records WHERE written_at < TIMESTAMP '2026-03-09 00:00:00') r"

UNSTORED_SEGMENTS_SQL = (
    f"SELECT * FROM ({SEGMENT_LATENCY_SQL}) EXCEPT ALL "
    f"SELECT * FROM ({SEGMENT_LATENCY_SQL.replace('FROM probe_records r', 'FROM ' + _STORED_RECORDS)})"
)
