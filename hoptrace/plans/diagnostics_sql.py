"""Reference SQL (DuckDB dialect) stating what the inspection jobs return."""

from hoptrace.plans.segmentation_sql import ALL_ROWS_TRACED_CTE

RECORD_COLUMNS = "probe, src, dst, data_time, epoch, identifier, sequence, htime, gtp_src, gtp_dst, flow, written_at"

SINCE_MIDNIGHT_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS} FROM probe_records
WHERE epoch >= epoch(timezone('America/New_York', TIMESTAMP '2026-03-10 00:00:00'))
"""

RECORDS_IN_RANGE_SQL = f"""
SELECT {RECORD_COLUMNS} FROM probe_records
WHERE epoch >= epoch(TIMESTAMPTZ '2026-03-09 00:00:00+00') AND epoch < epoch(TIMESTAMPTZ '2026-03-10 00:00:00+00')
"""

CALENDAR_DAY_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS} FROM probe_records
WHERE CAST(timezone('America/New_York', make_timestamp(CAST(round(epoch * 1000000) AS BIGINT))::TIMESTAMPTZ) AS DATE)
      = DATE '2026-03-08'
"""

NAMED_RECORDS_SQL = r"""
WITH names AS (
    SELECT addr, min(role) AS name FROM endpoints WHERE addr IS NOT NULL GROUP BY addr
    UNION ALL
    SELECT ue_addr, arg_min(host, device_id) FROM devices
    WHERE ue_addr IS NOT NULL AND ue_addr NOT IN (SELECT addr FROM endpoints WHERE addr IS NOT NULL)
    GROUP BY ue_addr
)
SELECT r.probe, r.flow, r.sequence, r.epoch, r.src, r.dst,
       coalesce(s.name, r.src) AS src_name, coalesce(d.name, r.dst) AS dst_name
FROM probe_records r LEFT JOIN names s ON s.addr = r.src LEFT JOIN names d ON d.addr = r.dst
"""

WITH_ALL = "WITH " + ALL_ROWS_TRACED_CTE

PROBE_COVERAGE_SQL = WITH_ALL + r"""
SELECT flow, sequence, trace_start, list_sort(list_distinct(list(probe))) AS probes,
       CAST(count(DISTINCT probe) AS INTEGER) AS n_probes
FROM all_traced GROUP BY flow, sequence, trace_start
"""

PROBE_LAG_SQL = WITH_ALL + r"""
SELECT flow, sequence, trace_start,
       min(t) FILTER (WHERE probe = 'magma') - min(t) FILTER (WHERE probe = 'ue') AS magma_minus_ue_us,
       min(t) FILTER (WHERE probe = 'magma') - min(t) FILTER (WHERE probe = 'xran') AS magma_minus_xran_us
FROM all_traced GROUP BY flow, sequence, trace_start
"""

PROBE_SIGHTINGS_SIDE_BY_SIDE_SQL = WITH_ALL + r"""
SELECT flow, sequence, trace_start,
       min(t) FILTER (WHERE probe = 'ue') AS ue_t, min(t) FILTER (WHERE probe = 'magma') AS magma_t,
       min(t) FILTER (WHERE probe = 'cloudlet') AS cloudlet_t, min(t) FILTER (WHERE probe = 'xran') AS xran_t
FROM all_traced GROUP BY flow, sequence, trace_start
"""

TRACE_TIMELINE_SQL = WITH_ALL + r"""
, both_seen AS (
    SELECT flow, sequence, trace_start FROM all_traced GROUP BY flow, sequence, trace_start
    HAVING bool_or(probe = 'ue') AND bool_or(probe = 'cloudlet')
)
SELECT a.flow, a.sequence, a.trace_start,
       CAST(row_number() OVER (PARTITION BY a.flow, a.sequence, a.trace_start ORDER BY a.t, a.probe, a.src, a.dst)
            AS INTEGER) AS position,
       a.probe, a.src, a.dst, a.t
FROM all_traced a SEMI JOIN both_seen b
  ON a.flow = b.flow AND a.sequence = b.sequence AND a.trace_start = b.trace_start
"""

TRACE_DETAIL_SQL = WITH_ALL + r"""
, roles AS (
    SELECT addr, min(role) AS role FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL GROUP BY addr
    UNION ALL
    SELECT DISTINCT ue_addr AS addr, 'UE' AS role FROM devices
    WHERE ue_addr IS NOT NULL AND ue_addr NOT IN (SELECT addr FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL)
),
steps AS (
    SELECT probe, src_role, dst_role, arg_min(step, step) AS step, arg_min(leg, step) AS leg
    FROM path_steps WHERE step IS NOT NULL GROUP BY probe, src_role, dst_role
)
SELECT a.trace_start, a.probe, a.src, a.dst, a.t, s.step, coalesce(s.leg, 'unknown') AS leg
FROM all_traced a
LEFT JOIN roles rs ON rs.addr = a.src
LEFT JOIN roles rd ON rd.addr = a.dst
LEFT JOIN steps s ON s.probe = a.probe AND s.src_role = rs.role AND s.dst_role = rd.role
WHERE a.flow = 4611686018427387921 AND a.sequence = '1/256'
"""

LINK_DUPLICATE_GAPS_SQL = r"""
WITH g AS (
    SELECT probe, src, dst,
           CAST(round(epoch * 1000000) AS BIGINT)
             - lag(CAST(round(epoch * 1000000) AS BIGINT)) OVER (PARTITION BY probe, src, dst
                                                                ORDER BY CAST(round(epoch * 1000000) AS BIGINT)) AS gap
    FROM probe_records WHERE epoch IS NOT NULL
)
SELECT probe, src, dst, count(*) AS short_gaps, median(gap) AS median_gap_us
FROM g WHERE gap < 100000 GROUP BY probe, src, dst
"""

LATE_RECORD_REPORT_SQL = r"""
WITH d AS (SELECT probe, epoch_us(written_at) - CAST(round(epoch * 1000000) AS BIGINT) AS delay_us FROM probe_records)
SELECT probe, count(*) AS records, count(*) FILTER (WHERE delay_us > 60000000) AS late_1min,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_1h, max(delay_us) AS max_delay_us,
       quantile_cont(delay_us, 0.99) AS p99_delay_us
FROM d GROUP BY probe
"""

DISTINCT_ADDRESSES_SQL = r"""
WITH a AS (
    SELECT src AS address, 1 AS s, 0 AS d FROM probe_records WHERE src IS NOT NULL
    UNION ALL
    SELECT dst, 0, 1 FROM probe_records WHERE dst IS NOT NULL
)
SELECT address, CAST(sum(s) AS BIGINT) AS as_src, CAST(sum(d) AS BIGINT) AS as_dst FROM a GROUP BY address
"""

RECORD_TIMES_SQL = r"""
WITH r AS (SELECT probe, flow, sequence, epoch, make_timestamp(CAST(round(epoch * 1000000) AS BIGINT)) AS ts
           FROM probe_records)
SELECT probe, flow, sequence, epoch, ts,
       strftime(timezone('America/New_York', ts::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S.%f') AS local_text,
       date_trunc('second', ts) AS ts_second
FROM r
"""

CAPTURE_TIME_CHECK_SQL = r"""
WITH p AS (
    SELECT probe, epoch, htime,
           regexp_extract(htime, '^([A-Z][a-z]{2}) (\d{2}), (\d{4}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))? ([A-Z]+)$',
                          ['mon', 'dd', 'yyyy', 'hh', 'mi', 'ss', 'fracdot', 'frac', 'zone']) AS m
    FROM probe_records
),
q AS (
    SELECT probe, epoch,
           CASE WHEN regexp_full_match(htime, '([A-Z][a-z]{2}) (\d{2}), (\d{4}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))? ([A-Z]+)')
                     AND m.zone IN ('UTC', 'EST', 'EDT')
                     AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m.mon) IS NOT NULL
                THEN epoch_us(try_strptime(m.yyyy || '-' || m.mon || '-' || m.dd || ' ' || m.hh || ':' || m.mi || ':' || m.ss,
                                           '%Y-%b-%d %H:%M:%S'))
                     + CAST(rpad(left(m.frac, 6), 6, '0') AS BIGINT)
                     - CASE m.zone WHEN 'UTC' THEN 0 WHEN 'EST' THEN -5 ELSE -4 END * 3600000000
           END AS parsed
    FROM p
)
SELECT probe, count(*) AS rows, count(*) FILTER (WHERE parsed IS NULL) AS unparsable,
       max(abs(parsed - CAST(round(epoch * 1000000) AS BIGINT))) AS max_abs_diff_us
FROM q GROUP BY probe
"""

HOURLY_RECORD_COUNTS_SQL = r"""
SELECT probe,
       CAST(hour(timezone('America/New_York', make_timestamp(CAST(round(epoch * 1000000) AS BIGINT))::TIMESTAMPTZ))
            AS INTEGER) AS hour,
       count(*) AS rows
FROM probe_records GROUP BY 1, 2
"""

LABEL_BY_RULES_SQL = r"""
WITH d AS (
    SELECT probe, src, dst, flow, sequence, epoch,
           CASE WHEN dst = '172.18.0.10' THEN 'uplink' WHEN src = '172.18.0.10' THEN 'downlink'
                WHEN dst IN ('172.16.5.20', '172.16.9.1', '172.16.9.2') THEN 'uplink'
                WHEN src IN ('172.16.5.20', '172.16.9.1', '172.16.9.2') THEN 'downlink' END AS direction,
           dst IN ('172.16.5.20', '172.16.9.1', '172.16.9.2') AS dst_core
    FROM probe_records WHERE probe IN ('ue', 'magma', 'cloudlet')
)
SELECT probe, src, dst, flow, sequence, epoch, direction,
       CAST(CASE WHEN direction IS NULL THEN NULL
                 WHEN probe = 'ue' THEN CASE WHEN direction = 'uplink' THEN 0 ELSE 7 END
                 WHEN probe = 'cloudlet' THEN CASE WHEN direction = 'uplink' THEN 3 ELSE 4 END
                 ELSE CASE WHEN direction = 'uplink' THEN CASE WHEN dst_core THEN 1 ELSE 2 END
                           ELSE CASE WHEN dst_core THEN 5 ELSE 6 END END END AS INTEGER) AS step
FROM d
"""

RECORDS_SEEN_EVERYWHERE_SQL = f"""
WITH p AS (SELECT DISTINCT probe FROM path_steps),
k AS (
    SELECT flow, sequence FROM probe_records WHERE probe IN (SELECT probe FROM p)
    GROUP BY flow, sequence HAVING count(DISTINCT probe) = (SELECT count(*) FROM p)
)
SELECT {RECORD_COLUMNS} FROM probe_records r
WHERE probe IN (SELECT probe FROM p) AND (flow, sequence) IN (SELECT (flow, sequence) FROM k)
"""

FIRST_SIGHTING_SQL = WITH_ALL + f"""
SELECT {RECORD_COLUMNS}, trace_start FROM (
    SELECT *, row_number() OVER (PARTITION BY probe, src, dst, flow, sequence, trace_start
                                 ORDER BY written_at, epoch, htime, data_time) AS rn
    FROM all_traced
) WHERE rn = 1
"""

LATEST_SIGHTING_SQL = WITH_ALL + r"""
SELECT probe, src, dst, flow, sequence, trace_start, max(epoch) AS max_epoch, max(written_at) AS max_written_at,
       count(*) AS reports
FROM all_traced GROUP BY probe, src, dst, flow, sequence, trace_start
"""

DROP_REPEAT_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY flow, sequence, probe, epoch ORDER BY written_at, src, dst, htime) AS rn
    FROM probe_records
) WHERE rn = 1
"""

UNKNOWN_LINKS_SQL = r"""
WITH roles AS (
    SELECT addr, min(role) AS role FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL GROUP BY addr
    UNION ALL
    SELECT DISTINCT ue_addr AS addr, 'UE' AS role FROM devices
    WHERE ue_addr IS NOT NULL AND ue_addr NOT IN (SELECT addr FROM endpoints WHERE addr IS NOT NULL AND role IS NOT NULL)
),
steps AS (SELECT DISTINCT probe, src_role, dst_role FROM path_steps WHERE step IS NOT NULL),
lab AS (
    SELECT r.probe, r.src, r.dst, r.flow, s.probe IS NOT NULL AS matched
    FROM probe_records r
    LEFT JOIN roles rs ON rs.addr = r.src
    LEFT JOIN roles rd ON rd.addr = r.dst
    LEFT JOIN steps s ON s.probe = r.probe AND s.src_role = rs.role AND s.dst_role = rd.role
)
SELECT probe, src, dst, count(*) AS rows, count(DISTINCT flow) AS flows FROM lab WHERE NOT matched
GROUP BY probe, src, dst
"""

SEQUENCE_KEY_CHECK_SQL = r"""
WITH s AS (
    SELECT probe, sequence, identifier, TRY_CAST(regexp_extract(sequence, '^(\d+)/', 1) AS BIGINT) AS s
    FROM probe_records
)
SELECT probe, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(
           s IS NOT NULL AND sequence = CAST(s AS VARCHAR) || '/' || CAST((s % 256) * 256 + s // 256 AS VARCHAR)
           AND CAST(identifier AS BIGINT) = (s % 256) * 256 + s // 256, false)) AS bad
FROM s GROUP BY probe
"""

TABLE_CENSUS_SQL = r"""
SELECT 'probe_records' AS table_name, NULL AS probe, count(*) AS rows FROM probe_records
UNION ALL SELECT 'probe_records', probe, count(*) FROM probe_records GROUP BY probe
UNION ALL SELECT 'probe_rtts', NULL, count(*) FROM probe_rtts
UNION ALL SELECT 'probe_rtts', probe, count(*) FROM probe_rtts GROUP BY probe
UNION ALL SELECT 'clock_lines', NULL, count(*) FROM clock_lines
UNION ALL SELECT 'ping_lines', NULL, count(*) FROM ping_lines
UNION ALL SELECT 'frames', NULL, count(*) FROM frames
UNION ALL SELECT 'frames', probe, count(*) FROM frames GROUP BY probe
UNION ALL SELECT 'devices', NULL, count(*) FROM devices
UNION ALL SELECT 'path_steps', NULL, count(*) FROM path_steps
UNION ALL SELECT 'endpoints', NULL, count(*) FROM endpoints
"""

DEVICE_ATTRIBUTES_SQL = r"""
WITH j AS (SELECT device_id, TRY_CAST(attrs AS JSON) AS a FROM devices WHERE attrs IS NOT NULL),
o AS (SELECT device_id, a FROM j WHERE json_type(a) = 'OBJECT'),
k AS (SELECT device_id, a, unnest(json_keys(a)) AS key FROM o)
SELECT device_id, key,
       CASE WHEN json_type(a, '$."' || key || '"') = 'VARCHAR' THEN json_extract_string(a, '$."' || key || '"')
            ELSE CAST(json_extract(a, '$."' || key || '"') AS VARCHAR) END AS value
FROM k
"""
