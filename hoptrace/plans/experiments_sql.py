"""Reference SQL (DuckDB dialect) stating what the experiment jobs return."""

from hoptrace.plans import captures_sql

DEVICE_CTE = r"""
dev AS (
    SELECT experiment, host, file_name, line_no,
           TRY_CAST(regexp_extract(line, 'time=([0-9.]+) ms', 1) AS DOUBLE) AS rtt_ms
    FROM ping_lines WHERE regexp_matches(line, 'time=([0-9.]+) ms')
),
device AS (SELECT * FROM dev WHERE rtt_ms IS NOT NULL),
v AS (
    SELECT experiment, timestamp, rtt,
           CASE WHEN probe = 'waterspout' AND src = '172.16.5.40' THEN 'xran'
                WHEN probe = 'waterspout' THEN 'epc' WHEN probe = 'cloudlet' THEN 'cloudlet' END AS vantage
    FROM probe_rtts
)
"""

DEVICE_PING_RTTS_SQL = "WITH " + DEVICE_CTE + "SELECT experiment, host, file_name, line_no, rtt_ms FROM device"

EXPERIMENT_BREAKDOWN_SQL = "WITH " + DEVICE_CTE + r"""
, x AS (SELECT experiment, timestamp, rtt AS xran FROM v WHERE vantage = 'xran'),
e AS (SELECT experiment, timestamp, rtt AS epc FROM v WHERE vantage = 'epc'),
c AS (SELECT experiment, timestamp, rtt AS cloudlet FROM v WHERE vantage = 'cloudlet'),
p AS (
    SELECT x.experiment, x.timestamp, xran, epc, cloudlet FROM x
    JOIN e ON e.experiment = x.experiment AND e.timestamp = x.timestamp
    JOIN c ON c.experiment = x.experiment AND c.timestamp = x.timestamp
),
pp AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY timestamp, xran, epc, cloudlet) AS position FROM p),
dp AS (SELECT experiment, rtt_ms AS device,
              row_number() OVER (PARTITION BY experiment ORDER BY file_name, line_no) AS position FROM device)
SELECT coalesce(dp.experiment, pp.experiment) AS experiment, coalesce(dp.position, pp.position) AS position,
       dp.device - pp.xran AS device_share, pp.xran - pp.epc AS xran_share, pp.epc - pp.cloudlet AS epc_share,
       pp.cloudlet AS cloudlet_rtt
FROM dp FULL JOIN pp ON dp.experiment = pp.experiment AND dp.position = pp.position
"""

EXPERIMENT_VANTAGE_COUNTS_SQL = "WITH " + DEVICE_CTE + r"""
, allv AS (
    SELECT experiment, 'device' AS vantage FROM device
    UNION ALL SELECT experiment, vantage FROM v WHERE vantage IS NOT NULL
)
SELECT experiment, count(*) FILTER (WHERE vantage = 'device') AS device,
       count(*) FILTER (WHERE vantage = 'xran') AS xran, count(*) FILTER (WHERE vantage = 'epc') AS epc,
       count(*) FILTER (WHERE vantage = 'cloudlet') AS cloudlet
FROM allv GROUP BY experiment
"""

EXPERIMENT_CAPTURE_BREAKDOWN_SQL = "WITH records AS (" + captures_sql.CAPTURE_ICMP_RECORDS_SQL.replace("FROM frames", "FROM path_frames").replace(
    "SELECT probe, capture_file", "SELECT experiment, probe, capture_file") + """),
echoes AS (SELECT *, gtp_src IS NOT NULL AS tunnelled, CAST(round(epoch * 1000000) AS BIGINT) AS ts_us FROM records),
seen AS (
    SELECT experiment, icmp_id, sequence, payload_us,
           CASE WHEN probe = 'ue' THEN 'device' WHEN probe = 'cloudlet' THEN probe WHEN probe = 'magma' AND tunnelled THEN 'xran'
                WHEN probe = 'magma' THEN 'epc' END AS vantage,
           (min(ts_us) FILTER (WHERE icmp_type = 0) - min(ts_us) FILTER (WHERE icmp_type = 8)) / 1000.0 AS rtt
    FROM echoes WHERE payload_us IS NOT NULL GROUP BY ALL
),
nested AS (
    SELECT experiment, icmp_id, sequence, payload_us, max(rtt) FILTER (WHERE vantage = 'device') AS d, max(rtt) FILTER (WHERE vantage = 'xran') AS x,
           max(rtt) FILTER (WHERE vantage = 'epc') AS e, max(rtt) FILTER (WHERE vantage = 'cloudlet') AS c
    FROM seen GROUP BY ALL
)
SELECT experiment, icmp_id, sequence, payload_us, d - x AS device_share, x - e AS xran_share, e - c AS epc_share, c AS cloudlet_rtt
FROM nested WHERE x IS NOT NULL AND e IS NOT NULL AND c IS NOT NULL
"""

EXPERIMENT_EFFECTS_SQL = f"""
WITH shares AS ({EXPERIMENT_CAPTURE_BREAKDOWN_SQL}),
long AS (
    SELECT experiment, unnest(['device_share', 'xran_share', 'epc_share', 'cloudlet_rtt']) AS share,
           unnest([device_share, xran_share, epc_share, cloudlet_rtt]) AS ms FROM shares
),
counts AS (SELECT experiment, share, CAST(round(ms * 1000) AS BIGINT) AS us, count(*) AS n FROM long WHERE ms IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT a.experiment, a.share, sum(a.n * b.n * CASE WHEN a.us > b.us THEN 1.0 WHEN a.us = b.us THEN 0.5 ELSE 0.0 END) / sum(a.n * b.n) AS higher
    FROM counts a JOIN counts b ON b.share = a.share AND b.experiment <> a.experiment GROUP BY ALL
)
SELECT l.experiment, l.share, count(l.ms) AS pings, median(l.ms) AS median_ms, any_value(c.higher) AS higher
FROM long l LEFT JOIN compared c ON c.experiment = l.experiment AND c.share = l.share GROUP BY l.experiment, l.share
"""
