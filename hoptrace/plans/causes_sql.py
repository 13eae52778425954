"""Reference SQL (DuckDB dialect) stating what the reports on slow traces return."""

from hoptrace.plans.diagnostics_sql import DEVICE_ATTRIBUTES_SQL
from hoptrace.plans.reports_sql import WITH_SEGMENTS

SLOW_TRACE_CAUSES_SQL = WITH_SEGMENTS + r"""
, sites AS (SELECT ue_addr, arg_min(site, device_id) AS site FROM devices WHERE ue_addr IS NOT NULL GROUP BY ue_addr),
numbered AS (SELECT row_number() OVER () AS id, s.*, d.site FROM segments s LEFT JOIN sites d ON d.ue_addr = s.ue_addr),
long AS (
    SELECT id, ue_addr, site, rtt, unnest([1, 2, 3, 4, 5, 6, 7]) AS step,
           unnest(['ue_xran', 'xran_epc', 'epc_cloudlet', 'cloudlet_proc', 'cloudlet_epc', 'epc_xran', 'xran_ue']) AS leg,
           unnest([ue_xran, xran_epc, epc_cloudlet, cloudlet_proc, cloudlet_epc, epc_xran, xran_ue]) AS value
    FROM numbered
),
usual AS (SELECT ue_addr, leg, median(value) AS m, median(rtt) AS m_rtt FROM long GROUP BY ue_addr, leg),
blamed AS (
    SELECT l.site, l.leg, l.value - u.m AS excess, row_number() OVER (PARTITION BY id ORDER BY l.value - u.m DESC, step) AS place
    FROM long l JOIN usual u ON u.ue_addr = l.ue_addr AND u.leg = l.leg WHERE l.rtt > 2 * u.m_rtt
)
SELECT n.site, n.leg, n.traces, (SELECT count(*) FROM blamed b WHERE place = 1 AND b.site IS NOT DISTINCT FROM n.site AND b.leg = n.leg) AS slow,
       (SELECT median(excess / 1000.0) FROM blamed b WHERE place = 1 AND b.site IS NOT DISTINCT FROM n.site AND b.leg = n.leg) AS median_excess_ms
FROM (SELECT site, leg, count(*) AS traces FROM long GROUP BY site, leg) n
"""

LATENCY_BY_SETTING_SQL = WITH_SEGMENTS + f"""
, per AS (
    SELECT ue_addr, count(*) AS traces, median(rtt) / 1000.0 AS r, median(ue_xran_adjust) / 1000.0 AS u, median(xran_ue_adjust) / 1000.0 AS d
    FROM segments GROUP BY ue_addr
),
settings AS (SELECT DISTINCT * FROM ({DEVICE_ATTRIBUTES_SQL})),
held AS (SELECT DISTINCT device_id, ue_addr FROM devices)
SELECT key, value, count(*) AS devices, CAST(sum(traces) AS BIGINT) AS traces,
       median(r) AS median_rtt_ms, median(u) AS median_up_ms, median(d) AS median_down_ms
FROM settings JOIN held USING (device_id) JOIN per USING (ue_addr) GROUP BY key, value
"""
