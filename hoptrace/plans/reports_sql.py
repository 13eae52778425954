"""Reference SQL (DuckDB dialect) stating what the reporting jobs return."""

from hoptrace.plans.segmentation_sql import OFFSETS_CTE, WITH_SEGMENTS

# Leg columns of a report, in panel order, with their order number.
LEGS_VALUES = (
    "(VALUES (0, 'ue_xran'), (1, 'ue_xran_adjust'), (2, 'xran_epc'), (3, 'epc_cloudlet'), (4, 'cloudlet_proc'), "
    "(5, 'cloudlet_epc'), (6, 'epc_xran'), (7, 'xran_ue'), (8, 'xran_ue_adjust'), (9, 'rtt')) AS l(leg_order, leg)"
)

LONG_CTE = r"""
, seg_d AS (
    SELECT start, ue_addr,
           CAST(ue_xran AS DOUBLE) AS ue_xran, ue_xran_adjust, CAST(xran_epc AS DOUBLE) AS xran_epc,
           CAST(epc_cloudlet AS DOUBLE) AS epc_cloudlet, CAST(cloudlet_proc AS DOUBLE) AS cloudlet_proc,
           CAST(cloudlet_epc AS DOUBLE) AS cloudlet_epc, CAST(epc_xran AS DOUBLE) AS epc_xran,
           CAST(xran_ue AS DOUBLE) AS xran_ue, xran_ue_adjust, CAST(rtt AS DOUBLE) AS rtt
    FROM segments
),
long AS (
    UNPIVOT seg_d ON ue_xran, ue_xran_adjust, xran_epc, epc_cloudlet, cloudlet_proc, cloudlet_epc, epc_xran,
                     xran_ue, xran_ue_adjust, rtt
    INTO NAME leg VALUE value
),
hourly AS (
    SELECT make_timestamp((start // 3600000000) * 3600000000) AS bucket_start, leg,
           median(value / 1000.0) AS median_ms, count(*) AS "values"
    FROM long GROUP BY 1, 2
)
"""

WITH_LONG = WITH_SEGMENTS + LONG_CTE

LATENCY_REPORT_SQL = WITH_LONG + f"""
SELECT l.leg, s.median_ms, s.stddev_ms, coalesce(s.cnt, 0) AS count
FROM {LEGS_VALUES}
LEFT JOIN (SELECT leg, median(value / 1000.0) AS median_ms, stddev_samp(value / 1000.0) AS stddev_ms, count(*) AS cnt
           FROM long GROUP BY leg) s ON s.leg = l.leg
"""

LEG_MEDIAN_SERIES_SQL = WITH_LONG + "SELECT bucket_start, leg, median_ms, \"values\" FROM hourly"

FILLED_LEG_SERIES_SQL = WITH_LONG + f"""
, spine AS (
    SELECT make_timestamp(b) AS bucket_start FROM (
        SELECT unnest(range(min(start // 3600000000) * 3600000000, max(start // 3600000000) * 3600000000 + 1,
                            3600000000)) AS b FROM segments
    )
)
SELECT sp.bucket_start, l.leg, h.median_ms, coalesce(h."values", 0) AS "values"
FROM spine sp CROSS JOIN {LEGS_VALUES}
LEFT JOIN hourly h ON h.bucket_start = sp.bucket_start AND h.leg = l.leg
"""

LATEST_LEG_VALUES_SQL = WITH_LONG + """
SELECT leg, max(bucket_start) AS bucket_start, arg_max(median_ms, bucket_start) AS median_ms FROM hourly GROUP BY leg
"""

DIRECTIONAL_BUCKET_STATS_SQL = WITH_SEGMENTS + r"""
, dir AS (
    SELECT start, 'uplink' AS direction, ue_xran, xran_epc, epc_cloudlet FROM segments
    UNION ALL
    SELECT start, 'downlink', xran_ue, epc_xran, cloudlet_epc FROM segments
),
dir_d AS (
    SELECT make_timestamp((start // 3600000000) * 3600000000) AS bucket_start, direction,
           CAST(ue_xran AS DOUBLE) AS ue_xran, CAST(xran_epc AS DOUBLE) AS xran_epc,
           CAST(epc_cloudlet AS DOUBLE) AS epc_cloudlet
    FROM dir
),
dlong AS (UNPIVOT dir_d ON ue_xran, xran_epc, epc_cloudlet INTO NAME leg VALUE value)
SELECT bucket_start, direction, leg, median(value) AS median, min(value) AS min, max(value) AS max,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM dlong GROUP BY bucket_start, direction, leg
"""

RADIO_LEG_HISTOGRAM_SQL = WITH_LONG + r"""
SELECT leg, CAST(floor((value / 1000.0) / 0.5) * 0.5 AS DOUBLE) AS bucket_low_ms, count(*) AS count
FROM long WHERE leg IN ('ue_xran_adjust', 'xran_ue_adjust') GROUP BY 1, 2
"""

LEG_HISTOGRAM_BINS_SQL = WITH_LONG + r"""
, bounds AS (SELECT leg, min(value) AS lo, max(value) AS hi FROM long GROUP BY leg),
binned AS (
    SELECT l.leg, CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(CAST(floor((l.value - b.lo) / ((b.hi - b.lo) / 10)) AS BIGINT) + 1, 10) END AS bin
    FROM long l JOIN bounds b USING (leg)
),
counts AS (SELECT leg, bin, count(*) AS cnt FROM binned GROUP BY leg, bin),
spine AS (
    SELECT leg, lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 11) END) AS bin FROM bounds
)
SELECT s.leg, CAST(s.bin AS INTEGER) AS bin, s.lo + (s.bin - 1) * ((s.hi - s.lo) / 10) AS bin_low,
       coalesce(c.cnt, 0) AS count
FROM spine s LEFT JOIN counts c ON c.leg = s.leg AND c.bin = s.bin
"""

LEG_SUMMARY_SQL = WITH_LONG + f"""
SELECT l.leg, coalesce(s.cnt, 0) AS count, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max
FROM {LEGS_VALUES}
LEFT JOIN (
    SELECT leg, count(*) AS cnt, round_even(avg(v), 2) AS mean, round_even(stddev_samp(v), 2) AS std,
           round_even(min(v), 2) AS min, round_even(quantile_cont(v, 0.25), 2) AS q1,
           round_even(quantile_cont(v, 0.5), 2) AS median, round_even(quantile_cont(v, 0.75), 2) AS q3,
           round_even(max(v), 2) AS max
    FROM (SELECT leg, value / 1000.0 AS v FROM long) GROUP BY leg
) s ON s.leg = l.leg
"""

DAILY_SITE_REPORT_SQL = WITH_SEGMENTS + r"""
, sites AS (SELECT ue_addr, arg_min(site, device_id) AS site FROM devices WHERE ue_addr IS NOT NULL GROUP BY ue_addr)
SELECT CAST(make_timestamp(s.start) AS DATE) AS day, d.site, count(*) AS traces,
       median(s.rtt / 1000.0) AS median_rtt_ms, median(s.ue_xran_adjust / 1000.0) AS median_up_ms,
       median(s.xran_ue_adjust / 1000.0) AS median_down_ms
FROM segments s LEFT JOIN sites d ON d.ue_addr = s.ue_addr
GROUP BY 1, 2
"""

DEVICE_LATENCY_RANKING_SQL = WITH_SEGMENTS + r"""
, per AS (
    SELECT ue_addr, count(*) AS traces, median(rtt / 1000.0) AS median_rtt_ms FROM segments GROUP BY ue_addr
    HAVING count(*) >= 20
),
ranked AS (
    SELECT d.device_id, d.host, p.traces, p.median_rtt_ms,
           row_number() OVER (ORDER BY p.median_rtt_ms DESC, d.device_id ASC) AS rk
    FROM per p JOIN devices d ON d.ue_addr = p.ue_addr
)
SELECT CAST(rk AS INTEGER) AS rank, device_id, host, traces, median_rtt_ms FROM ranked WHERE rk <= 10
"""

LATEST_SEGMENTS_SQL = WITH_SEGMENTS + r"""
, ranked AS (
    SELECT *, row_number() OVER (ORDER BY start DESC, flow ASC, sequence ASC) AS rk FROM segments
)
SELECT flow, sequence, ue_addr, start, "end", ue_xran, xran_epc, epc_cloudlet, cloudlet_proc, cloudlet_epc,
       epc_xran, xran_ue, rtt, "offset", ue_xran_adjust, xran_ue_adjust, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 10
"""

LEG_SERIES_SQL = WITH_SEGMENTS + r"""
SELECT flow, sequence, make_timestamp(start) AS start_ts, ue_xran_adjust / 1000.0 AS ue_xran_adjust_ms FROM segments
"""

PARSE_CLOCK_OFFSETS_SQL = "WITH " + OFFSETS_CTE + "SELECT * FROM offsets"

OFFSET_MEDIAN_SERIES_SQL = "WITH " + OFFSETS_CTE + r"""
SELECT host, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS bucket_start,
       median(offset_us) AS median_offset_us, count(*) AS samples
FROM offsets WHERE offset_us IS NOT NULL GROUP BY 1, 2
"""
